"""Apply an operator's decisions by filtering, replicating and updating documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replicate_documents(
    documents: DataFrame, decisions_df: DataFrame, copies: Column, **updates: Column
) -> DataFrame:
    """Repeat each document by ``copies``, a count or boolean expression over ``decisions_df``, joined on ``doc_id``.

    ``updates`` overwrite document columns with values from ``decisions_df``; other columns are unchanged. Documents
    are deduplicated by ``doc_id`` before replication. Rows with a null id are dropped.
    """
    copies_df = decisions_df.select(
        "doc_id",
        copies.cast("int").alias("copies"),
        *(v.alias(k) for k, v in updates.items())
    )
    decision = F.struct("copies", *updates).alias("decision")
    selected_df = (
        copies_df.where(F.col("copies") > 0)
        .select("doc_id", decision)
        .dropDuplicates(["doc_id"])
    )
    deduped_df = (
        documents.select("doc_id", F.struct("*").alias("row"))
        .repartition("doc_id")
        .dropDuplicates(["doc_id"])
    )
    row = F.col("row")
    for name in updates:
        row = row.withField(name, F.col("decision")[name])
    copy_index = F.explode(F.sequence(F.lit(1), "decision.copies"))
    return (
        deduped_df.join(selected_df, "doc_id")
        .select(row.alias("row"), copy_index)
        .select("row.*")
    )
