"""JSON Lines export of response documents for a key-value store or static file server."""

from pyspark.sql import DataFrame


def export_documents(
    documents_df: DataFrame, path: str, *partition_by: str
) -> DataFrame:
    """Write the documents as JSON Lines to ``path``, which must not exist, and read them back."""
    documents_df.write.partitionBy(*partition_by).json(path)
    reader = documents_df.sparkSession.read.schema(documents_df.schema)
    return reader.json(path, mode="FAILFAST").select(*documents_df.columns)
