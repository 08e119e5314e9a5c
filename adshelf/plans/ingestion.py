"""Load raw CSV deliveries into the three typed input tables, then merge their events into the daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.operators.ingest import accepted_rows, parse_lines, rejected_lines
from adshelf.operators.traffic import Traffic
from adshelf.plans.incremental import daily_counts_table, merge_counts
from adshelf.schemas import (
    CSV_LINES,
    INPUT_SCHEMAS,
    INT,
    LOG_SCHEMAS,
    LONG,
    STRING,
    extend_schema,
)
from adshelf.session import map_concurrently
from adshelf.sources.files import CompletionLedger, materialize
from adshelf.sources.tables import Table


def ingested_table(spark: SparkSession, base: str, name: str) -> Table:
    """Return the typed table for an input, including each row's source file and line number."""
    schema = extend_schema(
        INPUT_SCHEMAS[name], file_path=STRING, line_no=LONG, delivery=INT
    )
    return Table(spark, f"{base}/ingested/{name}", schema, ("delivery",))


def rejected_lines_table(spark: SparkSession, base: str) -> Table:
    """Return the quarantine table of rejected lines, with their raw text and rejection reason."""
    return Table(
        spark,
        f"{base}/quarantine/lines",
        extend_schema(CSV_LINES, reason=STRING, delivery=INT),
        ("delivery",),
    )


def ingest(lines: DataFrame, base: str, delivery: int = 1) -> None:
    """Parse a delivery once and write it to the typed and quarantine tables. Re-ingesting overwrites its rows."""
    spark = lines.sparkSession
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line"))
    parsed = materialize(parse_lines(lines).withColumn("line", rejected_text), "parsed")
    outputs = [
        (ingested_table(spark, base, name), accepted_rows(parsed, name))
        for name in INPUT_SCHEMAS
    ]
    outputs.append((rejected_lines_table(spark, base), rejected_lines(parsed)))

    def write(output: tuple[Table, DataFrame]) -> None:
        table, df = output
        table.replace(df.withColumn("delivery", F.lit(delivery)), [(delivery,)])

    map_concurrently(spark, write, outputs)
    _get_ingestion_ledger(spark, base).record(str(delivery))


def merge_delivery_counts(spark: SparkSession, base: str, delivery: int = 1) -> bool:
    """Merge an ingested delivery's events into the daily counts idempotently and return whether it was new."""
    if str(delivery) not in _get_ingestion_ledger(spark, base):
        raise ValueError(f"delivery {delivery} has not been ingested")
    logs = {
        name: ingested_table(spark, base, name).read([(delivery,)])
        for name in LOG_SCHEMAS
    }
    return merge_counts(daily_counts_table(spark, base), delivery, Traffic.of(**logs))


def _get_ingestion_ledger(spark: SparkSession, base: str) -> CompletionLedger:
    return CompletionLedger(spark, f"{base}/ingested/_deliveries")
