"""Replay stored tables to a streaming job as a series of file deliveries, to backfill or verify its output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adshelf.functions.dates import DateLike, as_date
from adshelf.session import small_tasks, temporary_defaults
from adshelf.sources import files

# One open writer per delivery lets a task skip sorting. At this limit, it falls back to sorting the remaining rows.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files in ``folder`` and its subfolders as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


class DeliveryReplay:
    """Replay tables split by date into deliveries, numbered from 1. Each date in ``cuts`` starts a new delivery."""

    def __init__(
        self, spark: SparkSession, folder: str, cuts: Sequence[DateLike]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.cuts = cuts
        self.names: list[str] = []

    def stream(self, name: str, df: DataFrame, time_column: str) -> DataFrame:
        """Stage ``df`` partitioned by delivery and return the stream that will read the deliveries."""
        day = F.col(time_column).cast("date")
        delivery_id = sum(
            (F.when(day >= as_date(cutoff), 1).otherwise(0) for cutoff in self.cuts),
            F.lit(1),
        )
        writer = df.withColumn("delivery", delivery_id).write.options(
            **files.PARQUET_OPTIONS
        )
        with small_tasks(self.spark), temporary_defaults(
            self.spark, CONCURRENT_WRITER_SETTINGS
        ):
            writer.partitionBy("delivery").parquet(f"{self.folder}/waiting/{name}")
        files.make_folder(self.spark, f"{self.folder}/inbox/{name}")
        self.names.append(name)
        return read_parquet_stream(self.spark, f"{self.folder}/inbox/{name}", df.schema)

    def run(
        self,
        start_query: Callable[[], StreamingQuery],
        restart_after: int | None = None,
    ) -> None:
        """Start the query, process the deliveries one at a time, and stop it.

        If ``restart_after`` is set, the query is also stopped after that delivery and restarted from its checkpoint.
        """
        deliveries = range(1, len(self.cuts) + 2)
        runs = (
            [deliveries]
            if restart_after is None
            else [deliveries[:restart_after], deliveries[restart_after:]]
        )
        for run_deliveries in runs:
            with small_tasks(self.spark):
                query = start_query()
                try:
                    for delivery_id in run_deliveries:
                        self._deliver(delivery_id)
                        query.processAllAvailable()
                finally:
                    query.stop()

    def _deliver(self, delivery_id: int) -> None:
        for name in self.names:
            staging_path = f"{self.folder}/waiting/{name}/delivery={delivery_id}"
            if files.exists(self.spark, staging_path):
                files.move(
                    self.spark,
                    staging_path,
                    f"{self.folder}/inbox/{name}/{delivery_id}",
                )
