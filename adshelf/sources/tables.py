"""Partitioned Parquet tables that are updated by overwriting whole partitions."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adshelf.session import map_concurrently, small_tasks, small_tasks_for
from adshelf.sources import files
from adshelf.sources.balance import rebalance_by
from adshelf.sources.files import CompletionLedger

Partition = Sequence[object]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Writes to at most this many partitions need no shuffle to limit the output file count.
FEW_PARTITIONS = 4
TARGET_FILE_BYTES = 256 * 2**20
TABLE_OPTIONS = {**files.PARQUET_OPTIONS, "compression": "zstd"}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of ``schema``."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table with Hive-style ``column=value`` partitioning. Supports one writer at a time.

    A partition is identified by a prefix of its values in ``partition_by`` order: dates, integers, null or path-safe
    strings. ``sort_by`` sorts the rows within each file, so readers can skip most data using Parquet statistics.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ("date",)
    sort_by: tuple[str, ...] = ()

    @property
    def changes(self) -> CompletionLedger:
        """The ledger of changes applied by ``revise`` and ``merge``."""
        return CompletionLedger(self.spark, f"{self.path}/_changes")

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the others. Missing partitions are skipped."""
        folders = (
            [self.path]
            if partitions is None
            else sorted({self._folder(values) for values in partitions})
        )
        folders = [folder for folder in folders if files.exists(self.spark, folder)]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``df``, as one small tuple per partition."""
        keys_df = df.select(*self.partition_by).distinct()
        return [
            tuple(row)
            for row in keys_df.select(
                *(F.col(c).cast("string") for c in keys_df.columns)
            ).collect()
        ]

    def replace(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that are absent from it.

        Other partitions are untouched, and nothing changes until all new files are written.
        """
        self.recover()
        self._overwrite(df, partitions)

    def revise(
        self,
        change_id: str,
        partitions: Sequence[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> bool:
        """Rewrite ``partitions`` with ``transform``, once per ``change_id``. Return whether the change was new.

        The result is staged before any partition is overwritten. After a crash, the next write (or ``recover``) resumes
        from the staged copy, so no rows are lost and ``transform`` is never applied to its own output.
        """
        if self.has_applied(change_id):
            return False
        self._stage_and_apply(
            transform(self.read(partitions)), change=change_id, partitions=partitions
        )
        return True

    def merge(
        self,
        change_id: str,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> bool:
        """Upsert once per ``change_id``, overwriting affected partitions with ``combine(existing_df, updates_df)``."""
        if self.has_applied(change_id):
            return False
        return self.revise(
            change_id,
            self.partitions_of(updates_df),
            lambda existing_df: combine(existing_df, updates_df),
        )

    def file_sizes(self) -> DataFrame:
        """Return the values, file count (``files``) and total size (``bytes``) of each non-empty partition."""
        if not files.exists(self.spark, self.path):
            return self.read().select(
                *self.partition_by,
                *(F.lit(0).cast("long").alias(n) for n in ("files", "bytes")),
            )
        df = self.spark.read.schema(self.schema).parquet(self.path)
        files_df = df.select(
            *self.partition_by, "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        return files_df.groupBy(*self.partition_by).agg(
            F.count("*").alias("files"), F.sum("file_size").alias("bytes")
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[Partition]:
        """Compact partitions with at least twice as many files as ``target_bytes`` requires, and return them.

        The data is unchanged, and crash recovery works as in ``revise``. Merged files often compress better, so
        compaction repeats until no partition qualifies, which makes it idempotent. Rows stay in their partitions, so
        they are not shuffled.
        """
        if target_bytes < 1:
            raise ValueError(f"a file holds at least one byte, not {target_bytes}")
        self.recover()
        target_files = F.ceil(F.col("bytes") / target_bytes)
        compacted = {}
        key = F.struct(*(F.col(name).cast("string") for name in self.partition_by))
        while (
            fragmented := self.file_sizes()
            .where(F.col("files") >= 2 * target_files)
            .select(key, target_files)
            .collect()
        ):
            partitions = [tuple(row[0]) for row in fragmented]
            file_counts = [row[1] for row in fragmented]
            self._merge_files(partitions, file_counts)
            compacted |= dict.fromkeys(partitions)
        return list(compacted)

    def has_applied(self, change_id: str) -> bool:
        """Recover any interrupted change, then return whether ``change_id`` has been applied."""
        self.recover()
        return change_id in self.changes

    def recover(self) -> None:
        """Complete any change that is staged but not yet recorded as applied."""
        if not files.exists(self.spark, self._staged_note):
            return
        try:
            manifest = json.loads(files.read_text(self.spark, self._staged_note))
        except json.JSONDecodeError:
            # The crash happened while writing the manifest, so the table itself is unmodified.
            return

        def apply_staged_change() -> None:
            if "most_files" in manifest:
                map_concurrently(
                    self.spark,
                    lambda i: self._put_back(manifest, i),
                    range(len(manifest["partitions"])),
                )
            else:
                self._overwrite(
                    self.spark.read.schema(self.schema).parquet(self._staged_rows),
                    manifest["partitions"],
                )

        self.changes.once(manifest["change"], apply_staged_change)

    def _stage_and_apply(self, df: DataFrame, **manifest: object) -> None:
        with small_tasks_for(df):
            self._stage(df, self._staged_rows)
        self._apply(**manifest)

    def _stage(self, df: DataFrame, folder: str) -> None:
        self._conform(df).write.mode("overwrite").options(**TABLE_OPTIONS).parquet(
            folder
        )

    def _apply(self, **manifest: object) -> None:
        files.write_text(
            self.spark, self._staged_note, json.dumps(manifest, default=str)
        )
        self.recover()

    def _merge_files(
        self, partitions: Sequence[Partition], max_files: Sequence[int]
    ) -> None:
        """Coalesce each partition into its own numbered staging folder, then overwrite it from that copy."""

        def stage_partition(index: int) -> None:
            self._stage(
                self.read([partitions[index]]).coalesce(max_files[index]),
                f"{self._staged_rows}/{index}",
            )

        self._stage(create_empty_df(self.spark, self.schema), self._staged_rows)
        with small_tasks(self.spark):
            map_concurrently(self.spark, stage_partition, range(len(partitions)))
            self._apply(
                change=f"compact-{uuid.uuid4().hex}",
                partitions=partitions,
                most_files=max_files,
            )

    def _put_back(self, manifest: dict, index: int) -> None:
        partition = manifest["partitions"][index]
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{self._staged_rows}/{index}"
        )
        # Literal partition values let the writer skip sorting by the partition columns.
        df = staged_df.withColumns(dict(zip(self.partition_by, map(F.lit, partition))))
        self._overwrite(df.coalesce(manifest["most_files"][index]), [partition])

    def _overwrite(self, df: DataFrame, partitions: Iterable[Partition]) -> None:
        partitions, df = list(partitions), self._conform(df)
        leaf_folders = (
            leaf
            for values in partitions
            for leaf in self._leaves(self._folder(values), len(values))
        )
        old_files = {
            leaf: files.find_any_child(self.spark, leaf) for leaf in leaf_folders
        }
        if not 0 < len(partitions) <= FEW_PARTITIONS or min(map(len, partitions)) < len(
            self.partition_by
        ):
            df = rebalance_by(df, self.partition_by)
        writer = df.sortWithinPartitions(
            *self.partition_by, *self.sort_by
        ).write.partitionBy(*self.partition_by)
        with small_tasks_for(df):
            writer.mode("overwrite").options(
                **TABLE_OPTIONS, partitionOverwriteMode="dynamic"
            ).parquet(self.path)

        # Dynamic overwrite skips partitions with no new rows. Detect them by a remaining old file and truncate them.
        for folder, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                create_empty_df(self.spark, self.schema).drop(
                    *self.partition_by
                ).write.mode("overwrite").parquet(folder)

    @property
    def _staged_rows(self) -> str:
        return f"{self.path}/_staged/rows"

    @property
    def _staged_note(self) -> str:
        return f"{self.path}/_staged/note.json"

    def _spelt(self, values: Partition) -> list[str]:
        if len(values) > len(self.partition_by):
            raise ValueError(
                f"{tuple(values)} is no partition by {', '.join(self.partition_by)}"
            )
        return [
            NULL_PARTITION if value is None else files.validate_path_component(value)
            for value in values
        ]

    def _folder(self, values: Partition) -> str:
        return "/".join(
            [self.path, *map("=".join, zip(self.partition_by, self._spelt(values)))]
        )

    def _leaves(self, folder: str, depth: int) -> Iterator[str]:
        """Yield the leaf partition folders under ``folder``, which is ``depth`` partition levels deep."""
        if depth == len(self.partition_by):
            yield folder
            return
        for name in files.list_child_names(self.spark, folder):
            if name.startswith(f"{self.partition_by[depth]}="):
                yield from self._leaves(f"{folder}/{name}", depth + 1)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
