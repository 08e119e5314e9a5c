"""File system helpers for any location Spark supports: ``hdfs://``, ``s3a://``, ``gs://`` or a local path."""

import re
import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from adshelf.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Rows are so narrow that a default 128 MB row group, which a single task must read, would hold tens of millions.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": 500_000}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def validate_path_component(value: object) -> str:
    """Return ``value`` as a path component. Raise ``ValueError`` if it could resolve to a different folder."""
    if not re.fullmatch(r"[\w+-][\w+.-]*", str(value)):
        raise ValueError(f"{value!r} cannot name a folder")
    return str(value)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_any_child(spark: SparkSession, folder: str) -> str | None:
    """Return the path of one entry in ``folder`` without a full listing, or None if it is empty or missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    entries = fs.listStatusIterator(hadoop_path)
    return entries.next().getPath().toString() if entries.hasNext() else None


def require_committed_output(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` if its write was committed, else raise. A failed write would read as an empty table."""
    if find_any_child(spark, folder) is None or exists(spark, f"{folder}/_temporary"):
        raise FileNotFoundError(f"{folder} is missing or was not written to the end")
    return folder


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small control file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted when the Spark application exits.

    The folder is created under the shared location configured in ``spark.checkpoint.dir``. Only local-mode sessions
    may leave that unset and fall back to the system temporary folder.
    """
    shared_root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_root = tempfile.gettempdir()
    folder = f"{shared_root.rstrip('/')}/adshelf-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back.

    This truncates the lineage in a way that tolerates executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class CompletionLedger:
    """A durable record of completed work, stored as one empty marker file per entry."""

    spark: SparkSession
    path: str

    def __contains__(self, entry: str) -> bool:
        return exists(self.spark, self._marker(entry))

    def entries(self) -> list[str]:
        """Return all completed entries."""
        return [unquote(name) for name in list_child_names(self.spark, self.path)]

    def record(self, entry: str) -> None:
        """Mark ``entry`` as completed."""
        write_text(self.spark, self._marker(entry), "")

    def once(self, entry: str, action: Callable[[], object]) -> bool:
        """Run ``action`` unless ``entry`` is already recorded, and return whether it ran.

        The action must be idempotent, because a crash before the marker is written causes it to run again.
        """
        if entry in self:
            return False
        action()
        self.record(entry)
        return True

    def _marker(self, entry: str) -> str:
        return f"{self.path}/{quote(entry, safe='')}"
