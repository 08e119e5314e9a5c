"""Test helpers for building small tables, comparing results and injecting failures."""

import re
import threading
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adshelf.queries.dataset import TABLE_SCHEMAS

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def june(day: int) -> date:
    return date(2025, 6, day)


def june_timestamp(day: int, time: str = "12:00") -> datetime:
    return datetime.fromisoformat(f"{june(day)} {time}")


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order, converting nested values to tuples and rounding floats to nine decimal places."""
    return [_normalize_value(row) for row in df.collect()]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each normalized row, for order-independent comparison."""
    return Counter(
        collect_rows(rows)
        if isinstance(rows, DataFrame)
        else map(_normalize_value, rows)
    )


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
    return connection


def query_duckdb(tables_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``tables_dir`` and return its rows."""
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(query).fetchall()


def write_input_file(directory: str, name: str, text: str) -> str:
    """Write a text file as an upstream system would, and return its path."""
    path = Path(directory, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def list_part_files(directory: str) -> set[str]:
    return {str(path) for path in Path(directory).rglob("part-*")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as known before the query runs."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names, children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@contextmanager
def stopping(
    owner: type, method: str, call: int = 1, raises: type[Exception] = SimulatedCrash
) -> Iterator[None]:
    """Inject a crash just before the ``call``-th call to ``method`` and expect the block to raise ``raises``."""
    original, calls = getattr(owner, method), []

    def call_or_crash(*args, **kwargs):
        calls.append(args)
        if len(calls) >= call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(raises):
        patch.setattr(owner, method, call_or_crash)
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by reporting the host's shuffle files as lost once per job.

    The block must trigger at least one stage retry.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    disrupted_job_ids = set()
    retried_stage_ids = set()
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    host = jvm_sc.env().blockManager().shuffleServerId().host()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            stages = filter(
                None, map(tracker.getStageInfo, tracker.getActiveStageIds())
            )
            retried_stage_ids.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )
            if new_job_ids := set(tracker.getActiveJobsIds()) - disrupted_job_ids:
                disrupted_job_ids.update(new_job_ids)
                jvm_sc.dagScheduler().workerRemoved("worker", host, "lost for a test")

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert retried_stage_ids
