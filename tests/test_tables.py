"""Tests for partitioned tables, completion ledgers and scratch folders, including crash recovery."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adshelf import published_table
from adshelf.schemas import DATE, LONG, build_schema
from adshelf.sources import files
from adshelf.sources.files import CompletionLedger, create_scratch_folder
from adshelf.sources.tables import Table
from tests.support import to_multiset, list_part_files, create_df, june, stopping

AMOUNTS_SCHEMA = build_schema(amount=LONG, date=DATE)
INITIAL_ROWS = [(1, june(1)), (2, june(2)), (3, None)]


@pytest.fixture
def table(spark, base):
    table = Table(spark, f"{base}/amounts", AMOUNTS_SCHEMA)
    table.replace(create_df(spark, AMOUNTS_SCHEMA, INITIAL_ROWS))
    return table


def tenfold(rows):
    return rows.withColumn("amount", F.col("amount") * 10)


def test_unwritten_table_reads_as_empty(spark, base):
    df = Table(spark, f"{base}/nothing", AMOUNTS_SCHEMA).read()
    assert df.isEmpty() and df.dtypes == [("amount", "bigint"), ("date", "date")]


def test_replace_overwrites_only_specified_partitions(spark, table):
    untouched_files = list_part_files(f"{table.path}/date=2025-06-01")
    table.replace(
        create_df(spark, AMOUNTS_SCHEMA, [(7, june(2))]),
        [(june(2),), (None,), (june(9),)],
    )
    assert to_multiset(table.read()) == to_multiset([(1, june(1)), (7, june(2))])
    assert list_part_files(f"{table.path}/date=2025-06-01") == untouched_files


def append_small_files(table, rows):
    create_df(table.spark, AMOUNTS_SCHEMA, rows).repartition(8).write.mode(
        "append"
    ).partitionBy("date").parquet(table.path)


@pytest.mark.parametrize(
    "owner, method", [(Table, "_overwrite"), (CompletionLedger, "record")]
)
def test_compact_rewrites_only_fragmented_partitions_and_recovers_from_crash(
    table, owner, method
):
    late_rows = [(amount % 3, day) for amount in range(8) for day in (june(2), None)]
    append_small_files(table, late_rows)
    untouched_files = list_part_files(f"{table.path}/date=2025-06-01")
    with stopping(owner, method):
        table.compact()
    table.compact()
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS + late_rows)
    assert to_multiset(table.file_sizes().select("files")) == to_multiset([(1,)] * 3)
    compacted_files = list_part_files(table.path)
    assert (
        untouched_files < compacted_files
        and table.compact() == []
        and list_part_files(table.path) == compacted_files
    )


def test_large_partition_is_compacted_into_multiple_files(table):
    append_small_files(table, [(amount, june(2)) for amount in range(8000)])
    partition_bytes = table.file_sizes().agg(F.max("bytes")).first()[0]
    assert table.compact(target_bytes=partition_bytes // 3) == [("2025-06-02",)]
    assert len(list_part_files(f"{table.path}/date=2025-06-02")) in (2, 3, 4)
    assert table.read().count() == 8003


def test_replace_rejects_path_traversal_in_partition_value(spark, table):
    with pytest.raises(ValueError, match="cannot name a folder"):
        table.replace(create_df(spark, AMOUNTS_SCHEMA, []), [("2025-06-01/../..",)])


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "amount", F.when(F.col("amount") < 3, 0).otherwise(F.raise_error("broken"))
    )
    with pytest.raises(Exception, match="broken"):
        table.replace(failing_df, [(june(1),), (june(2),)])
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)


def test_named_revision_is_idempotent(table):
    assert [
        table.revise("tenfold", [(june(1),), (None,)], tenfold) for _ in range(2)
    ] == [True, False]
    assert to_multiset(table.read()) == to_multiset(
        [(10, june(1)), (2, june(2)), (30, None)]
    )


@pytest.mark.parametrize(
    "owner, method",
    [(files, "write_text"), (Table, "_overwrite"), (CompletionLedger, "record")],
)
def test_retry_applies_revision_exactly_once_after_crash_at_any_step(
    table, owner, method
):
    with stopping(owner, method):
        table.revise("tenfold", [(june(1),)], tenfold)
    table.revise("tenfold", [(june(1),)], tenfold)
    assert to_multiset(table.read([(june(1),)])) == to_multiset([(10, june(1))])


def test_next_revision_first_recovers_partition_lost_in_crash(spark, table):
    with stopping(Table, "_overwrite"):
        table.revise("first", [(june(1),)], tenfold)
    table._overwrite(create_df(spark, AMOUNTS_SCHEMA, []), [(june(1),)])
    table.revise("second", [(june(1),)], tenfold)
    assert to_multiset(table.read([(june(1),)])) == to_multiset([(100, june(1))])


def test_interrupted_revision_does_not_overwrite_newer_rows(spark, table):
    with stopping(CompletionLedger, "record"):
        table.revise("tenfold", [(june(1),), (june(2),)], tenfold)
    table.replace(create_df(spark, AMOUNTS_SCHEMA, [(7, june(1))]))
    table.recover()
    assert to_multiset(table.read()) == to_multiset(
        [(7, june(1)), (20, june(2)), (3, None)]
    )


def test_ledger_entries_support_special_characters(spark, base):
    ledger = CompletionLedger(spark, f"{base}/ledger")
    ledger.record("scheduled__2025-06-24T01:45:00+00:00/1")
    assert ledger.entries() == ["scheduled__2025-06-24T01:45:00+00:00/1"]


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    shared_folder = (
        spark.conf.get(files.SHARED_FOLDER_SETTING, None) or tempfile.gettempdir()
    )
    folders = {Path(create_scratch_folder(spark, "test")) for _ in range(2)}
    assert len(folders) == 2 and {folder.parent for folder in folders} == {
        Path(shared_folder)
    }


def test_cluster_requires_shared_folder_config(spark, monkeypatch):
    monkeypatch.setattr(files, "SHARED_FOLDER_SETTING", "spark.some.unset.folder")
    monkeypatch.setattr(files, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        create_scratch_folder(spark, "test")
