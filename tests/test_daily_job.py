"""Tests for the daily job, backfills and the CLI, using a few synthetic CSV files."""

import json

import pytest

from adshelf import backfill, catch_up, published_table
from adshelf.cli import main
from adshelf.schemas import PRODUCT_VIEWS
from tests.support import list_part_files, create_df, june


def test_compact_command_merges_part_files(spark, base, capsys):
    for product in "pq":
        create_df(spark, PRODUCT_VIEWS, [("A", product, june(1))]).write.mode(
            "append"
        ).partitionBy("date").parquet(base)
    main(["compact", base])
    assert (
        capsys.readouterr().out == "compacted: 1 partitions\n"
        and len(list_part_files(f"{base}/date=2025-06-01")) == 1
    )


def test_backfill_of_generated_inputs_publishes_full_lists_for_active_advertisers(
    spark, base
):
    assert (
        main(
            [
                "generate",
                base,
                "--active",
                "3",
                "--inactive",
                "2",
                "--views",
                "5000",
                "--ads",
                "5000",
            ]
        )
        == 0
    )
    assert main(["backfill", base, "2025-06-10", "2025-06-11"]) == 0
    assert published_table(spark, base).read().count() == 2 * 2 * 3 * 20
