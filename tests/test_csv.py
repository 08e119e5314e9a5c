"""Tests for CSV ingestion. The malformed files are synthetic."""

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from adshelf.plans.ingestion import ingest, ingested_table, rejected_lines_table
from adshelf.queries.dataset import Dataset
from adshelf.schemas import ADVERTISER_IDS

EDGE_CASE_TEXT_STRATEGY = (
    st.text(st.sampled_from("a0 ,\"'\\#\t\r\n\x00é﻿ \U0001f45f"), min_size=1)
    | st.none()
)


def test_ingest_reads_each_data_line_once(spark, small_tables, base):
    lines = Dataset(spark, small_tables)["csv_lines"]
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda line_no, line: read_count.add(int(line_no > 1)) or line
    )
    ingest(lines.withColumn("line", count_reads_udf("line_no", "line")), base)
    assert read_count.value == lines.where("line_no > 1").count()
