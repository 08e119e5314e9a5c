"""Tests for the output of each pipeline stage on sample, edge-case and empty inputs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adshelf.llm import queries
from adshelf.llm.decisions import replicate_documents
from adshelf.schemas import INT, LONG, build_schema
from adshelf.session import map_concurrently
from tests.llm.corpus import (
    DOCUMENTS,
    build_edge_case_tables,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import to_multiset, create_df


def test_each_stage_consumes_previous_stage_output(spark, medium_tables, monkeypatch):
    stage_outputs = {}
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df, name: stage_outputs.setdefault(name, materialize(df, name)),
    )
    chunks = corpus_pipeline.run(spark, medium_tables).collect()
    documents = queries.read_table(spark, medium_tables, "documents")
    stage_dfs = [documents, *stage_outputs.values()][:-1]
    assert all(df.dtypes == documents.dtypes for df in stage_dfs)
    source, language_filtered, exact_deduped, near_deduped, mixed = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    assert language_filtered.items() <= source.items() and len(
        language_filtered
    ) > 0.99 * len(source)
    assert set(exact_deduped) == set(
        {text: doc_id for doc_id, text in sorted(language_filtered.items())}.values()
    )
    assert mixed.items() < near_deduped.items() < exact_deduped.items()
    assert {chunk.doc_id for chunk in chunks} == set(mixed)
    word_counts = Counter()
    for row in stage_outputs["mixing"].collect():
        word_counts[row.lang] += len(row.text.split())
    assert {
        language: count / word_counts.total() for language, count in word_counts.items()
    } == pytest.approx(queries.LANGUAGE_TARGETS, abs=0.04)


def test_each_stage_handles_edge_cases_and_empty_input(spark, base):
    tables_dir = write_tables(base, build_edge_case_tables())
    long_text = generate_text("long", 20_000, "de")
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, f"{long_text} ei"),
        (None, generate_text(1, 50, "de")),
    ]
    documents = with_conflicting_columns(
        create_df(spark, DOCUMENTS, [(*row, None, None, None) for row in rows])
    )
    expected_ids = {
        "language_id": [3, 4],
        "exact_dedup": [2, 3, 4],
        "near_dedup": [1, 2, 3],
    }

    def check_stage(named_stage):
        name, stage = named_stage
        assert stage(spark, documents.limit(0), tables_dir).isEmpty()
        result = stage(spark, documents, tables_dir)
        actual_ids = [row.doc_id for row in result.collect()]
        if name == "packing":
            assert set(actual_ids) == {1, 2, 3, 4, None}
        else:
            assert result.dtypes == documents.dtypes
            assert sorted(actual_ids) == expected_ids.get(name, sorted(set(actual_ids)))

    map_concurrently(spark, check_stage, corpus_pipeline.STAGES)


def test_replicate_documents_repeats_rows_and_updates_columns(spark):
    decisions = create_df(
        spark, build_schema(doc_id=LONG, times=INT), [(1, 0), (2, 2), (2, 2), (3, None)]
    )
    documents = create_texts_df(spark, [(doc_id, "old") for doc_id in (1, 2, 2, 3, 4)])
    result = replicate_documents(
        documents, decisions, F.col("times"), text=F.col("times").cast("string")
    )
    assert to_multiset(result.select("doc_id", "text", "copies")) == to_multiset(
        [(2, "2", "clash")] * 2
    )
