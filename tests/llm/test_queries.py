"""Run every corpus query on sample, edge-case and empty tables, comparing with DuckDB reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from adshelf.llm import queries
from tests.llm.corpus import TABLES, build_edge_case_tables, write_tables
from tests.support import to_multiset, get_physical_plan, create_session

NATIVE_QUERIES = (
    "url_verdicts",
    "boilerplate_removal",
    "license_scan",
    "domain_mix",
    "exact_duplicates",
)
NON_NATIVE_QUERIES = (
    "packed_sequences",
    "near_duplicates",
    "nearest_embeddings",
    "toxicity_scores",
    "language_identification",
)
SETTINGS = {
    "small": {"spark.sql.shuffle.partitions": "4"},
    "odd": {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty": {"spark.sql.shuffle.partitions": "1"},
}


@pytest.fixture(scope="module")
def folders(small_tables, tmp_path_factory):
    return {
        "small": small_tables,
        "odd": write_tables(
            str(tmp_path_factory.mktemp("odd")), build_edge_case_tables()
        ),
        "empty": write_tables(str(tmp_path_factory.mktemp("empty")), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases concurrently and yield their futures, keyed by query name and dataset."""

    def run_query(name: str, tables: str):
        result = getattr(queries, name)(
            create_session(spark, SETTINGS[tables]), folders[tables]
        )
        return result.columns, get_physical_plan(result), to_multiset(result)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", NATIVE_QUERIES + NON_NATIVE_QUERIES)
def test_query_plan_and_results(name, tables, folders, results):
    columns, plan, rows = results[name, tables].result()
    forbidden_operators = [
        "CartesianProduct",
        "NestedLoopJoin",
        *(["Python", "Arrow", "RDD"] if name in NATIVE_QUERIES else []),
    ]
    assert not [operator for operator in forbidden_operators if operator in plan]
    assert bool(rows) == (tables != "empty")
    if reference_sql := getattr(queries, f"{name.upper()}_SQL", None):
        with duckdb.connect() as connection:
            for table in TABLES:
                connection.read_parquet(
                    f"{folders[tables]}/{table}.parquet"
                ).create_view(table)
            expected = connection.sql(reference_sql)
            assert columns == expected.columns
            assert rows == to_multiset(expected.fetchall())
