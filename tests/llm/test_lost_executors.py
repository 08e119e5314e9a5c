"""The pipeline filters, samples and packs the same documents when Spark recomputes lost shuffle output."""

import corpus_pipeline
from tests.support import (
    LARGE_TABLE_SETTINGS,
    to_multiset,
    losing_shuffle_output,
    create_session,
)


def test_output_is_deterministic_after_shuffle_loss(spark, small_tables):
    expected = to_multiset(corpus_pipeline.run(spark, small_tables).drop("ids"))
    large_table_session = create_session(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.shuffle.partitions": "4"}
    )
    with losing_shuffle_output(large_table_session):
        assert (
            to_multiset(
                corpus_pipeline.run(large_table_session, small_tables).drop("ids")
            )
            == expected
        )
