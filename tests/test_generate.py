"""Tests that synthetic data has the expected shapes and distributions and is independent of partitioning."""

import math
import re
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from adshelf.functions.draws import Draws
from adshelf.operators import generate
from adshelf.queries import inputs
from adshelf.schemas import ADVERTISER_IDS, PRODUCT_CATALOG
from tests.support import to_multiset, create_df

PRODUCTS_BY_ADVERTISER = {
    "big": [f"p{i}" for i in range(40)],
    "small": ["p1", "p1", "", None],
    "bare": [None],
}
CATALOG = [
    (advertiser, *entry)
    for advertiser, products in PRODUCTS_BY_ADVERTISER.items()
    for entry in enumerate(products)
] * 2


def assert_matches_distribution(samples, probabilities):
    counts = Counter(samples)
    assert counts.keys() <= probabilities.keys()
    for value, probability in probabilities.items():
        expected = probability * counts.total()
        assert abs(counts[value] - expected) <= 5 * math.sqrt(expected), value


def test_catalog_ids_are_well_formed_distinct_and_uniform(spark):
    catalog = generate.generate_catalog(spark, active=160, inactive=40)
    rows = catalog.collect()
    assert sorted(row[:2] for row in rows) == [
        (advertiser_no, slot) for advertiser_no in range(200) for slot in range(100)
    ]
    assert all(row.active == (row.advertiser_no < 160) for row in rows)
    assert all(
        re.fullmatch(
            "[A-Z0-9]{20} [a-z0-9]{6}", f"{row.advertiser_id} {row.product_id}"
        )
        for row in rows
    )

    advertisers = {row.advertiser_id for row in rows}
    assert (
        len(advertisers)
        == len({(row.advertiser_no, row.advertiser_id) for row in rows})
        == 200
    )
    assert len({row.product_id for row in rows}) > 19_990
    assert generate.get_active_advertisers(catalog).distinct().count() == 160
    char_probs = dict.fromkeys("0123456789abcdefghijklmnopqrstuvwxyz", 1 / 36)
    assert_matches_distribution("".join(advertisers).lower(), char_probs)
    for position in range(6):
        assert_matches_distribution(
            (row.product_id[position] for row in rows), char_probs
        )


def test_logs_sample_advertiser_then_distinct_product(spark):
    logs = generate.generate_logs(
        create_df(spark, PRODUCT_CATALOG, CATALOG), view_rows=7, ad_rows=30_000
    )
    assert sorted(row.row_no for row in logs["product_views"].collect()) == list(
        range(7)
    )
    ads = logs["ads_views"].collect()
    pair_probs = {
        ("big", product): 1 / 80 for product in PRODUCTS_BY_ADVERTISER["big"]
    } | {("small", "p1"): 1 / 4, ("small", ""): 1 / 4}
    assert_matches_distribution(
        ((row.advertiser_id, row.product_id) for row in ads), pair_probs
    )
    assert_matches_distribution(
        (row.type for row in ads), {"impression": 0.99, "click": 0.01}
    )
    assert len(generate.LOG_DATES) == 62 and date(2025, 5, 31) not in generate.LOG_DATES
    day_probs = {
        (advertiser, day): 1 / 124
        for advertiser in ("big", "small")
        for day in generate.LOG_DATES
    }
    assert_matches_distribution(
        ((row.advertiser_id, row.date) for row in ads), day_probs
    )


def test_output_depends_on_seed_but_not_partitioning(
    spark, large_table_spark, monkeypatch
):
    def generate_tables(session, catalog_rows, seed):
        ads = generate.generate_logs(
            create_df(session, PRODUCT_CATALOG, catalog_rows), 0, 300, seed=seed
        )["ads_views"]
        return to_multiset(
            generate.generate_catalog(session, 2, 1, seed=seed)
        ), to_multiset(ads)

    baseline = generate_tables(spark, CATALOG, 4)
    reseeded = generate_tables(spark, CATALOG, 5)
    monkeypatch.setattr(generate, "ROWS_PER_TASK", 13)
    assert generate_tables(large_table_spark, CATALOG[::-1], 4) == baseline
    assert reseeded[0] != baseline[0] and reseeded[1] != baseline[1]


def test_generate_logs_rejects_catalog_without_products(spark):
    with pytest.raises(ValueError, match="at least one catalog product"):
        generate.generate_logs(
            create_df(spark, PRODUCT_CATALOG, [("bare", 0, None)]), 1, 1
        )


@pytest.mark.parametrize("alpha, beta", [(0.2, 5.0), (1.0, 1.0), (40.0, 900.0)])
def test_beta_samples_follow_beta_distribution(spark, alpha, beta):
    log_odds = Draws.keyed(0, "id").beta_log_odds(F.lit(alpha), F.lit(beta))
    samples = 1 / (
        1 + np.exp(-spark.range(50_000).select(log_odds).toArrow()[0].to_numpy())
    )
    levels = np.linspace(0.01, 0.99, 50)
    quantiles = np.quantile(
        np.random.default_rng(0).beta(alpha, beta, 1_000_000), levels
    )
    assert (samples[:, None] <= quantiles).mean(axis=0) == pytest.approx(
        levels, abs=0.01
    )
