"""Estimate the incremental clicks (lift) a product gains from one day on a published list.

Popular products are more likely to be listed, so a naive comparison is confounded by popularity. Lists are computed
from the previous week, so this module applies coarsened exact matching on that week: a listed product is compared with
unlisted products on the same date that had similar views, impressions and clicks, the same number of listed days, and
the same listing status in the other model. Matching also controls for regression to the mean.

The estimate is observational. Unobserved confounders of listing and clicks can still bias it, and the standard error
assumes that a product's days are independent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_if, sum_columns
from adshelf.functions.dates import date_in, add_days
from adshelf.operators.frames import collect_distinct_dates, union_all
from adshelf.operators.rankings import CONFIDENCE_Z
from adshelf.operators.sliding import Reach, compute_sliding_totals
from adshelf.operators.traffic import Traffic
from adshelf.schemas import (
    DOUBLE,
    LONG,
    MEASURES,
    MODELS,
    PRODUCT_KEY,
    STRING,
    WINDOW_DAYS,
    build_schema,
)
from adshelf.sources.tables import create_empty_df

BINS_PER_DOUBLING = 2

LIFT_SCHEMA = build_schema(
    model=STRING,
    listed_days=LONG,
    matched_days=LONG,
    listed_clicks=DOUBLE,
    unlisted_clicks=DOUBLE,
    extra_clicks=DOUBLE,
    standard_error=DOUBLE,
    extra_clicks_low=DOUBLE,
    extra_clicks_high=DOUBLE,
)


def _build_product_days(
    published_df: DataFrame, traffic: Traffic, list_dates: Sequence[date], days: int
) -> DataFrame:
    """Compute trailing traffic and listing totals, plus same-day listings and clicks, per product and list date.

    Products with no history are included only if listed. Unlisted ones would appear only when clicked, which would
    introduce selection bias.
    """
    date_filter = date_in(
        add_days(list_date, -offset)
        for list_date in list_dates
        for offset in range(days + 1)
    )
    listings_df = published_df.groupBy(
        "advertiser_id", F.col("product_reco").alias("product_id"), "date"
    ).agg(
        *(
            F.bool_or(F.col("model") == model).cast("long").alias(model)
            for model in MODELS
        )
    )
    daily_df = union_all(
        [traffic.where(date_filter).totals("product_id", "date"), listings_df]
    ).fillna(0)
    windows = {name: Reach.days_before(name, days) for name in (*MEASURES, *MODELS)}
    windows |= {f"{model}_today": Reach.same_day(model) for model in MODELS} | {
        "outcome": Reach.same_day("clicks")
    }
    is_eligible = F.greatest(*(name for name in windows if name != "outcome")) > 0
    return compute_sliding_totals(
        daily_df, PRODUCT_KEY, windows, list_dates[0], list_dates[-1]
    ).where(date_in(list_dates) & is_eligible)


def _aggregate_strata(product_days_df: DataFrame) -> DataFrame:
    """Compute the count and mean clicks of listed and unlisted product-days for each model and stratum."""
    treatment_structs = (
        F.struct(
            F.lit(model).alias("model"),
            F.col(model).alias("days_listed"),
            (F.col(f"{model}_today") > 0).alias("is_listed"),
            (F.col(f"{other_model}_today") > 0).alias("is_on_other"),
        )
        for model, other_model in zip(MODELS, reversed(MODELS))
    )
    bins = {
        f"{name}_band": F.floor(BINS_PER_DOUBLING * F.log2(F.col(name) + 1))
        for name in MEASURES
    }
    binned_df = (
        product_days_df.withColumns(bins)
        .groupBy("date", *bins, *MODELS, *(f"{model}_today" for model in MODELS))
        .agg(
            F.count("*").alias("size"),
            *sum_columns("outcome"),
            F.sum(F.pow("outcome", 2)).alias("squares"),
        )
    )
    group_conditions = {"listed": F.col("is_listed"), "unlisted": ~F.col("is_listed")}
    sum_squared_deviations = F.sum("squares") - F.pow(F.sum("outcome"), 2) / F.sum(
        "size"
    )
    return (
        binned_df.select("*", F.inline(F.array(*treatment_structs)))
        .groupBy("model", "date", "days_listed", "is_on_other", *bins)
        .agg(
            *(
                sum_if(condition, "size").alias(group)
                for group, condition in group_conditions.items()
            ),
            *(
                sum_if(condition, "outcome").alias(f"{group}_outcome")
                for group, condition in group_conditions.items()
            ),
            F.try_divide(sum_squared_deviations, F.sum("size") - 1).alias("variance"),
        )
        .where(F.col("listed") > 0)
        .withColumns(
            {
                f"{group}_mean": F.try_divide(f"{group}_outcome", group)
                for group in group_conditions
            }
        )
    )


def estimate_click_lift(
    published_df: DataFrame, traffic: Traffic, days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate each model's ``extra_clicks`` per listed product-day, with a standard error and 95% confidence interval.

    ``listed_days`` counts all distinct listed product-days, and ``matched_days`` counts those matched to an unlisted
    product. ``listed_clicks`` and ``unlisted_clicks`` are the treatment and control means.
    """
    list_dates = collect_distinct_dates(published_df)
    if not list_dates:
        return create_empty_df(published_df.sparkSession, LIFT_SCHEMA)
    strata_df = _aggregate_strata(
        _build_product_days(published_df, traffic, list_dates, days)
    )

    weight = F.when(F.col("unlisted") > 0, F.col("listed")).otherwise(0)

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    lift = weighted_mean(F.col("listed_mean") - F.col("unlisted_mean"))
    variance = F.col("variance") * (
        1 / F.col("listed") + F.try_divide(F.lit(1), "unlisted")
    )
    standard_error = F.try_divide(
        F.sqrt(F.sum(F.pow(weight, 2) * variance)), F.sum(weight)
    )
    return strata_df.groupBy("model").agg(
        F.sum("listed").alias("listed_days"),
        F.sum(weight).alias("matched_days"),
        weighted_mean(F.col("listed_mean")).alias("listed_clicks"),
        weighted_mean(F.col("unlisted_mean")).alias("unlisted_clicks"),
        lift.alias("extra_clicks"),
        standard_error.alias("standard_error"),
        (lift - CONFIDENCE_Z * standard_error).alias("extra_clicks_low"),
        (lift + CONFIDENCE_Z * standard_error).alias("extra_clicks_high"),
    )
