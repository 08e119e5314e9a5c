"""Four cumulative statistics over the published lists.

``advertisers``   advertisers that ever had a most-viewed list, active or not
``most_varied``   advertisers with the most distinct products on their most-viewed lists
``top_product``   most frequent products in the most-viewed table, across advertisers
``top_ctr``       most frequent products in the click-through table, across advertisers

The flat format has the columns ``statistic, place, subject, amount``. Ties are broken by ascending subject.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.functions.aggregates import collect_ordered_list, sum_if, sum_columns
from adshelf.functions.dates import DateLike, resolve_date
from adshelf.operators.frames import union_all
from adshelf.operators.joins import join_lookup
from adshelf.operators.ordering import top_n_per_group
from adshelf.operators.reads import get_distinct_requests
from adshelf.schemas import MODELS, TOP_PRODUCT
from adshelf.session import LIST_TASK_BYTES, small_tasks_for
from adshelf.sources.balance import repartition_by_size
from adshelf.sources.files import materialize

ADVERTISERS = "advertisers"
MOST_VARIED = "most_varied"
STATISTICS = (ADVERTISERS, MOST_VARIED, *MODELS)

# Maximum number of subjects reported per statistic.
TOP_SUBJECT_COUNT = 5


def _filter_as_of(published: DataFrame, today: DateLike | None) -> DataFrame:
    return published.where(F.col("date") <= resolve_date(today))


def _filter_top_product(published: DataFrame) -> DataFrame:
    return published.where(F.col("model") == TOP_PRODUCT)


def compute_advertiser_variation(
    published: DataFrame, today: DateLike | None = None
) -> DataFrame:
    """Count distinct products (``variation``) and dates (``list_days``) in each advertiser's most-viewed lists."""
    return (
        _filter_top_product(_filter_as_of(published, today))
        .groupBy("advertiser_id")
        .agg(
            F.count_distinct("product_reco").alias("variation"),
            F.count_distinct("date").alias("list_days"),
        )
    )


def count_product_appearances(
    published: DataFrame, today: DateLike | None = None
) -> DataFrame:
    """Count each product's rows per model and the distinct advertisers it was recommended to."""
    model_counts = (
        F.count_if(F.col("model") == model).alias(f"{model}_count") for model in MODELS
    )
    by_product = _filter_as_of(published, today).groupBy("product_reco")
    return by_product.agg(
        *model_counts, F.count_distinct("advertiser_id").alias("advertisers")
    )


def get_top_subjects(amounts: DataFrame, *keys: str) -> DataFrame:
    """Return the top five subjects by ``amount`` per statistic and ``keys``, with their rank in ``place``."""
    return top_n_per_group(
        amounts,
        [*keys, "statistic"],
        [F.desc("amount"), "subject"],
        TOP_SUBJECT_COUNT,
        "place",
    )


def compute_statistics(
    published: DataFrame, today: DateLike | None = None
) -> DataFrame:
    """Compute the four statistics as of ``today`` in flat format, scanning each table once."""
    owner = F.when(F.col("model") == TOP_PRODUCT, F.col("advertiser_id")).alias("owner")
    contributions = F.stack(
        F.lit(2),
        "model",
        "product_reco",
        "count",
        F.lit(MOST_VARIED),
        "owner",
        F.lit(1).cast("long"),
    )
    amounts = (
        _filter_as_of(published, today)
        .groupBy("model", "product_reco", owner)
        .count()
        .select(contributions.alias("statistic", "subject", "amount"))
        .where(F.col("subject").isNotNull())
        .groupBy("statistic", "subject")
        .agg(*sum_columns("amount"))
    )
    # Referencing amount keeps the subplan identical in both union branches, so Spark computes it only once.
    advertiser_count = amounts.agg(
        F.count(F.when(F.col("statistic") == MOST_VARIED, F.col("amount"))).alias(
            "amount"
        )
    )
    advertiser_stat = advertiser_count.withColumns(
        {"statistic": F.lit(ADVERTISERS), "place": F.lit(1)}
    )
    return union_all([get_top_subjects(amounts), advertiser_stat]).select(
        "statistic", "place", "subject", "amount"
    )


def _build_document_fields() -> list[Column]:
    """Build the aggregates that nest flat statistics into a document, using the field names consumers expect."""

    def collect_top_subjects(
        statistic: str, subject_field: str, amount_field: str
    ) -> Column:
        entry = F.struct(
            F.col("subject").alias(subject_field), F.col("amount").alias(amount_field)
        )
        return collect_ordered_list(entry, "place", F.col("statistic") == statistic)

    return [
        sum_if(F.col("statistic") == ADVERTISERS, "amount").alias(
            "total_advertisers_activos"
        ),
        collect_top_subjects(
            MOST_VARIED, "advertiser_id", "unique_recos_top_product"
        ).alias("advertisers_mas_variables"),
        *(
            collect_top_subjects(model, "product_reco", "count").alias(f"top_5_{model}")
            for model in MODELS
        ),
    ]


def stats_document(published: DataFrame, today: DateLike | None = None) -> DataFrame:
    """Return the four statistics as of ``today`` as exactly one nested row."""
    return compute_statistics(published, today).agg(*_build_document_fields())


def _compute_daily_increments(published: DataFrame) -> DataFrame:
    """Compute the daily increase in each subject's amount. The advertiser count uses an empty string as its subject."""

    def select_increments(
        df: DataFrame, statistic: Column, subject: Column
    ) -> DataFrame:
        return df.select(statistic.alias("statistic"), subject.alias("subject"), "date")

    def count_increments(*dfs: DataFrame) -> DataFrame:
        return (
            union_all(dfs)
            .groupBy("statistic", "subject", "date")
            .agg(F.count("*").alias("gain"))
        )

    def get_first_dates(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.min("date").alias("date"))

    new_products = get_first_dates(
        _filter_top_product(published), "advertiser_id", "product_reco"
    )
    appearances = select_increments(published, F.col("model"), F.col("product_reco"))
    variation = select_increments(
        new_products, F.lit(MOST_VARIED), F.col("advertiser_id")
    )
    with small_tasks_for(published, LIST_TASK_BYTES):
        increments = materialize(count_increments(variation, appearances), "gains")
    new_advertisers = get_first_dates(
        increments.where(F.col("statistic") == MOST_VARIED), "subject"
    )
    return increments.unionByName(
        count_increments(
            select_increments(new_advertisers, F.lit(ADVERTISERS), F.lit(""))
        )
    )


def compute_statistics_by_day(
    published: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Compute the flat statistics ``as_of`` each ``date`` in ``days`` (default: every publication date).

    Amounts never decrease, so a subject in the top five on any day was also in the top five of the subjects updated on
    the day it last increased. Only those five candidates per day are carried forward, rather than every subject.
    """
    increments = _compute_daily_increments(published)
    subject_window = Window.partitionBy("subject", "statistic").orderBy("date")
    by_subject = repartition_by_size(
        increments, ["subject", "statistic"], 2 * LIST_TASK_BYTES
    )
    candidates = get_top_subjects(
        by_subject.withColumn("amount", F.sum("gain").over(subject_window)), "date"
    )

    default_amount = F.when(F.col("statistic") == ADVERTISERS, F.lit(0).cast("long"))
    requested_stats = (
        (increments if days is None else days)
        .select("date")
        .distinct()
        .withColumn("statistic", F.explode(F.lit(list(STATISTICS))))
        .withColumns(
            {"is_asked": F.lit(True), "subject": F.lit(""), "amount": default_amount}
        )
    )
    entry = F.when(
        F.col("amount").isNotNull(),
        F.struct((-F.col("amount")).alias("order"), "subject", "amount"),
    )
    cumulative_window = Window.partitionBy("statistic").orderBy("date")
    leaderboards = (
        union_all([candidates, requested_stats])
        .groupBy("statistic", "date")
        .agg(
            F.collect_list(entry).alias("entries"),
            F.bool_or("is_asked").alias("is_asked"),
        )
        .withColumn(
            "board",
            F.sort_array(F.flatten(F.collect_list("entries").over(cumulative_window))),
        )
        .where("is_asked")
    )
    subjects = F.col("board.subject")
    top_subjects = F.slice(F.array_distinct(subjects), 1, TOP_SUBJECT_COUNT)
    return leaderboards.select(
        "*", F.posexplode(top_subjects).alias("index", "subject")
    ).select(
        F.col("date").alias("as_of"),
        "statistic",
        (F.col("index") + 1).alias("place"),
        F.when(F.col("statistic") != ADVERTISERS, F.col("subject")).alias("subject"),
        F.element_at(
            "board.amount", F.array_position(subjects, F.col("subject")).cast("int")
        ).alias("amount"),
    )


def build_stats_responses(requests: DataFrame, published: DataFrame) -> DataFrame:
    """Build the statistics document for each stats request, as of the request date."""
    stats_requests = get_distinct_requests(requests, "stats")
    documents = (
        compute_statistics_by_day(published, stats_requests)
        .groupBy(F.col("as_of").alias("date"))
        .agg(*_build_document_fields())
    )
    return join_lookup(
        stats_requests, materialize(documents, "documents"), ["date"]
    ).drop("date")
