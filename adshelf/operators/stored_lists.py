"""Validate, repair and compare published lists.

A list is the rows for one model, advertiser and date. Append-only loads can make a list arbitrarily large, so every
operator here first truncates it or aggregates it by product. This spreads even a heavily skewed list across all tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.functions.aggregates import collect_ordered_list, sum_if
from adshelf.functions.dates import DateLike, as_date, add_days
from adshelf.operators.ordering import top_n_per_group
from adshelf.schemas import LIST_KEY, LIST_SIZE, PUBLISHED, TOP_CTR, TOP_PRODUCT

SERIES_KEY = ("advertiser_id", "model")
# Lists with fewer rows than this can be processed by a single task.
LONG_LIST_ROWS = 500


def _best_rank(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("rank")))


def _deduplicate_products(published: DataFrame) -> DataFrame:
    return published.groupBy(*LIST_KEY, "product_reco").agg(
        F.min("rank").alias("best_rank")
    )


def repair_lists(published: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """Deduplicate products, re-rank them by best stored rank and keep the top ``size``. Valid lists are unchanged."""
    products = _deduplicate_products(published)
    return top_n_per_group(
        products, LIST_KEY, ["best_rank", "product_reco"], size
    ).select(*PUBLISHED.names)


def get_latest_lists(published: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """Return the ``date`` and the repaired, ordered ``products`` of the latest list per model and advertiser."""
    newest_first = [F.desc("date"), "best_rank", "product_reco"]
    top_entries = (
        top_n_per_group(
            _deduplicate_products(published), SERIES_KEY, newest_first, size
        )
        .groupBy("model", "advertiser_id")
        .agg(
            F.max("date").alias("date"),
            collect_ordered_list(F.struct("date", "product_reco"), "rank").alias(
                "products"
            ),
        )
    )
    # If the latest list is short, the top entries can include products from older lists.
    latest_entries = F.filter("products", lambda entry: entry["date"] == F.col("date"))
    return top_entries.withColumn("products", latest_entries["product_reco"])


def audit_lists(published: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """Return the lists that violate a ranking constraint, with a count for each violation type."""
    entries = published.groupBy(*LIST_KEY, "product_reco", "rank").agg(
        F.count("*").alias("copies")
    )
    by_rank_and_by_product = entries.groupingSets(
        [[*LIST_KEY, "rank"], [*LIST_KEY, "product_reco"]],
        *LIST_KEY,
        "rank",
        "product_reco"
    ).agg(
        (F.grouping("rank") == 0).alias("is_rank"),
        F.sum("copies").alias("rows"),
        F.count("*").alias("entries"),
    )

    is_rank = F.col("is_rank")
    has_conflict = F.col("entries") > 1
    is_valid = F.col("rank").between(1, size)
    expected_rank_count = F.greatest(F.least(F.max("rank"), F.lit(size)), F.lit(0))
    violations = {
        "repeated_rows": sum_if(is_rank, "rows") - sum_if(is_rank, "entries"),
        "contested_ranks": F.count_if(is_rank & has_conflict),
        "repeated_products": F.count_if(~is_rank & has_conflict),
        "missing_ranks": expected_rank_count - F.count_if(is_rank & is_valid),
        "invalid_ranks": sum_if(is_rank & ~is_valid, "rows"),
    }
    audit = by_rank_and_by_product.groupBy("model", "advertiser_id", "date").agg(
        sum_if(is_rank, "rows").alias("row_count"),
        *(count.alias(name) for name, count in violations.items())
    )
    return audit.where(F.greatest(*violations) > 0)


def check_list_health(published: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """Flag whether each list violates the ``audit_lists`` constraints (``is_damaged``) or is oversized (``is_long``).

    Both flags depend only on a list's top rows, so one shuffle is enough and each task sends at most that many per list.
    """
    row_count = F.count("*")
    rank = F.col("rank")
    row_limit = max(LONG_LIST_ROWS, size + 2)
    top_rows = top_n_per_group(
        published, LIST_KEY, [F.asc_nulls_last("rank")], row_limit, "place"
    )
    is_damaged = (
        (F.count_if((rank != F.col("place")) | (rank > size)) > 0)
        | (F.count_if(rank.isNull()) > 1)
        | (F.count(rank) == 0)
        | (F.size(F.collect_set(F.struct("product_reco"))) < row_count)
    )
    return top_rows.groupBy(*LIST_KEY).agg(
        is_damaged.alias("is_damaged"), (row_count == row_limit).alias("is_long")
    )


def compute_rank_changes(published: DataFrame, today: DateLike) -> DataFrame:
    """Return products that ``entered``, ``dropped`` out, or moved ``up`` or ``down`` from yesterday to ``today``."""
    yesterday = add_days(today, -1)
    today = as_date(today)
    ranks = (
        published.where(F.col("date").between(yesterday, today))
        .groupBy("model", "advertiser_id", "product_reco")
        .agg(
            _best_rank(F.col("date") == yesterday).alias("old_rank"),
            _best_rank(F.col("date") == today).alias("new_rank"),
        )
    )
    old, new = F.col("old_rank"), F.col("new_rank")
    movement = (
        F.when(old.isNull(), "entered")
        .when(new.isNull(), "dropped")
        .when(new < old, "up")
        .otherwise("down")
    )
    return ranks.where(~old.eqNullSafe(new)).withColumn("movement", movement)


def compute_list_churn(published: DataFrame) -> DataFrame:
    """Count products ``kept``, ``entered`` and ``dropped`` since the previous list for the same advertiser and model.

    A product is retained if its previous appearance was on the previous list's date, which avoids a self-join. Both
    window functions operate on one row per date.
    """
    listings = published.groupBy(*SERIES_KEY, "product_reco").agg(
        F.sort_array(F.collect_set("date")).alias("dates")
    )
    cohorts = (
        listings.select(
            *SERIES_KEY, "dates", F.posexplode("dates").alias("index", "date")
        )
        .groupBy(
            *SERIES_KEY, "date", F.get("dates", F.col("index") - 1).alias("last_listed")
        )
        .agg(F.count("*").alias("products"))
    )
    lists = (
        cohorts.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "date")
        .agg(
            F.sum("products").alias("size"),
            F.max("last_listed").alias("last_listed"),
            F.max_by("products", "last_listed").alias("last_listed_products"),
        )
    )
    by_date = Window.partitionBy(*SERIES_KEY).orderBy("date")
    retained = F.when(
        F.col("last_listed") == F.col("previous_date"), F.col("last_listed_products")
    ).otherwise(0)
    entered = F.col("size") - retained
    dropped = F.col("previous_size") - retained
    return (
        lists.withColumns(
            {
                "previous_date": F.lag("date").over(by_date),
                "previous_size": F.lag("size").over(by_date),
            }
        )
        .where(F.col("previous_date").isNotNull())
        .select(
            "model",
            "advertiser_id",
            "date",
            "previous_date",
            retained.alias("kept"),
            entered.alias("entered"),
            dropped.alias("dropped"),
            ((entered + dropped) / (retained + entered + dropped)).alias("churn"),
        )
    )


def compute_model_agreement(published: DataFrame) -> DataFrame:
    """Compute the product overlap and mean rank gap between the two models, per advertiser and date."""
    ranks = published.groupBy("advertiser_id", "date", "product_reco").agg(
        _best_rank(F.col("model") == TOP_PRODUCT).cast("long").alias("view_rank"),
        _best_rank(F.col("model") == TOP_CTR).alias("ctr_rank"),
    )
    rank_gap = F.abs(F.col("view_rank") - F.col("ctr_rank"))
    return ranks.groupBy("advertiser_id", "date").agg(
        F.count("view_rank").alias("view_products"),
        F.count("ctr_rank").alias("ctr_products"),
        F.count(rank_gap).alias("common_products"),
        (F.count(rank_gap) / F.count("*")).alias("overlap"),
        F.avg(rank_gap).alias("mean_rank_gap"),
    )


def reconcile_lists(
    stored: DataFrame, fresh: DataFrame, size: int = LIST_SIZE
) -> DataFrame:
    """Compare one day's ``stored`` lists with valid ``fresh`` lists of up to ``size`` rows, per model and advertiser."""
    combined = stored.withColumnRenamed("rank", "stored_rank").unionByName(
        fresh, allowMissingColumns=True
    )
    products = combined.groupBy("model", "advertiser_id", "product_reco").agg(
        (F.count("stored_rank") > 0).alias("is_stored"),
        F.collect_set(
            F.when(F.col("stored_rank").between(1, size), F.col("stored_rank"))
        ).alias("stored_ranks"),
        F.min("rank").alias("fresh_rank"),
    )
    return products.groupBy("model", "advertiser_id").agg(
        F.count_if("is_stored").alias("stored_products"),
        F.count("fresh_rank").alias("fresh_products"),
        F.count_if(F.col("is_stored") & F.col("fresh_rank").isNotNull()).alias(
            "common_products"
        ),
        F.count_if(F.array_contains("stored_ranks", F.col("fresh_rank"))).alias(
            "same_rank"
        ),
    )
