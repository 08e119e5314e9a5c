"""Query the published lists for one advertiser, all advertisers or an entire request log.

``published`` combines both models' tables: ``model, advertiser_id, date, product_reco, rank``. Reads return the data as
stored. They never fall back to an older list, and duplicate rows from a repeated load count toward the size limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.functions.aggregates import collect_ordered_list
from adshelf.functions.dates import (
    DateLike,
    date_range,
    date_in,
    resolve_date,
    history_window,
)
from adshelf.operators.frames import collect_distinct_dates
from adshelf.operators.joins import fits_broadcast, join_lookup, semi_join
from adshelf.operators.ordering import top_n_per_group
from adshelf.schemas import LIST_KEY, LIST_SIZE, MODELS, WINDOW_DAYS, validate_model
from adshelf.session import LIST_TASK_BYTES, small_tasks
from adshelf.sources.files import materialize

# HTTP status codes for request outcomes.
HTTP_OK = 200
HTTP_BAD_REQUEST = 400
HTTP_NOT_FOUND = 404

HISTORY_COLUMNS = {model: f"{model}_history" for model in MODELS}


def _get_top_list_entries(published: DataFrame, size: int) -> DataFrame:
    return top_n_per_group(published, LIST_KEY, ["rank", "product_reco"], size, "place")


def _collect_list_entries(published: DataFrame, size: int) -> DataFrame:
    entries = collect_ordered_list(F.struct("product_reco", "rank"), "place").alias(
        "recommendations"
    )
    return _get_top_list_entries(published, size).groupBy(*LIST_KEY).agg(entries)


def _get_recent_history_entries(
    published: DataFrame, today: DateLike | None, days: int, size: int
) -> DataFrame:
    recent_entries = published.where(
        F.col("date").between(*history_window(resolve_date(today), days))
    )
    sort_order = [F.desc("date"), "rank", "product_reco"]
    return top_n_per_group(
        recent_entries, ["advertiser_id", "model"], sort_order, days * size, "place"
    )


def _history_entry_struct() -> Column:
    return F.struct(F.col("date").cast("string").alias("date"), "product_reco", "rank")


def recommendations(
    published: DataFrame,
    advertiser_id: str,
    model: str,
    today: DateLike | None = None,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Return an advertiser's ordered list for ``today``, empty if missing. Raise ``ValueError`` for an unknown model."""
    entries = published.where(
        (F.col("model") == validate_model(model))
        & (F.col("date") == resolve_date(today))
        & (F.col("advertiser_id") == advertiser_id)
    )
    top_entries = entries.orderBy("rank", "product_reco").limit(size)
    return (
        _get_top_list_entries(top_entries, size)
        .select("model", "place", "product_reco", "rank")
        .orderBy("place")
    )


def history(
    published: DataFrame,
    advertiser_id: str,
    today: DateLike | None = None,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Return an advertiser's lists for the last ``days`` days, newest first, up to ``days * size`` rows per model."""
    entries = _get_recent_history_entries(
        published.where(F.col("advertiser_id") == advertiser_id), today, days, size
    )
    ordered = entries.select("model", "place", "date", "product_reco", "rank").orderBy(
        F.desc("model"), "place"
    )
    # The limit drops no rows. It tells Spark that the result is small enough to sort without a shuffle.
    return ordered.limit(len(MODELS) * days * size)


def build_recommendation_documents(
    published: DataFrame, today: DateLike | None = None, size: int = LIST_SIZE
) -> DataFrame:
    """Build one document per model and advertiser with a list for ``today``."""
    lists = _collect_list_entries(
        published.where(F.col("date") == resolve_date(today)), size
    )
    return lists.select(
        "model", "advertiser_id", F.col("date").cast("string"), "recommendations"
    )


def build_history_documents(
    published: DataFrame,
    today: DateLike | None = None,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Build one document per advertiser with a recent list, containing a history array for each model."""
    history_arrays = (
        collect_ordered_list(
            _history_entry_struct(), "place", F.col("model") == model
        ).alias(column)
        for model, column in HISTORY_COLUMNS.items()
    )
    return (
        _get_recent_history_entries(published, today, days, size)
        .groupBy("advertiser_id")
        .agg(*history_arrays)
    )


def _filter_by_endpoint(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.where(F.col("endpoint") == endpoint).withColumn(
        "date", F.col("requested_at").cast("date")
    )


def get_distinct_requests(
    requests: DataFrame, endpoint: str, *param_cols: str
) -> DataFrame:
    """Return deduplicated requests to ``endpoint``, with ``request_id``, the request ``date`` and ``param_cols``."""
    return (
        _filter_by_endpoint(requests, endpoint)
        .select("request_id", "date", *param_cols)
        .distinct()
    )


def is_known_model() -> Column:
    """Return whether the ``model`` column is a supported model. Null evaluates to false."""
    return F.coalesce(F.col("model").isin(*MODELS), F.lit(False))


def answer_recommendation_requests(
    requests: DataFrame, published: DataFrame, size: int = LIST_SIZE
) -> DataFrame:
    """Return ``status`` and ``recommendations`` for each recommendation request, as of the request date.

    Only the requested dates are read. Each requested list is truncated and nested once, regardless of request count.
    """
    endpoint_requests = _filter_by_endpoint(requests, "recommendations")
    requested_entries = semi_join(
        published.where(date_in(collect_distinct_dates(endpoint_requests))),
        endpoint_requests.select(*LIST_KEY),
    )
    distinct_requests = get_distinct_requests(
        requests, "recommendations", "advertiser_id", "model"
    )
    responses = join_lookup(
        distinct_requests,
        materialize(_collect_list_entries(requested_entries, size), "lists"),
        LIST_KEY,
        "left",
    )
    list_col = F.col("recommendations")
    status = (
        F.when(~is_known_model(), HTTP_BAD_REQUEST)
        .when(list_col.isNull(), HTTP_NOT_FOUND)
        .otherwise(HTTP_OK)
    )
    return responses.select(
        "request_id",
        status.alias("status"),
        F.coalesce(list_col, F.array()).alias("recommendations"),
    )


def build_history_responses(
    requests: DataFrame,
    published: DataFrame,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Return ``status`` and both models' histories for each history request, as of the request date.

    Reads only the dates in a requested window and, if the keys are small enough to broadcast, only the requested
    advertisers. Each distinct (advertiser, date) history is built once from that advertiser's nested daily lists.
    """
    max_entries = days * size
    endpoint_requests = _filter_by_endpoint(requests, "history")
    distinct_requests = get_distinct_requests(
        requests, "history", "advertiser_id"
    ).withColumnRenamed("date", "today")
    required_days = (
        endpoint_requests.select("advertiser_id", F.col("date").alias("today"))
        .distinct()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("date", F.date_sub("today", F.col("age")))
    )
    history_dates = (
        day
        for today in collect_distinct_dates(endpoint_requests)
        for day in date_range(*history_window(today, days))
    )
    entries = published.where(date_in(history_dates))
    filter_keys = required_days.select("advertiser_id", "date").distinct()
    if fits_broadcast(filter_keys):
        entries = entries.join(
            F.broadcast(filter_keys), filter_keys.columns, "left_semi"
        )
    nested_lists = (
        _get_top_list_entries(entries, max_entries)
        .groupBy(*LIST_KEY)
        .agg(collect_ordered_list(_history_entry_struct(), "place").alias("day"))
    )
    history_arrays = (
        F.slice(
            F.flatten(
                collect_ordered_list(F.col("day"), "age", F.col("model") == model)
            ),
            1,
            max_entries,
        ).alias(column)
        for model, column in HISTORY_COLUMNS.items()
    )
    # Joining on the full list key reuses the partitioning of the nested lists and avoids another shuffle.
    required_lists = required_days.withColumn(
        "model", F.explode(F.lit(list(MODELS)))
    ).hint("merge")
    histories = (
        required_lists.join(nested_lists, list(LIST_KEY))
        .groupBy("advertiser_id", "today")
        .agg(*history_arrays)
    )
    with small_tasks(published.sparkSession, LIST_TASK_BYTES):
        history_lookup = materialize(
            histories.withColumn("status", F.lit(HTTP_OK)), "histories"
        )
    responses = join_lookup(
        distinct_requests, history_lookup, ["advertiser_id", "today"], "left"
    )
    return responses.select(
        "request_id",
        F.coalesce("status", F.lit(HTTP_NOT_FOUND)).alias("status"),
        *(
            F.coalesce(column, F.array()).alias(column)
            for column in HISTORY_COLUMNS.values()
        ),
    )
