"""Jobs that publish lists: ranking file loads, date range backfills and outage recovery."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.functions.dates import DateLike, as_date, date_range
from adshelf.operators.frames import union_all
from adshelf.operators.ingest import check_ranking_rows
from adshelf.operators.rankings import to_published_schema, lists_for_dates
from adshelf.operators.traffic import Traffic
from adshelf.schemas import (
    DELIVERED_RANKINGS,
    LIST_SIZE,
    MODELS,
    PUBLISHED,
    STRING,
    WINDOW_DAYS,
    extend_schema,
)
from adshelf.session import COUNT_TASK_BYTES, cached, small_tasks
from adshelf.sources.database import RankingDatabase
from adshelf.sources.files import create_scratch_folder
from adshelf.sources.ranking_files import RankingFiles
from adshelf.sources.tables import Partition, Table


def published_table(spark: SparkSession, base_path: str) -> Table:
    """Return both models' date-partitioned tables as one table, so a single write can publish both."""
    return Table(
        spark,
        f"{base_path}/published",
        PUBLISHED,
        ("model", "date"),
        sort_by=("advertiser_id",),
    )


def rejected_rankings_table(spark: SparkSession, base_path: str) -> Table:
    """Return the quarantine table of invalid ranking file rows and their rejection reasons."""
    schema = extend_schema(DELIVERED_RANKINGS, reason=STRING)
    return Table(
        spark, f"{base_path}/quarantine/rankings", schema, ("model", "file_date")
    )


def get_day_partitions(
    list_dates: Iterable[DateLike], models: Sequence[str] = MODELS
) -> list[Partition]:
    """Return the ``(model, date)`` partitions of the published tables for the given dates."""
    return [(model, str(as_date(day))) for day in list_dates for model in models]


@contextmanager
def _validate_and_quarantine(
    delivered: DataFrame, quarantine: Table, days: Sequence[Partition], size: int
) -> Iterator[DataFrame]:
    """Quarantine invalid ranking rows for ``days`` and yield the valid ones. Caching avoids reparsing the files."""
    with cached(delivered) as cached_df:
        valid_df, rejected_df = check_ranking_rows(cached_df, size)
        quarantine.replace(rejected_df, days)
        yield valid_df


def load_ranking_files(
    files: RankingFiles,
    list_date: DateLike,
    database: RankingDatabase,
    quarantine: Table,
    multiline: bool = False,
) -> None:
    """Atomically append the valid rows from both of a day's ranking files to the database."""
    delivered_df = files.read_delivered(list_date, multiline)
    with _validate_and_quarantine(
        delivered_df, quarantine, get_day_partitions([list_date]), LIST_SIZE
    ) as valid_df:
        database.append(valid_df)


def replace_day(
    files: RankingFiles,
    list_date: DateLike,
    published: Table,
    quarantine: Table,
    database: RankingDatabase | None = None,
) -> None:
    """Overwrite a day in ``published`` and ``database`` with its valid ranking file rows, regardless of producer."""
    partitions = get_day_partitions([list_date])
    with _validate_and_quarantine(
        files.read_delivered(list_date), quarantine, partitions, LIST_SIZE
    ) as valid_df:
        published.replace(valid_df, partitions)
        if database:
            database.append(valid_df, [list_date])


def republish(delivered: DataFrame, published: Table, quarantine: Table) -> None:
    """Overwrite each delivered ``(model, date)`` partition with its deduplicated valid rows, even if there are none."""
    known_models_df = delivered.where(F.col("model").isin(*MODELS))
    partitions = quarantine.partitions_of(known_models_df)
    valid_df, rejected_df = check_ranking_rows(known_models_df)
    quarantine.replace(rejected_df, partitions)
    published.replace(valid_df.distinct(), partitions)


def backfill(
    traffic: Traffic,
    published: Table,
    start_date: DateLike,
    end_date: DateLike,
    models: Sequence[str] = MODELS,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
    database: RankingDatabase | None = None,
) -> DataFrame:
    """Recompute and overwrite the lists from ``start_date`` through ``end_date`` in one job, then read them back.

    Every date uses the current active advertisers and all rows received so far; see ``replay_runs`` for point-in-time
    results. If ``database`` is given, the dates are also overwritten there, in one transaction each.
    """
    list_dates = date_range(start_date, end_date)
    partitions = get_day_partitions(list_dates, models)
    lists_df = to_published_schema(
        lists_for_dates(traffic, list_dates, models, days, size)
    )
    with small_tasks(published.spark, COUNT_TASK_BYTES):
        published.replace(lists_df, partitions)
    for day in list_dates if database else ():
        database.append(
            published.read(get_day_partitions([day], models)), [day], models
        )
    return published.read(partitions)


def find_missing_partitions(
    published: Table, start_date: DateLike, end_date: DateLike
) -> list[Partition]:
    """Return the ``(model, date)`` partitions in the date range that have no rows."""
    expected = get_day_partitions(date_range(start_date, end_date))
    return sorted(
        set(expected) - set(published.partitions_of(published.read(expected)))
    )


def catch_up(
    traffic: Traffic,
    published: Table,
    start_date: DateLike,
    end_date: DateLike,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
) -> list[Partition]:
    """Backfill only the missing partitions in the date range and return them."""
    published.recover()
    missing = find_missing_partitions(published, start_date, end_date)
    if missing:
        published.replace(_build_lists_for_partitions(traffic, missing, days, size))
    return missing


def recover_database(
    traffic: Traffic,
    database: RankingDatabase,
    files: RankingFiles,
    quarantine: Table,
    start_date: DateLike,
    end_date: DateLike,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
    multiline: bool = False,
) -> list[Partition]:
    """Backfill only the partitions in the date range that are missing from the database and return them.

    Partitions with a ranking file are loaded from its valid rows; the rest are computed from ``traffic`` in one job.
    Each date is appended in one transaction, so a retry resumes with the dates that are still missing.
    """
    existing_dates = {
        model: database.dates(model, start_date, end_date) for model in MODELS
    }
    missing = [
        (model, str(day))
        for model in MODELS
        for day in date_range(start_date, end_date)
        if day not in existing_dates[model]
    ]
    partitions_to_load = [
        (model, day) for model, day in missing if files.has(model, day)
    ]
    staging = published_table(
        database.spark, create_scratch_folder(database.spark, "recovered")
    )
    if partitions_to_load:
        delivered_df = union_all(
            files.read_delivered(day, multiline, [model])
            for model, day in partitions_to_load
        )
        with _validate_and_quarantine(
            delivered_df, quarantine, partitions_to_load, size
        ) as valid_df:
            staging.replace(valid_df, partitions_to_load)
    if partitions_to_compute := [
        partition for partition in missing if partition not in partitions_to_load
    ]:
        staging.replace(
            _build_lists_for_partitions(traffic, partitions_to_compute, days, size)
        )
    staged_partitions = staging.partitions_of(staging.read())
    for day in sorted({day for _, day in staged_partitions}):
        models = [model for model in MODELS if (model, day) in staged_partitions]
        database.append(staging.read(get_day_partitions([day], models)), models=models)
    return sorted(missing)


def _build_lists_for_partitions(
    traffic: Traffic, partitions: Sequence[Partition], days: int, size: int
) -> DataFrame:
    model_dfs = (
        lists_for_dates(
            traffic,
            [day for name, day in partitions if name == model],
            [model],
            days,
            size,
        )
        for model in MODELS
    )
    return to_published_schema(union_all(model_dfs))
