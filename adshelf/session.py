"""Spark session creation, configuration and job execution helpers."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A log row takes only a few bytes in Parquet, so even small files benefit from being split across tasks.
    "spark.sql.files.openCostInBytes": "512k",
}

SMALL_TASK_BYTES = 16 * 2**20
# Ranked lists repeat advertiser, date and rank values, so their files hold several times as many rows as log files.
LIST_TASK_BYTES = 4 * 2**20
# Aggregating a large log by product and day keeps an in-memory entry for nearly every input row of a task.
COUNT_TASK_BYTES = 8 * 2**20
# Full-row deduplication keeps nearly every row in memory, and compacted files have the fewest bytes per row.
DISTINCT_TASK_BYTES = 2 * 2**20
# Maps each task size setting to the divisor applied to the target bytes per task.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.files.openCostInBytes": 32,
}
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Minimum ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_GROWTH_FACTOR = 2
MAX_TASKS = 100_000

_task_limits: dict[
    SparkSession, tuple[dict[str, str | None], list[tuple[int, int]]]
] = {}
_task_limits_lock = threading.Lock()
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_ref_counts_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``settings`` and the recommended defaults. Job results do not depend on them."""
    spark = (
        SparkSession.builder.appName("adshelf")
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    set_defaults(spark, RECOMMENDED_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` not already set on the cluster or session, and return their keys."""
    current_settings = spark.conf.getAll
    missing_keys = [key for key in settings if key not in current_settings]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``set_defaults`` within the context. Defaults are reference-counted, so contexts may overlap."""
    with _default_ref_counts_lock:
        held_keys = {key for key in settings if _default_ref_counts[spark, key]} | set(
            set_defaults(spark, settings)
        )
        _default_ref_counts.update((spark, key) for key in held_keys)
    try:
        yield
    finally:
        with _default_ref_counts_lock:
            for key in held_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def small_tasks(
    spark: SparkSession, most_bytes: int = SMALL_TASK_BYTES, shuffle_tasks: int = 0
) -> Iterator[None]:
    """Target at most ``most_bytes`` of file or shuffle input per task for jobs run within the context.

    Spark sizes tasks by compressed bytes, but a row that compresses to a few bytes takes about a hundred in a sort or
    hash table. Shuffles start with at least ``shuffle_tasks`` partitions. Existing settings that produce smaller tasks
    are preserved. Contexts may overlap; the last to exit restores the original session settings.
    """
    with _task_limits_lock:
        if spark not in _task_limits:
            keys = (*TASK_SIZE_SETTINGS, INITIAL_PARTITIONS_SETTING)
            _task_limits[spark] = ({key: spark.conf.get(key, None) for key in keys}, [])
        original, limits = _task_limits[spark]
        limits.append((most_bytes, shuffle_tasks))
        _apply_task_limits(spark, original, limits)
    try:
        yield
    finally:
        with _task_limits_lock:
            limits.remove((most_bytes, shuffle_tasks))
            if not limits:
                del _task_limits[spark]
            _apply_task_limits(spark, original, limits)


def small_tasks_for(
    rows: DataFrame, most_bytes: int = SMALL_TASK_BYTES
) -> AbstractContextManager[None]:
    """Return a ``small_tasks`` context whose shuffle partition count scales with the source size of ``rows``.

    Adaptive execution coalesces small partitions of an aggregation or window, but never splits large ones.
    """
    shuffle_tasks = min(
        SHUFFLE_GROWTH_FACTOR * source_bytes(rows) // most_bytes, MAX_TASKS
    )
    return small_tasks(rows.sparkSession, most_bytes, shuffle_tasks)


def _apply_task_limits(
    spark: SparkSession,
    original: Mapping[str, str | None],
    limits: Sequence[tuple[int, int]],
) -> None:
    settings: dict[str, str | int | None] = dict(original)
    if limits:
        parse_bytes = getattr(
            spark._jvm, "org.apache.spark.network.util.JavaUtils"
        ).byteStringAsBytes
        max_bytes = min(size for size, _ in limits)
        shuffle_tasks = max(tasks for _, tasks in limits)
        for key, divisor in TASK_SIZE_SETTINGS.items():
            if (
                original[key] is None
                or parse_bytes(original[key]) > max_bytes // divisor
            ):
                settings[key] = max_bytes // divisor
        if shuffle_tasks > int(
            original[INITIAL_PARTITIONS_SETTING] or get_shuffle_partitions(spark)
        ):
            settings[INITIAL_PARTITIONS_SETTING] = shuffle_tasks
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return spark.conf.get("spark.master").split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def planned_bytes(rows: DataFrame) -> int:
    """Return the optimizer's file-based size estimate, which ignores filters and grouping. Triggers no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of ``rows``, excluding those of unknown size. Triggers no job."""
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < unknown_size)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the independent Spark jobs ``func(item)`` concurrently and return their results in order.

    This overlaps one job's stragglers with another's work. The first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent ``actions`` with ``map_concurrently`` and return their results."""
    return map_concurrently(spark, lambda action: action(), actions)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so executor loss only causes recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
