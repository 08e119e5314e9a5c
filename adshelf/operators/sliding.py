"""Compute sliding-window totals of daily data for multiple dates in a single pass."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.functions.dates import DateLike, as_date
from adshelf.sources.balance import repartition_by_size, estimate_task_count

# Target bytes of stored log per task for a single total. Each additional total produces more and wider delta rows.
BYTES_PER_TASK = 12 * 2**20


class Reach(NamedTuple):
    """Sliding-window spec: a row's ``amount`` column counts from ``first`` through ``last`` days after its date.

    ``first`` can be a column name when the start offset varies by row.
    """

    amount: str
    first: int | str
    last: int

    @classmethod
    def days_before(cls, amount: str, days: int) -> "Reach":
        """Create a trailing window that covers the ``days`` days before each date."""
        return cls(amount, 1, days)

    @classmethod
    def same_day(cls, amount: str) -> "Reach":
        """Create a window that covers only the date itself."""
        return cls(amount, 0, 0)


def _build_window_deltas(totals: Mapping[str, Reach]) -> Column:
    """Build an array of the days a row enters or leaves a window, with the delta to each total."""
    deltas_by_offset = defaultdict(lambda: dict.fromkeys(totals, F.lit(0).cast("long")))
    for name, spec in totals.items():
        deltas_by_offset[spec.first][name] = F.col(spec.amount)
        deltas_by_offset[spec.last + 1][name] = -F.col(spec.amount)

    def build_delta_struct(offset: int | str) -> Column:
        day = F.unix_date(F.date_add("date", offset)).alias("_day")
        return F.struct(
            day,
            *(delta.alias(name) for name, delta in deltas_by_offset[offset].items()),
        )

    return F.array(*map(build_delta_struct, deltas_by_offset))


def estimate_sliding_tasks(df: DataFrame, totals: Collection[str]) -> int | None:
    """Estimate the tasks ``compute_sliding_totals`` needs for the source tables of ``df``; None if one per core suffices."""
    return estimate_task_count(df, BYTES_PER_TASK // len(totals))


def needs_extra_tasks(daily_df: DataFrame, totals: Mapping[str, Reach]) -> bool:
    """Return whether ``compute_sliding_totals`` needs more than one task per core."""
    return estimate_sliding_tasks(daily_df, totals) is not None


def compute_sliding_totals(
    daily_df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Reach],
    first: DateLike,
    last: DateLike,
    partition_keys: Sequence[str] = (),
    filter_df: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute the named ``totals`` per key and ``date`` from ``first`` through ``last``, omitting all-zero rows.

    ``daily_df`` must already be aggregated by day, so the number of dates bounds the rows per key. Each row emits a
    positive delta when it enters a window and a negative delta when it leaves; the totals are running sums of these
    deltas. This takes one shuffle regardless of window length. Rows are exploded after the shuffle, which adaptive
    query execution cannot anticipate, so the task count is derived from the log size.

    Rows with the same ``partition_keys`` (a subset of ``keys``) are colocated in the output. If ``filter_df`` is given,
    it must hold distinct ``partition_keys`` values, and only matching rows are counted; the join reuses the same
    partitioning. ``tasks`` sets the partition count explicitly; input already partitioned that way is not reshuffled.
    """
    # Sorting is fastest with the highest-cardinality key first.
    sort_keys = list(reversed(keys))
    ordered_window = Window.partitionBy(*sort_keys).orderBy("_day")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # A join doubles the number of sorts per task, so halve the target size.
    task_bytes = BYTES_PER_TASK // len(totals) // (1 if filter_df is None else 2)
    shuffle_keys = partition_keys or sort_keys
    shuffled = (
        daily_df.repartition(tasks, *shuffle_keys)
        if tasks
        else repartition_by_size(daily_df, shuffle_keys, task_bytes)
    )
    if filter_df is not None:
        # Use an inner join: a semi join would be pushed below the repartition and need its own shuffle.
        shuffled = shuffled.join(filter_df.hint("merge"), list(partition_keys))
    deltas = shuffled.select(*keys, F.inline(_build_window_deltas(totals)))
    intervals = deltas.select(
        *keys,
        F.greatest("_day", F.unix_date(F.lit(as_date(first)))).alias("_from"),
        F.least(
            F.lead("_day").over(ordered_window) - 1, F.unix_date(F.lit(as_date(last)))
        ).alias("_through"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in totals),
    )
    should_emit = (F.col("_from") <= F.col("_through")) & (
        sum(F.abs(name) for name in totals) > 0
    )
    totals_by_day = intervals.where(should_emit).withColumn(
        "_day", F.explode(F.sequence("_from", "_through"))
    )
    return totals_by_day.select(
        *keys, F.date_from_unix_date("_day").alias("date"), *totals
    )
