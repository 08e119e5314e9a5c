"""Date and schedule helpers for the daily job.

The run for a *logical date* starts at 01:45 UTC the next day. Its lists are labeled with that next day, the *list
date*, and are computed from the days before the list date. Timestamps are timezone-naive and interpreted as UTC, so
nothing here depends on the session time zone.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from adshelf.schemas import TIMESTAMP, WINDOW_DAYS

DateLike = date | str

# The time of day at which the nightly run starts.
RUN_TIME = "INTERVAL '01:45' HOUR TO MINUTE"


def as_date(day: DateLike) -> date:
    """Convert a date, datetime or ``yyyy-MM-dd`` string to a date."""
    if isinstance(day, datetime):
        return day.date()
    return day if isinstance(day, date) else date.fromisoformat(day)


def resolve_date(day: DateLike | None) -> date:
    """Return ``day`` as a date, defaulting to today in UTC."""
    return as_date(datetime.now(timezone.utc) if day is None else day)


def add_days(day: DateLike, days: int) -> date:
    """Return the date ``days`` days after ``day``."""
    return as_date(day) + timedelta(days=days)


def date_range(start_date: DateLike, end_date: DateLike) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    num_days = (as_date(end_date) - as_date(start_date)).days + 1
    if num_days < 1:
        raise ValueError(f"the range ends ({end_date}) before it starts ({start_date})")
    return [add_days(start_date, offset) for offset in range(num_days)]


def get_list_date(logical_date: DateLike) -> date:
    """Return the list date of the run for ``logical_date``."""
    return add_days(logical_date, 1)


def ranking_window(list_date: DateLike, days: int = WINDOW_DAYS) -> tuple[date, date]:
    """Return the start and end dates of a list's lookback window, which excludes the list date."""
    if days < 1:
        raise ValueError(f"a window needs at least one day, not {days}")
    return add_days(list_date, -days), add_days(list_date, -1)


def window_days(list_date: DateLike, days: int = WINDOW_DAYS) -> list[date]:
    """Return all dates in the ``ranking_window``."""
    return date_range(*ranking_window(list_date, days))


def history_window(today: DateLike, days: int = WINDOW_DAYS) -> tuple[date, date]:
    """Return the start and end dates of the list history window, which includes ``today``."""
    return ranking_window(add_days(today, 1), days)


def date_in(dates: Iterable[DateLike]) -> Column:
    """Build a predicate that checks whether ``date`` is in ``dates``.

    An IN filter prunes Parquet files better than a range filter. One outlier dated 1970 or 2099 makes a row group's
    min/max statistics useless, but dictionary filtering can still skip the group if it has none of the given dates.
    """
    literals = ", ".join(f"DATE '{day}'" for day in sorted(set(map(as_date, dates))))
    return F.expr(f"date IN ({literals})") if literals else F.lit(False)


def next_run_date(received_at: Column) -> Column:
    """Return the list date of the first run that starts at or after ``received_at``."""
    shifted_ts = received_at - F.expr(f"{RUN_TIME} + INTERVAL 1 MICROSECOND")
    return F.date_add(shifted_ts.cast("date"), 1)


def run_start_time(list_date: DateLike) -> Column:
    """Return the timestamp at which the run producing the lists for ``list_date`` reads its inputs."""
    return F.lit(as_date(list_date)).cast(TIMESTAMP) + F.expr(RUN_TIME)


def to_utc_instant(timestamp: Column) -> Column:
    """Convert a timezone-naive UTC timestamp to the ``TimestampType`` that watermarks require."""
    since_epoch = timestamp - F.lit("1970-01-01").cast(TIMESTAMP)
    return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))
