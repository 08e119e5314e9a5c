"""Convert daily snapshots of active advertisers into activity periods.

A period has the columns ``advertiser_id, valid_from, valid_to, snapshots``. ``valid_to`` is the first later snapshot
date without the advertiser, or null while the period is open. A missing snapshot does not close a period.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def extend_periods(
    open_periods: DataFrame, snapshots: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Extend or close ``open_periods`` and start new ones from the next ``snapshot_dates``, given in ascending order.

    Uses gaps and islands: snapshot dates are indexed from 1, with open periods at index 0. Consecutive indexes differ
    from their row number by a constant, which identifies the period. Each advertiser has at most one row per date.
    """
    date_array = F.lit(list(snapshot_dates))
    active_days = (
        snapshots.where(
            F.col("advertiser_id").isNotNull() & F.col("ds").isin(snapshot_dates)
        )
        .select("advertiser_id", F.col("ds").alias("valid_from"))
        .distinct()
        .withColumns(
            {
                "day_no": F.array_position(date_array, F.col("valid_from")),
                "snapshots": F.lit(1).cast("long"),
            }
        )
    )
    existing_periods = open_periods.drop("valid_to").withColumn(
        "day_no", F.lit(0).cast("long")
    )
    period_id = F.col("day_no") - F.row_number().over(
        Window.partitionBy("advertiser_id").orderBy("day_no")
    )
    return (
        active_days.unionByName(existing_periods)
        .withColumn("period_no", period_id)
        .groupBy("advertiser_id", "period_no")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.get(date_array, F.max("day_no").cast("int")).alias("valid_to"),
            F.sum("snapshots").alias("snapshots"),
        )
        .drop("period_no")
    )
