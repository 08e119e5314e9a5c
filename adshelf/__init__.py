"""Daily product recommendations for advertisers, computed with Apache Spark."""

from adshelf.operators.rankings import (
    daily_lists,
    lists_for_dates,
    top_ctr,
    top_product,
)
from adshelf.operators.reads import history, recommendations
from adshelf.operators.statistics import stats_document
from adshelf.operators.traffic import Traffic, filter_active
from adshelf.plans.publishing import (
    backfill,
    catch_up,
    published_table,
    recover_database,
)
from adshelf.session import build_session
from adshelf.sources.database import RankingDatabase

__all__ = [
    "RankingDatabase",
    "Traffic",
    "backfill",
    "build_session",
    "catch_up",
    "daily_lists",
    "filter_active",
    "history",
    "lists_for_dates",
    "published_table",
    "recommendations",
    "recover_database",
    "stats_document",
]
