"""Input tables and reporting dates used by the queries."""

import dataclasses
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adshelf import schemas
from adshelf.functions.dates import get_list_date
from adshelf.operators.frames import union_with_label
from adshelf.operators.traffic import Traffic
from adshelf.plans.publishing import published_table
from adshelf.sources.tables import Table

LOGICAL_DATE = date(2025, 6, 24)
LIST_DATE = get_list_date(LOGICAL_DATE)
TODAY = date(2025, 6, 21)
FIRST_LIST_DATE = date(2025, 6, 1)
LAST_LIST_DATE = date(2025, 6, 30)
FIRST_LOG_DATE = date(2025, 5, 19)
LAST_LOG_DATE = date(2025, 6, 29)

TABLE_SCHEMAS = {
    "advertiser_ids": schemas.ADVERTISER_IDS,
    "product_views": schemas.RECEIVED_PRODUCT_VIEWS,
    "ads_views": schemas.RECEIVED_ADS_VIEWS,
    "advertiser_snapshots": schemas.ADVERTISER_SNAPSHOTS,
    "product_catalog": schemas.PRODUCT_CATALOG,
    "csv_lines": schemas.CSV_LINES,
    "ranking_files": schemas.DELIVERED_RANKINGS,
    "stored_top_product": schemas.MODEL_TABLE,
    "stored_top_ctr": schemas.MODEL_TABLE,
    "api_requests": schemas.API_REQUESTS,
}


@dataclasses.dataclass(frozen=True)
class Dataset:
    """A directory containing ``<table>.parquet`` for each table in ``TABLE_SCHEMAS``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def inputs(self) -> dict[str, DataFrame]:
        """Return the daily job's three inputs, keyed by name."""
        return {name: self[name] for name in schemas.INPUT_SCHEMAS}

    def active_traffic(self) -> Traffic:
        """Return traffic from both logs for currently active advertisers."""
        return Traffic.of(**self.inputs())

    def active_views(self) -> Traffic:
        """Return product view traffic for currently active advertisers."""
        return Traffic.of(
            product_views=self["product_views"], advertiser_ids=self["advertiser_ids"]
        )

    def active_ads(self) -> Traffic:
        """Return ad traffic for currently active advertisers."""
        return Traffic.of(
            ads_views=self["ads_views"], advertiser_ids=self["advertiser_ids"]
        )

    def all_traffic(self) -> Traffic:
        """Return traffic from both logs for all advertisers."""
        return Traffic.of(self["product_views"], self["ads_views"])

    def published(self) -> DataFrame:
        """Union both stored tables, labeling each row with a ``model`` column."""
        return union_with_label(
            "model", {model: self[f"stored_{model}"] for model in schemas.MODELS}
        )

    def copy_published(self, base_path: str) -> Table:
        """Create published tables under ``base_path``, seeded from the stored tables."""
        table = published_table(self.spark, base_path)
        dataclasses.replace(table, sort_by=()).replace(self.published())
        return table
