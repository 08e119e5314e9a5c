"""Generate synthetic advertisers, catalogs and logs of any size for load tests.

Every value is a deterministic function of the seed and the row number, so the output does not depend on partitioning.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.functions.dates import DateLike, as_date, date_range
from adshelf.functions.draws import Draws
from adshelf.operators.frames import union_with_label
from adshelf.operators.joins import join_lookup
from adshelf.operators.ordering import with_row_number
from adshelf.schemas import CLICK, IMPRESSION, LOG_SCHEMAS, PRODUCT_KEY
from adshelf.session import map_concurrently
from adshelf.sources.files import materialize

# Standard load test settings: id lengths, table sizes, click share, and 62 dates (excluding 31 May).
SEED = 4
ADVERTISER_ID_LENGTH = 20
PRODUCT_ID_LENGTH = 6
CATALOG_SIZE = 100
STANDARD_SIZES = {
    "active": 20,
    "inactive": 5,
    "products": CATALOG_SIZE,
    "views": 200_000,
    "ads": 200_000,
}
CLICK_SHARE = 0.01
LOG_DATES = tuple(
    day for day in date_range("2025-04-28", "2025-06-29") if day != date(2025, 5, 31)
)

ROWS_PER_TASK = 2_000_000


def _partitioned_range(
    spark: SparkSession, name: str, count: int, rows_each: int = 1
) -> DataFrame:
    """Return the range ``[0, count)`` with enough partitions for each value to expand into ``rows_each`` rows."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count * rows_each // ROWS_PER_TASK
    )
    return spark.range(0, count, numPartitions=num_partitions).toDF(name)


def generate_catalog(
    spark: SparkSession,
    active: int,
    inactive: int,
    products: int = CATALOG_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Generate ``products`` rows of ``advertiser_no, slot, advertiser_id, active, product_id`` per advertiser."""
    if products < 1:
        raise ValueError(f"an advertiser needs at least one product, not {products}")
    rng = Draws.keyed(seed, "advertiser_no")
    return (
        _partitioned_range(spark, "advertiser_no", active + inactive, products)
        .withColumn(
            "advertiser_id", rng.fork("advertiser").identifier(ADVERTISER_ID_LENGTH)
        )
        .select(
            "advertiser_no",
            F.explode(F.sequence(F.lit(0), F.lit(products - 1))).alias("slot"),
            "advertiser_id",
        )
        .withColumn("active", F.col("advertiser_no") < active)
        .withColumn(
            "product_id", F.lower(rng.fork(F.col("slot")).identifier(PRODUCT_ID_LENGTH))
        )
    )


def get_active_advertisers(catalog: DataFrame) -> DataFrame:
    """Return the ids of the active advertisers in a generated catalog."""
    return catalog.where(F.col("active") & (F.col("slot") == 0)).select("advertiser_id")


def _index_catalog(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct offers keyed by ``offer_no``, and each advertiser's offer range keyed by ``shop_no``.

    An offer is an advertiser-product pair. Its ``chance`` is its sampling probability within the advertiser.
    """
    offers = catalog.select(*PRODUCT_KEY).dropna()
    entries = union_with_label(
        "kind", {"offer": offers, "shop": offers.select("advertiser_id")}
    ).distinct()
    numbered = materialize(
        with_row_number(entries, ["kind"], PRODUCT_KEY, "number"), "catalog"
    )
    is_offer = F.col("kind") == "offer"
    advertisers = numbered.groupBy("advertiser_id").agg(
        F.min(F.when(~is_offer, F.col("number"))).alias("shop_no"),
        F.min(F.when(is_offer, F.col("number"))).alias("first_offer"),
        F.count_if(is_offer).alias("offers"),
    )
    advertisers = materialize(advertisers, "shops")
    with_counts = join_lookup(
        numbered.where(is_offer), advertisers, ["advertiser_id"], weight="offers"
    )
    weighted_offers = with_counts.select(
        F.col("number").alias("offer_no"),
        *PRODUCT_KEY,
        (1 / F.col("offers")).alias("chance"),
    )
    return materialize(weighted_offers, "offers"), advertisers.drop("advertiser_id")


def generate_logs(
    catalog: DataFrame,
    view_rows: int,
    ad_rows: int,
    dates: Sequence[DateLike] = LOG_DATES,
    click_share: float = CLICK_SHARE,
    seed: int = SEED,
) -> dict[str, DataFrame]:
    """Generate the product view and ad logs, keyed by table name, each with a zero-based ``row_no``.

    Each row uniformly samples an advertiser, one of its distinct products and a date. The catalog is numbered so that an
    advertiser's products are contiguous, which turns advertiser and product sampling into joins on integer keys.
    """
    spark = catalog.sparkSession
    offers, advertisers = _index_catalog(catalog)
    num_advertisers = advertisers.count()
    if view_rows + ad_rows > 0 and not (num_advertisers and dates):
        raise ValueError(
            "log rows need at least one catalog product and one date to draw from"
        )
    date_array = F.lit([as_date(day) for day in dates]).cast("array<date>")

    def generate_log(name: str, num_rows: int) -> DataFrame:
        rng = Draws.keyed(seed, F.lit(name), "row_no")
        visits = _partitioned_range(spark, "row_no", num_rows).withColumn(
            "shop_no", 1 + rng.fork("advertiser").index(num_advertisers)
        )
        offer_no = F.col("first_offer") + rng.fork("product").index(F.col("offers"))
        sampled_offers = join_lookup(
            visits, advertisers, ["shop_no"], weight=F.lit(1)
        ).select("row_no", offer_no.alias("offer_no"))
        events = join_lookup(
            sampled_offers, offers, ["offer_no"], weight="chance"
        ).withColumns(
            {
                "type": F.when(
                    rng.fork("type").uniform() < click_share, CLICK
                ).otherwise(IMPRESSION),
                "date": F.get(
                    date_array, rng.fork("date").index(len(dates)).cast("int")
                ),
            }
        )
        return events.select("row_no", *LOG_SCHEMAS[name].names)

    row_counts = {"product_views": view_rows, "ads_views": ad_rows}
    return dict(
        zip(
            row_counts,
            map_concurrently(
                spark, lambda name: generate_log(name, row_counts[name]), row_counts
            ),
        )
    )
