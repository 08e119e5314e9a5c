"""Constants, defaults and explicit schemas shared by all jobs.

Schemas are never inferred: ``000042`` and ``1e5`` are valid product ids and must remain strings.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Ranking model names, also used to name the published tables.
TOP_PRODUCT = "top_product"
TOP_CTR = "top_ctr"
MODELS = (TOP_PRODUCT, TOP_CTR)

# Default lookback window and number of products per recommendation list.
WINDOW_DAYS = 7
LIST_SIZE = 20

# Ad event types included in the metrics.
IMPRESSION = "impression"
CLICK = "click"

PRODUCT_KEY = ("advertiser_id", "product_id")
LIST_KEY = ("advertiser_id", "date", "model")
MEASURES = ("views", "impressions", "clicks")

STRING = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended to the fields of ``schema``."""
    return StructType(schema.fields + build_schema(**columns).fields)


ADVERTISER_IDS = build_schema(advertiser_id=STRING)
PRODUCT_VIEWS = build_schema(advertiser_id=STRING, product_id=STRING, date=DATE)
ADS_VIEWS = build_schema(
    advertiser_id=STRING, product_id=STRING, type=STRING, date=DATE
)

LOG_SCHEMAS = {"product_views": PRODUCT_VIEWS, "ads_views": ADS_VIEWS}
INPUT_SCHEMAS = {"advertiser_ids": ADVERTISER_IDS, **LOG_SCHEMAS}
LOG_NAME_BY_MODEL = {TOP_PRODUCT: "product_views", TOP_CTR: "ads_views"}

RECEIVED_PRODUCT_VIEWS = extend_schema(PRODUCT_VIEWS, received_at=TIMESTAMP)
RECEIVED_ADS_VIEWS = extend_schema(ADS_VIEWS, received_at=TIMESTAMP)

RANKING_FILE = build_schema(
    advertiser_id=STRING, date=DATE, product_id=STRING, rank=INT
)
RANKING_FILE_TEXT = build_schema(
    advertiser_id=STRING, date=STRING, product_id=STRING, rank=STRING
)
DELIVERED_RANKINGS = extend_schema(RANKING_FILE_TEXT, model=STRING, file_date=DATE)

MODEL_TABLE = build_schema(
    advertiser_id=STRING, date=DATE, product_reco=STRING, rank=INT
)
PUBLISHED = build_schema(
    model=STRING, advertiser_id=STRING, date=DATE, product_reco=STRING, rank=INT
)

ADVERTISER_SNAPSHOTS = build_schema(advertiser_id=STRING, ds=DATE)
PRODUCT_CATALOG = build_schema(advertiser_id=STRING, slot=INT, product_id=STRING)
CSV_LINES = build_schema(file_path=STRING, line_no=LONG, line=STRING)
API_REQUESTS = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    endpoint=STRING,
    advertiser_id=STRING,
    model=STRING,
)


def validate_model(model: str) -> str:
    """Return ``model``, or raise ``ValueError`` if it is not a supported ranking model."""
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; use one of {', '.join(MODELS)}")
    return model
