"""Machine learning queries. Predictive models train on data before ``CUTOFF`` and predict the following week."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.functions.dates import add_days
from adshelf.learning import clicks, lift, prior, weekdays
from adshelf.operators.rankings import aggregate_shown_products
from adshelf.queries.dataset import FIRST_LOG_DATE, LAST_LOG_DATE, LIST_DATE, Dataset
from adshelf.sources.files import materialize, create_scratch_folder
from adshelf.sources.ranking_files import RankingFiles

CUTOFF = date(2025, 6, 23)
LEARNED_MODEL = "top_clicks"


def smoothed_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's CTR with shrinkage toward a prior fitted across all products."""
    return prior.compute_smoothed_ctr(Dataset(spark, sf_dir).active_ads(), LIST_DATE)


def exploring_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build CTR lists using Thompson sampling to explore products with few impressions."""
    dataset = Dataset(spark, sf_dir)
    return prior.rank_by_thompson_sampling(
        dataset.active_ads(), dataset["product_catalog"], LIST_DATE
    )


def learned_click_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, save and reload a click model, then predict CTR for every product shown in the following week."""
    traffic = Dataset(spark, sf_dir).active_traffic()
    model_path = f"{create_scratch_folder(spark, 'clicks')}/model"
    history = clicks.ClickHistory.before(traffic, CUTOFF)
    clicks.train_rate_model(history).save(model_path)
    holdout_df = aggregate_shown_products(traffic, add_days(CUTOFF, 7))
    return clicks.predict_rates(
        GeneralizedLinearRegressionModel.load(model_path), history, holdout_df
    )


def learned_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a third model on both logs, write its ranking file, and return the lists with predicted clicks."""
    history = clicks.ClickHistory.before(
        Dataset(spark, sf_dir).active_traffic(), CUTOFF
    )
    lists_df = materialize(
        clicks.rank_by_predicted_clicks(
            clicks.train_click_count_model(history), history
        ),
        "lists",
    )
    files = RankingFiles(spark, create_scratch_folder(spark, "rankings"))
    files.write(LEARNED_MODEL, CUTOFF, lists_df.withColumn("date", F.lit(CUTOFF)))
    return lists_df


def learned_view_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast one week of daily views per active advertiser and join the actual views."""
    traffic = Dataset(spark, sf_dir).active_views()
    forecasts_df = weekdays.forecast_views(
        traffic, FIRST_LOG_DATE, add_days(CUTOFF, -1)
    )
    return weekdays.with_actual_views(
        forecasts_df, traffic.between(CUTOFF, LAST_LOG_DATE)
    )


def advertiser_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster active advertisers into four segments by their day-of-week view pattern."""
    return weekdays.segment_advertisers(
        Dataset(spark, sf_dir).active_views().between(FIRST_LOG_DATE, LAST_LOG_DATE)
    )


def list_click_lift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate, per model, the incremental clicks a product gains from one day on a published list."""
    dataset = Dataset(spark, sf_dir)
    return lift.estimate_click_lift(dataset.published(), dataset.all_traffic())
