"""Entry points that train and apply models on the tables in a data directory and log evaluation metrics."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import (
    anomalies,
    clusters,
    demand,
    embeddings,
    propensity,
    recommendations,
)
from tillhouse.learning.training import EvaluationResult
from tillhouse.sources.inputs import RAW_EVENTS

log = logging.getLogger(__name__)

# Default train/test split: models train on events before this timestamp and are evaluated on the rest.
CUTOFF = datetime(2024, 2, 26, tzinfo=timezone.utc)


def _report_and_get_predictions(model_name: str, result: EvaluationResult) -> DataFrame:
    log.info("%s on the held-out period: %s", model_name, result)
    return result.predictions


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each known user's probability of purchasing in the two weeks from `cutoff`."""
    return _report_and_get_predictions(
        "purchase propensity",
        propensity.purchase_propensity(RAW_EVENTS.read(spark, data_dir), cutoff),
    )


def cart_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that each cart addition at or after `cutoff` converts within a day."""
    return _report_and_get_predictions(
        "cart conversion",
        propensity.cart_conversion(RAW_EVENTS.read(spark, data_dir), cutoff),
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend the top ten products for each user seen before `cutoff`."""
    return _report_and_get_predictions(
        "recommendations",
        recommendations.recommend_products(RAW_EVENTS.read(spark, data_dir), cutoff),
    )


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast each product's daily purchases for the two weeks from `cutoff`."""
    return _report_and_get_predictions(
        "demand forecast",
        demand.forecast_demand(RAW_EVENTS.read(spark, data_dir), cutoff),
    )


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments and return each user's behavioural features and cluster."""
    segmentation = clusters.segment_by_behaviour(RAW_EVENTS.read(spark, data_dir))
    for cluster in sorted(segmentation.clusters().collect()):
        log.info("behaviour segment: %s", cluster.asDict())
    return segmentation.users


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's embedding, trained on browsing sessions, and its most similar products."""
    return embeddings.embed_products(RAW_EVENTS.read(spark, data_dir))


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session for signs of bots, fraud or faulty event producers."""
    return anomalies.score_sessions(RAW_EVENTS.read(spark, data_dir))
