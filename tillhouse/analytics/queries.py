"""Entry points that run the analytics reports on the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import audience, baskets, journeys, sales, sessions
from tillhouse.sources.inputs import RAW_EVENTS, RUN_AT, USER_HISTORY


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, buyers and revenue for each day."""
    return sales.daily_kpis(RAW_EVENTS.read(spark, data_dir))


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and sales by day of week and hour of day."""
    return sales.weekly_traffic_profile(RAW_EVENTS.read(spark, data_dir))


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with its 7-day moving average, month-to-date total and 7-day lag."""
    return sales.category_revenue_trend(RAW_EVENTS.read(spark, data_dir))


def star_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by month, day type, product category and user segment, with all subtotals."""
    return sales.revenue_cube(
        RAW_EVENTS.read(spark, data_dir), USER_HISTORY.read(spark, data_dir)
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each week and category."""
    return sales.top_products(RAW_EVENTS.read(spark, data_dir))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, revenue and the viewer-to-buyer conversion rate for each product."""
    return sales.product_conversion(RAW_EVENTS.read(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return sales.abc_classes(RAW_EVENTS.read(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new users and exact daily, 7-day and 30-day active user counts."""
    return audience.rolling_active_users(RAW_EVENTS.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue by weekly user cohort and week offset."""
    return audience.cohort_retention(RAW_EVENTS.read(spark, data_dir))


def repeat_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase interval statistics for each repeat buyer."""
    return audience.repeat_purchase_intervals(RAW_EVENTS.read(spark, data_dir))


def user_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_AT
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return audience.rfm_scores(RAW_EVENTS.read(spark, data_dir), as_of)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events and return a summary of each session."""
    return sessions.summarise_sessions(
        sessions.sessionize(RAW_EVENTS.read(spark, data_dir))
    )


def top_browse_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common sequences of three viewed products."""
    return sessions.top_browse_paths(RAW_EVENTS.read(spark, data_dir))


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with bot-like event rates, by day."""
    return sessions.burst_users(RAW_EVENTS.read(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user-product pairs that progress from view to cart to purchase, in that order, within a week."""
    return journeys.ordered_funnel(RAW_EVENTS.read(spark, data_dir))


def abandoned_carts(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return cart additions with no purchase within a day, valued at list price."""
    return journeys.abandoned_carts(RAW_EVENTS.read(spark, data_dir), run_at)


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last view of that product within a 7-day lookback window."""
    return journeys.purchase_attribution(RAW_EVENTS.read(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought by the same user on the same day, with confidence and lift."""
    return baskets.find_product_pairs(RAW_EVENTS.read(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of any size from purchase baskets."""
    return baskets.find_frequent_itemsets(RAW_EVENTS.read(spark, data_dir))
