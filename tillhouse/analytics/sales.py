"""Traffic and revenue by time, product and segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    substring,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tillhouse.functions import attributes
from tillhouse.functions.clock import (
    HOUR_MS,
    event_date,
    floor_div,
    utc_date,
    week_start,
)
from tillhouse.functions.events import (
    filter_events_with_id,
    filter_events_with_valid_time,
)
from tillhouse.functions.measures import (
    activity_aggregates,
    is_event_type,
    revenue,
    sum_columns,
    total,
)
from tillhouse.history.segments import with_reporting_segment
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.sequences import Sequences, running_sum
from tillhouse.schema import CATEGORIES, PURCHASE
from tillhouse.session import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
ABC_THRESHOLDS = {"A": 0.8, "B": 0.95}
ABC_DEFAULT_CLASS = "C"


def daily_kpis(raw_events: DataFrame) -> DataFrame:
    """Return daily event counts by type, exact user and buyer counts, units, revenue and conversion rate."""
    per_user = (
        filter_events_with_valid_time(raw_events)
        .groupBy(event_date().alias("date_key"), "user_key")
        .agg(
            *activity_aggregates(),
            total(when(is_event_type(PURCHASE), col("quantity"))).alias("units"),
        )
    )
    day_type = attributes.day_type(attributes.day_of_week(col("date_key")))
    return (
        per_user.groupBy("date_key")
        .agg(
            day_type.alias("day_type"),
            *sum_columns("events", "views", "carts", "purchases"),
            count("user_key").alias("users"),
            count(when(col("purchases") > 0, col("user_key"))).alias("buyers"),
            *sum_columns("units", "revenue"),
        )
        .withColumn("conversion", try_divide("buyers", "users"))
    )


def weekly_traffic_profile(raw_events: DataFrame) -> DataFrame:
    """Return events and sales for all 168 hours of the week, plus events averaged over that weekday's active dates."""
    hour = col("hour")
    hourly = (
        filter_events_with_valid_time(raw_events)
        .groupBy(floor_div(col("event_ts"), HOUR_MS).alias("hour"))
        .agg(*activity_aggregates())
        .withColumn("date", utc_date(hour * HOUR_MS))
    )
    # Flag each date's first hour with events so the same aggregation can count distinct dates.
    observed = hourly.select(
        attributes.day_of_week(col("date")).alias("day_of_week"),
        pmod(hour, lit(24)).cast("int").alias("hour_of_day"),
        "events",
        "purchases",
        "revenue",
        (hour == F.min(hour).over(Window.partitionBy("date"))).alias("opens_date"),
    )
    hour_spine = raw_events.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) AS day_of_week", "int(id % 24) AS hour_of_day"
    )
    return (
        observed.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            attributes.day_type(col("day_of_week")).alias("day_type"),
            *(
                total(col(name)).alias(name)
                for name in ("events", "purchases", "revenue")
            ),
            count_if("opens_date").alias("days"),
        )
        .withColumn("days", F.sum("days").over(Window.partitionBy("day_of_week")))
        .withColumn("events_per_day", try_divide("events", "days"))
    )


def category_revenue_trend(raw_events: DataFrame) -> DataFrame:
    """Return category revenue per date with events, plus its 7-day average, month-to-date total and 7-day lag."""
    category = attributes.category(col("product_key"))
    daily = (
        filter_events_with_valid_time(raw_events)
        .groupBy(event_date().alias("date_key"))
        .agg(*(revenue(category == name).alias(name) for name in CATEGORIES))
        .unpivot("date_key", list(CATEGORIES), "category", "revenue")
    )
    # Each window partition holds at most one row per calendar day.
    epoch_day = unix_date("date_key")
    category_window = Window.partitionBy("category").orderBy(epoch_day)
    month_window = Window.partitionBy("category", trunc("date_key", "month")).orderBy(
        epoch_day
    )
    return daily.withColumns(
        {
            "mean_7d": F.sum("revenue").over(category_window.rangeBetween(-6, 0)) / 7,
            "month_to_date": F.sum("revenue").over(month_window),
            "week_before": coalesce(
                F.sum("revenue").over(category_window.rangeBetween(-7, -7)), lit(0.0)
            ),
        }
    )


def revenue_cube(raw_events: DataFrame, user_history: DataFrame) -> DataFrame:
    """Cube purchases, exact buyer counts and revenue by month, day type, category and segment at purchase time.

    A null dimension value marks a subtotal. Purchases are pre-aggregated per buyer because the cube
    expands each row into 16 grouping sets.
    """
    purchases = filter_events_with_valid_time(raw_events, event_type=PURCHASE).drop(
        "quantity"
    )
    per_buyer = (
        with_reporting_segment(purchases, user_history)
        .groupBy(
            substring(event_date().cast("string"), 1, 7).alias("sale_month"),
            attributes.day_type(attributes.day_of_week(event_date())).alias("day_type"),
            attributes.category(col("product_key")).alias("category"),
            "segment",
            "user_key",
        )
        .agg(count("*").alias("purchases"), revenue())
    )
    return per_buyer.cube("sale_month", "day_type", "category", "segment").agg(
        *sum_columns("purchases"),
        count_distinct("user_key").alias("buyers"),
        *sum_columns("revenue"),
    )


def top_products(raw_events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products per week and category by revenue rounded to cents, breaking ties by lowest key."""
    weekly = (
        filter_events_with_valid_time(raw_events, "product_key", event_type=PURCHASE)
        .groupBy(week_start(event_date()).alias("week_start"), "product_key")
        .agg(
            attributes.category(col("product_key")).alias("category"),
            count("*").alias("purchases"),
            revenue(),
        )
    )
    ranked = top_per_group(
        weekly,
        ["week_start", "category"],
        [F.round("revenue", 2).desc(), "product_key"],
        top_n,
    )
    return ranked.select(
        "week_start", "category", "place", "product_key", "purchases", "revenue"
    )


def product_conversion(raw_events: DataFrame) -> DataFrame:
    """Return event counts by type, viewers, viewers who also purchased, conversion rate and revenue per product."""
    per_user = (
        filter_events_with_id(raw_events, "product_key")
        .groupBy("product_key", "user_key")
        .agg(*activity_aggregates())
    )
    is_viewer = col("user_key").isNotNull() & (col("views") > 0)
    viewers = count_if(is_viewer)
    converted = count_if(is_viewer & (col("purchases") > 0))
    return per_user.groupBy("product_key").agg(
        attributes.category(col("product_key")).alias("category"),
        *sum_columns("views", "carts", "purchases"),
        viewers.alias("viewers"),
        converted.alias("converted_viewers"),
        try_divide(converted, viewers).alias("conversion"),
        *sum_columns("revenue"),
    )


def abc_classes(raw_events: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative share, without a single-task sort."""
    products = materialize(
        filter_events_with_id(raw_events, "product_key", event_type=PURCHASE)
        .groupBy("product_key")
        .agg(revenue())
        .withColumn("descending", -F.round("revenue", 2))
        .where(col("descending") < 0),
        "product-revenue",
    )
    product_count, total_revenue = products.agg(count("*"), F.sum("revenue")).first()
    ranked = Sequences.of(products, [], ["descending", "product_key"]).with_running(
        place=running_sum(lit(1)), so_far=running_sum(col("revenue"))
    )
    # Set the last share to exactly 1: the running sum and total add in different orders, so rounding can differ.
    cumulative_share = when(col("place") == product_count, 1.0).otherwise(
        col("so_far") / lit(total_revenue)
    )
    preceding_share = (col("so_far") - col("revenue")) / lit(total_revenue)
    abc_class = coalesce(
        *(
            when(preceding_share < threshold, name)
            for name, threshold in ABC_THRESHOLDS.items()
        ),
        lit(ABC_DEFAULT_CLASS),
    )
    return ranked.rows.select(
        "product_key",
        "revenue",
        "place",
        cumulative_share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
