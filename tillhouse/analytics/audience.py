"""Audience analytics: active users, cohort retention, repeat purchases and RFM scores.

Events are aggregated to one row per user and day or week before any window function runs, so each user's
window partition is bounded by the number of calendar days, regardless of that user's event count.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    median,
    sequence,
    when,
)

from tillhouse.functions.clock import epoch_ms, event_date, utc_date, week_start
from tillhouse.functions.events import filter_events_with_valid_time
from tillhouse.functions.measures import revenue, sum_columns, total
from tillhouse.operators.sequences import Sequences, running_sum
from tillhouse.schema import PURCHASE
from tillhouse.session import materialize


def rolling_active_users(
    raw_events: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return new users and exact active users per trailing window for each date with events.

    On any date, a user is counted only through their most recent active day. Active days are therefore grouped
    by how long they remain the most recent, and only those counts, not per-user rows, are exploded to later dates.
    """
    active_days = (
        filter_events_with_valid_time(raw_events, "user_key")
        .select("user_key", event_date().alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_key").orderBy("day")
    days_as_latest = least(
        datediff(lead("day").over(user_window), "day"), lit(max(window_days))
    )
    user_counts = (
        active_days.withColumns(
            {
                "stays_latest": days_as_latest,
                "is_first": lag("day").over(user_window).isNull(),
            }
        )
        .groupBy("day", "stays_latest")
        .agg(count("*").alias("users"), count_if("is_first").alias("newcomers"))
    )
    age = col("age")
    return (
        user_counts.withColumn(
            "age", explode(sequence(lit(0), col("stays_latest") - 1))
        )
        .groupBy(date_add("day", age).alias("date_key"))
        .agg(
            F.sum(when(age == 0, col("newcomers"))).alias("new_users"),
            *(
                total(when(age < days, col("users"))).alias(f"users_{days}d")
                for days in window_days
            ),
        )
        .where(col("new_users").isNotNull())
    )


def cohort_retention(raw_events: DataFrame) -> DataFrame:
    """Return active users, retention and revenue by cohort (week of first event) and week offset."""
    cohort_weeks = (
        filter_events_with_valid_time(raw_events, "user_key")
        .groupBy("user_key", week_start(event_date()).alias("week"))
        .agg(revenue())
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_key")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active_users"), *sum_columns("revenue"))
    )
    # Every cohort member is active in week 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_weeks.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_users"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
        "revenue",
    )


def repeat_purchase_intervals(raw_events: DataFrame) -> DataFrame:
    """Return purchase day count, first and last date, and gaps in days for users who bought on multiple dates."""
    purchase_dates = (
        filter_events_with_valid_time(raw_events, "user_key", event_type=PURCHASE)
        .select("user_key", event_date().alias("date"))
        .distinct()
    )
    gap_days = datediff(
        "date", lag("date").over(Window.partitionBy("user_key").orderBy("date"))
    )
    return (
        purchase_dates.withColumn("gap", gap_days)
        .groupBy("user_key")
        .agg(
            count("*").alias("purchase_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
        )
        .where(col("purchase_days") > 1)
    )


def rfm_scores(
    raw_events: DataFrame, as_of: datetime, num_quantiles: int = 5
) -> DataFrame:
    """Return each buyer's recency, frequency and revenue before `as_of`, with a quantile score for each."""
    purchases = filter_events_with_valid_time(
        raw_events, "user_key", event_type=PURCHASE
    ).where(col("event_ts") < epoch_ms(as_of))
    recency = datediff(utc_date(lit(epoch_ms(as_of))), utc_date(F.max("event_ts")))
    buyers = materialize(
        purchases.groupBy("user_key").agg(
            recency.alias("recency_days"), count("*").alias("purchases"), revenue()
        ),
        "buyers",
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("purchases"),
        "m_score": F.round("revenue", 2),
    }
    return buyers.withColumns(_build_quantile_scores(buyers, metrics, num_quantiles))


def _build_quantile_scores(
    df: DataFrame, metrics: dict[str, Column], num_quantiles: int
) -> dict[str, Column]:
    """Build a score expression per metric: 1 + floor(`num_quantiles` * fraction of rows with a lower value).

    Only the minimum metric value for each score is collected, so rows are scored without a join or a global sort.
    """
    histogram = (
        df.select(
            *(metric.cast("double").alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    ranked = (
        Sequences.of(histogram, ["name"], ["merit"])
        .with_running(at_most=running_sum(col("count")))
        .rows
    )
    score_expr = expr(
        f"int(1 + {num_quantiles} * (at_most - count) div {max(df.count(), 1)})"
    ).alias("score")
    thresholds = ranked.groupBy("name", score_expr).agg(F.min("merit")).collect()

    cases_by_metric = defaultdict(list)
    for name, score, lower_bound in sorted(thresholds, reverse=True):
        cases_by_metric[name].append(when(metrics[name] >= lower_bound, score))
    return {name: coalesce(*cases_by_metric[name], lit(1)) for name in metrics}
