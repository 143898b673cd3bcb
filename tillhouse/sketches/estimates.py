"""Approximate distinct users, quantiles and heavy hitters. Tasks shuffle bounded-size sketches instead of rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    trunc,
)

from tillhouse.functions import attributes
from tillhouse.functions.clock import event_date, week_start
from tillhouse.functions.events import (
    filter_events_with_id,
    filter_events_with_valid_time,
)
from tillhouse.functions.measures import is_finite
from tillhouse.schema import CATEGORIES, PURCHASE, struct_of

DAILY_SKETCH = struct_of(date_key="date", users="binary")

# 2**15 registers: at most 32 KB per sketch and a standard error of 0.6 percent.
LOG_REGISTERS = 15

ALL_CATEGORIES = "ALL"


def daily_user_sketches(raw_events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active users per date, with the `DAILY_SKETCH` schema."""
    events_by_date = filter_events_with_valid_time(raw_events, "user_key").groupBy(
        event_date().alias("date_key")
    )
    return events_by_date.agg(hll_sketch_agg("user_key", LOG_REGISTERS).alias("users"))


def active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week, month and overall by merging the daily sketches."""
    date = col("date_key")
    period_starts = {
        "day": date,
        "week": week_start(date),
        "month": trunc(date, "month"),
        "all": lit(None).cast("date"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot("users", list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("users"))
    )


def audience_overlap(raw_events: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of weekly active users for each pair of categories."""
    category_sketches = (
        filter_events_with_valid_time(raw_events, "user_key", "product_key")
        .withColumns(
            {
                "week_start": week_start(event_date()),
                "category": attributes.category(col("product_key")),
            }
        )
        .groupBy("week_start", "category")
        .agg(hll_sketch_agg("user_key", LOG_REGISTERS).alias("users"))
    )
    weekly_sketches = (
        category_sketches.groupBy("week_start")
        .pivot("category", list(CATEGORIES))
        .agg(first("users"))
    )

    def estimate_overlap(category_a: str, category_b: str) -> Column:
        union_size = hll_sketch_estimate(hll_union(category_a, category_b))
        intersection_size = (
            hll_sketch_estimate(category_a)
            + hll_sketch_estimate(category_b)
            - union_size
        )
        return struct(
            lit(category_a).alias("category_a"),
            lit(category_b).alias("category_b"),
            union_size.alias("either_users"),
            least(greatest(intersection_size, lit(0)), union_size).alias("both_users"),
        )

    overlaps = array(
        *(estimate_overlap(a, b) for a, b in combinations(sorted(CATEGORIES), 2))
    )
    return weekly_sketches.select("week_start", inline(overlaps)).where(
        col("either_users").isNotNull()
    )


def amount_quantiles(
    raw_events: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate purchase amount percentiles per category and overall, with relative rank error at most 1/`accuracy`."""
    purchases = filter_events_with_id(raw_events, event_type=PURCHASE).where(
        is_finite(col("amount"))
    )
    category_stats = (
        purchases.withColumn("category", attributes.category(col("product_key")))
        .rollup("category")
        .agg(
            count("*").alias("purchases"),
            percentile_approx(
                "amount", [percentile / 100 for percentile in percentiles], accuracy
            ).alias("amounts"),
        )
    )
    return category_stats.select(
        coalesce("category", lit(ALL_CATEGORIES)).alias("category"),
        "purchases",
        explode(map_from_arrays(lit(list(percentiles)), "amounts")).alias(
            "pct", "amount"
        ),
    ).select("category", "pct", "purchases", "amount")


def heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the values that account for at least `min_share` of each key column's non-null rows, in a single pass.

    The frequent-items sketch has an error below 5% of `min_share`. The reporting threshold is 90% of `min_share`,
    so there are no false negatives and no value below 80% of `min_share` is reported.
    """
    report_threshold = 0.9 * min_share
    top_k = int(2 / min_share)
    max_items_tracked = int(80 / min_share)
    summaries = (
        struct(
            lit(key).alias("key_name"),
            count(key).alias("filled"),
            expr(f"approx_top_k(`{key}`, {top_k}, {max_items_tracked})").alias("top"),
        )
        for key in keys
    )
    return (
        df.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("key_name", "filled", inline("top").alias("key_value", "events"))
        .where(
            col("key_value").isNotNull()
            & (col("events") >= col("filled") * report_threshold)
        )
        .drop("filled")
    )
