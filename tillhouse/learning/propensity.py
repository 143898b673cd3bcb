"""Purchase propensity and cart conversion models."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from tillhouse.analytics.journeys import (
    USER_PRODUCT_KEYS,
    select_journey_events,
    with_next_purchase,
)
from tillhouse.functions.clock import DAY_MS, HOUR_MS, epoch_ms, floor_div
from tillhouse.functions.events import filter_events_with_valid_time
from tillhouse.functions.measures import activity_aggregates, total
from tillhouse.learning.training import (
    EvaluationResult,
    fit_logistic_regression,
    evaluate_ranking,
)
from tillhouse.operators.asof import running_as_of
from tillhouse.operators.sequences import running_sum
from tillhouse.quality.events import QUANTITIES
from tillhouse.schema import CART, PURCHASE
from tillhouse.session import materialize

# Half-life of the exponential decay applied to a user's active days.
ACTIVITY_HALF_LIFE_DAYS = 10


def purchase_propensity(
    raw_events: DataFrame, cutoff: datetime, horizon_days: int = 14
) -> EvaluationResult:
    """Predict the `probability` that each user seen before `cutoff` buys within `horizon_days` of it.

    The model is trained on a snapshot taken `horizon_days` earlier, so all training labels precede the cutoff.
    Predictions include the actual `purchased` label. The baseline ranks users by purchase count.
    """
    day = floor_div(col("event_ts") - epoch_ms(cutoff), DAY_MS)
    user_days = (
        filter_events_with_valid_time(raw_events, "user_key")
        .groupBy("user_key", day.alias("day"))
        .agg(*activity_aggregates())
    )

    age_days = col("asked_on") - col("day")
    is_past = age_days > 0
    user_features = materialize(
        user_days.withColumn("asked_on", explode(lit([-horizon_days, 0])))
        .groupBy("user_key", "asked_on")
        .agg(
            *(
                total(when(is_past, col(name))).alias(name)
                for name in ("views", "carts", "purchases")
            ),
            count_if(is_past).alias("active_days"),
            F.sum(when(is_past, F.pow(0.5, age_days / ACTIVITY_HALF_LIFE_DAYS))).alias(
                "recent_days"
            ),
            F.min(when(is_past, age_days)).alias("idle_days"),
            bool_or(
                ~is_past & (age_days > -horizon_days) & (col("purchases") > 0)
            ).alias("purchased"),
        )
        .where(col("active_days") > 0),
        "user-features",
    )
    feature_names = (
        "views",
        "carts",
        "purchases",
        "active_days",
        "recent_days",
        "idle_days",
    )
    features = {name: log1p(name) for name in feature_names}
    probability = fit_logistic_regression(
        user_features.where(col("asked_on") < 0), features, "purchased", penalty=0.02
    )
    held_out = user_features.where(col("asked_on") == 0)
    return evaluate_ranking(
        held_out, "user_key", "purchased", probability, baseline=features["purchases"]
    )


def cart_conversion(
    raw_events: DataFrame,
    cutoff: datetime,
    within_ms: int = DAY_MS,
    max_hour_weight: float = 5,
) -> EvaluationResult:
    """Return the `converted` label and predicted `probability` for each cart addition at or after `cutoff`.

    A cart converts if it is purchased within `within_ms`. Features are its quantity and the historical conversion
    rates of its user and product. Training uses carts whose conversion window closed before the cutoff. Total sample
    weight per user and hour is capped at `max_hour_weight` to limit the influence of bots; infinity disables the cap.
    The baseline is the user's (purchases + 1) / (carts + 2) before the cutoff.
    """
    event_ts = col("event_ts")
    matched = with_next_purchase(
        select_journey_events(raw_events, CART, "quantity"),
        select_journey_events(raw_events, PURCHASE),
        within_ms,
    )
    derived_columns = {
        "converted": col("lag_ms").isNotNull(),
        "hour": floor_div(event_ts, HOUR_MS),
    }
    labelled_carts = materialize(
        matched.withColumns(derived_columns).drop("purchase_id", "lag_ms"), "carts"
    )
    user_hours, product_hours = (
        _aggregate_hourly_conversions(labelled_carts, key) for key in USER_PRODUCT_KEYS
    )

    carts = _with_historical_rate(
        labelled_carts, user_hours, "user_key", "user_rate", within_ms, prior_hours=2
    )
    carts = _with_historical_rate(
        carts, product_hours, "product_key", "product_rate", within_ms, prior_hours=20
    )
    features = {
        "user_rate": col("user_rate"),
        "product_rate": col("product_rate"),
        "quantity": least(greatest("quantity", lit(0)), lit(QUANTITIES[1])),
    }
    examples = carts.where(event_ts < epoch_ms(cutoff) - within_ms).join(
        user_hours, ["user_key", "hour"]
    )
    weight = least(max_hour_weight / col("carts"), lit(1.0))
    probability = fit_logistic_regression(
        examples, features, "converted", weight=weight
    )

    users = (
        filter_events_with_valid_time(raw_events, *USER_PRODUCT_KEYS)
        .where(event_ts < epoch_ms(cutoff))
        .groupBy("user_key")
        .agg(*activity_aggregates())
    )
    baseline_rates = materialize(
        users.selectExpr("user_key", "(purchases + 1) / (carts + 2) AS habit"), "habits"
    )
    held_out = (
        carts.where(event_ts >= epoch_ms(cutoff))
        .join(baseline_rates, "user_key", "left")
        .fillna(0.5, ["habit"])
    )
    return evaluate_ranking(
        held_out, "event_id", "converted", probability, baseline=col("habit")
    )


def _aggregate_hourly_conversions(carts: DataFrame, key: str) -> DataFrame:
    conversion_rate = avg(col("converted").cast("int")).alias("share")
    return materialize(
        carts.groupBy(key, "hour").agg(count("*").alias("carts"), conversion_rate),
        "hourly-outcomes",
    )


def _with_historical_rate(
    carts: DataFrame,
    hourly_rates: DataFrame,
    key: str,
    output_column: str,
    within_ms: int,
    prior_hours: int,
) -> DataFrame:
    """Add the mean of the key's hourly rates finalised by cart time, smoothed with `prior_hours` at a rate of 0.5."""
    finalised_rates = hourly_rates.withColumn(
        "event_ts", (col("hour") + 1) * HOUR_MS + within_ms
    )
    running_sums = {"shares": running_sum(col("share")), "hours": running_sum(lit(1))}
    totals = running_as_of(
        carts, finalised_rates, [key], "event_ts", **running_sums
    ).fillna(0, list(running_sums))
    rate = (col("shares") + prior_hours / 2) / (col("hours") + prior_hours)
    return materialize(
        totals.select(*carts.columns, rate.alias(output_column)), "cart-features"
    )
