"""Daily demand forecasting: a per-product level multiplied by shop-wide weekday seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    get,
    lit,
    pmod,
    posexplode,
    sqrt,
    when,
)

from tillhouse.functions.clock import DAY_MS, epoch_ms, floor_div, utc_date
from tillhouse.functions.events import filter_events_with_valid_time
from tillhouse.functions.measures import sum_columns, total
from tillhouse.learning.training import EvaluationResult
from tillhouse.schema import PURCHASE
from tillhouse.session import materialize

BASELINE_DAYS = 28

# Strength of the prior that shrinks each weekday factor towards 1, as a fraction of an average weekday's weight.
_PRIOR_SHARE = 0.25


def forecast_demand(
    raw_events: DataFrame,
    cutoff: datetime,
    horizon_days: int = 14,
    half_life_days: float = 28,
) -> EvaluationResult:
    """Return daily `actual` and `forecast` purchases from `cutoff` for every product purchased before it.

    The model is fitted on all earlier purchases, with weights that halve every `half_life_days`. The baseline is
    the mean of the last four weeks. The forecast blends the two using a weight backtested on the `horizon_days`
    before the cutoff, so it falls back towards the baseline when a level shift has biased the model.
    """
    daily_purchases = materialize(
        filter_events_with_valid_time(raw_events, "product_key", event_type=PURCHASE)
        .groupBy(
            "product_key",
            floor_div(col("event_ts") - epoch_ms(cutoff), DAY_MS).alias("day"),
        )
        .count(),
        "daily-purchases",
    )
    backtest = _predict_daily_demand(
        daily_purchases.withColumn("day", col("day") + horizon_days),
        horizon_days,
        half_life_days,
    )
    predictions = _predict_daily_demand(
        daily_purchases, horizon_days, half_life_days
    ).withColumns(
        {
            "date_key": date_add(utc_date(lit(epoch_ms(cutoff))), col("day")),
            "forecast": col("baseline")
            + _fit_blend_weight(backtest) * (col("model") - col("baseline")),
        }
    )
    errors = predictions.agg(
        *(
            total(F.pow(col(name) - col("actual"), 2))
            for name in ("forecast", "baseline")
        )
    ).first()
    return EvaluationResult(
        predictions.select("product_key", "date_key", "actual", "forecast"),
        "sum of squared errors",
        *errors
    )


def _predict_daily_demand(
    daily_purchases: DataFrame, horizon_days: int, half_life_days: float
) -> DataFrame:
    """Return `actual` purchases per product and `day` from 0, with `model` and `baseline` fitted on earlier days."""
    day, count = col("day"), col("count")
    weighted = daily_purchases.withColumn(
        "recency", when(day < 0, 2 ** (day / half_life_days))
    )
    factors, exposure = _fit_weekday_seasonality(weighted.where(day < 0))
    products = weighted.groupBy("product_key").agg(
        (total(count * col("recency")) / exposure).alias("level"),
        (total(when(day.between(-BASELINE_DAYS, -1), count)) / BASELINE_DAYS).alias(
            "baseline"
        ),
        array(
            *(total(when(day == offset, count)) for offset in range(horizon_days))
        ).alias("actuals"),
        F.min(day).alias("first_day"),
    )
    product_days = products.where(col("first_day") < 0).select(
        "*", posexplode("actuals").alias("day", "actual")
    )
    return product_days.withColumn("model", col("level") * get(lit(factors), day % 7))


def _fit_weekday_seasonality(history: DataFrame) -> tuple[list[float], float]:
    """Return weekday factors, starting with day 0's weekday, and the exposure in recency-weighted average days.

    Each day is compared with its own week's mean so that trend is not mistaken for seasonality. A day with no
    sales across the whole shop is treated as a missing data load rather than as zero demand.
    """
    day, recency = col("day"), col("recency")
    daily_totals = history.groupBy(day, recency).agg(*sum_columns("count"))
    weekday_totals = (
        daily_totals.withColumn(
            "usual", avg("count").over(Window.partitionBy(floor_div(day, 7)))
        )
        .groupBy(pmod(day, lit(7)).alias("weekday"))
        .agg(
            F.sum(recency * col("count")),
            F.sum(recency * col("usual")).alias("usual"),
            F.sum(recency),
        )
        .collect()
    )
    prior = _PRIOR_SHARE * sum(row.usual for row in weekday_totals) / 7 or 1.0
    factors, exposure = [1.0] * 7, 0.0
    for weekday, observed, expected, weighted_days in weekday_totals:
        factors[weekday] = (observed + prior) / (expected + prior)
        exposure += weighted_days * factors[weekday]
    return factors, max(exposure, 1.0)


def _fit_blend_weight(backtest: DataFrame) -> float:
    """Return the model's least-squares weight against the baseline, minus its standard error, clipped to [0, 1]."""
    model_delta = col("model") - col("baseline")
    actual_delta = col("actual") - col("baseline")
    sum_squares, sum_products = backtest.agg(
        total(model_delta * model_delta), total(model_delta * actual_delta)
    ).first()
    if not sum_squares:
        return 0.0
    weight = sum_products / sum_squares
    (weighted_residual_norm,) = backtest.agg(
        sqrt(total(F.pow(model_delta * (actual_delta - weight * model_delta), 2)))
    ).first()
    return min(max(weight - weighted_residual_norm / sum_squares, 0.0), 1.0)
