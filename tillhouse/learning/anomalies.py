"""Unsupervised session anomaly detection based on empirical tail probabilities."""

from collections import defaultdict
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    lit,
    log2,
    stddev_pop,
    struct,
    unix_millis,
    when,
)

from tillhouse.analytics.sessions import sessionize, summarise_sessions
from tillhouse.functions.clock import MINUTE_MS
from tillhouse.quality.events import rule_violation_conditions
from tillhouse.session import materialize

# Signal histograms use log2-scale bins, four per doubling. Capping the bin index bounds the model size.
_BINS_PER_DOUBLING = 4
_MAX_BIN = 255

# Regular event spacing is not a meaningful signal in sessions with fewer events than this.
_MIN_EVENTS_FOR_REGULARITY = 6


def score_sessions(raw_events: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Return each session with an outlier `score`, an `unusual` flag and, if flagged, its top signal as `reason`.

    The model is the empirical distribution of each signal over all sessions, so it needs no labels. A signal scores
    1 at a tail probability of 0.1, 2 at 0.01, and so on. The session score is the maximum rather than the sum,
    because a normal long session is moderately high in many signals while a bot is extreme in a few.
    """
    sessions = materialize(_build_session_features(raw_events), "sessions")
    tail_scores = _fit_tail_scores(sessions, _build_anomaly_signals())
    score_structs = (
        struct(score.alias("score"), lit(name).alias("signal"))
        for name, score in tail_scores.items()
    )
    is_anomalous = col("strongest.score") >= threshold
    return sessions.withColumn("strongest", greatest(*score_structs)).select(
        "user_key",
        "session_start",
        "session_end",
        "events",
        "strongest.score",
        is_anomalous.alias("unusual"),
        when(is_anomalous, col("strongest.signal")).alias("reason"),
    )


def _build_session_features(raw_events: DataFrame) -> DataFrame:
    violations = rule_violation_conditions()
    is_invalid = reduce(
        or_,
        (
            violations[rule]
            for rule in ("event_type", "quantity", "amount", "amount_cents")
        ),
    )
    return summarise_sessions(
        sessionize(raw_events),
        count_if(is_invalid | col("product_key").isNull()).alias("broken_events"),
        avg("pause_ms").alias("mean_pause"),
        stddev_pop("pause_ms").alias("pause_spread"),
    )


def _build_anomaly_signals() -> dict[str, Column]:
    """Return session metrics for which high values suggest bots, fraud or faulty event producers."""
    events = col("events")
    duration_minutes = (
        unix_millis("session_end") - unix_millis("session_start")
    ) / MINUTE_MS
    return {
        "many_events": events,
        "fast_pace": (events - 1) / (duration_minutes + 1),
        "steady_rhythm": when(
            events >= _MIN_EVENTS_FOR_REGULARITY,
            col("mean_pause") / (col("pause_spread") + 1),
        ),
        "repeated_products": events / greatest("products", lit(1)),
        "many_purchases": col("purchases"),
        "high_spend": F.abs("revenue"),
        "broken_events": col("broken_events"),
    }


def _fit_tail_scores(df: DataFrame, signals: dict[str, Column]) -> dict[str, Column]:
    """Return a score expression per non-negative signal: -log10 of the fraction of rows in the same or a higher bin."""
    bins = {
        name: least(
            log2(1 + coalesce(signal, lit(0))) * _BINS_PER_DOUBLING, lit(_MAX_BIN)
        ).cast("int")
        for name, signal in signals.items()
    }
    binned = df.select(*(value.alias(name) for name, value in bins.items())).unpivot(
        [], list(bins), "name", "bin"
    )
    counts = defaultdict(lambda: np.zeros(_MAX_BIN + 1))
    for name, bin_index, count in binned.groupBy("name", "bin").count().collect():
        counts[name][bin_index] = count

    def compute_bin_scores(name: str) -> np.ndarray:
        tail_counts = np.maximum(counts[name][::-1].cumsum()[::-1], 1)
        return np.log10(tail_counts[0] / tail_counts)

    return {
        name: get(lit(compute_bin_scores(name)), bin_index)
        for name, bin_index in bins.items()
    }
