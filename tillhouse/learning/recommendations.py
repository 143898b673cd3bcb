"""Top-k recommendations of the products each user is most likely to purchase next.

A logistic regression ranker combines product popularity with the user's own interactions. Both have non-negative
coefficients, so a product the user never interacted with cannot outrank a more popular one. The exact top-k can
therefore be found among the products they interacted with and the most popular ones they have not purchased,
and no other user-product pairs need to be scored.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    log1p,
    sequence,
)

from tillhouse.analytics.journeys import USER_PRODUCT_KEYS
from tillhouse.functions.clock import DAY_MS, epoch_ms
from tillhouse.functions.events import filter_events_with_valid_time
from tillhouse.functions.measures import activity_aggregates, is_event_type
from tillhouse.learning.training import EvaluationResult, fit_logistic_regression
from tillhouse.operators.ranking import add_row_number, top_per_group
from tillhouse.schema import EVENT_TYPES, PURCHASE
from tillhouse.session import materialize, run_concurrently, get_shuffle_partitions

RANKS_PER_BLOCK = 4096

_PAIR_KEYS = list(USER_PRODUCT_KEYS)


def recommend_products(
    raw_events: DataFrame, cutoff: datetime, places: int = 10, training_days: int = 14
) -> EvaluationResult:
    """Recommend the top `places` products for each user seen before `cutoff`, excluding their earlier purchases.

    The ranker is trained on purchase labels from the last `training_days` before the cutoff. A hit is a
    recommendation purchased at or after the cutoff. The baseline recommends the products with the most buyers.
    """
    events = filter_events_with_valid_time(raw_events, *_PAIR_KEYS).where(
        col("event_type").isin(*EVENT_TYPES)
    )
    cutoff_ms = epoch_ms(cutoff)
    train_events = events.where(col("event_ts") < cutoff_ms)
    held_out = events.where(col("event_ts") >= cutoff_ms)
    score, candidates = run_concurrently(
        raw_events.sparkSession,
        [
            lambda: _fit_ranker(
                train_events, cutoff_ms - training_days * DAY_MS, places
            ),
            lambda: _generate_candidates(train_events, places),
        ],
    )

    scored = candidates.withColumn("score", score)
    personalised = top_per_group(
        scored, ["user_key"], [desc("score"), "popularity_rank"], places
    )
    personalised = materialize(
        personalised.select("user_key", "place", "product_key", "score"),
        "recommendations",
    )
    baseline = top_per_group(candidates, ["user_key"], ["popularity_rank"], places)
    hits = (
        _with_purchase_label(recommendations, held_out).where("bought").count()
        for recommendations in (personalised, baseline)
    )
    return EvaluationResult(personalised, "hits", *hits)


def _fit_ranker(events: DataFrame, split_ms: int, places: int) -> Column:
    """Return a purchase probability expression fitted on candidates as of `split_ms`, labelled by later purchases."""
    ranking_features = {
        "popularity": log1p("buyers"),
        "touched": col("views") + col("carts") > 0,
        "views": log1p("views"),
        "carts": log1p("carts"),
    }
    # User-level features do not change the order within a user. They control for users who browse often but
    # rarely purchase, who would otherwise mask the effect of views.
    user_features = {
        "user_events": log1p("user_events"),
        "user_bought": log1p("user_bought"),
    }
    is_before_split = col("event_ts") < split_ms
    examples = _with_purchase_label(
        _generate_candidates(events.where(is_before_split), places),
        events.where(~is_before_split),
    )
    return fit_logistic_regression(
        examples,
        ranking_features | user_features,
        "bought",
        penalty=1e-4,
        non_negative=ranking_features,
    )


def _generate_candidates(events: DataFrame, places: int) -> DataFrame:
    """Return unpurchased candidates per user: products they interacted with, plus popular ones to fill `places`."""
    interactions = materialize(
        events.groupBy(*_PAIR_KEYS).agg(*activity_aggregates()).drop("revenue"),
        "touched-products",
    )
    has_bought = col("purchases") > 0
    user_aggregates = (
        F.sum("events").alias("user_events"),
        count_if(has_bought).alias("user_bought"),
    )
    users = materialize(
        interactions.groupBy("user_key").agg(*user_aggregates), "shoppers"
    )
    buyer_counts = interactions.groupBy("product_key").agg(
        count_if(has_bought).alias("buyers")
    )
    ranked = add_row_number(
        buyer_counts.withColumn("negated", -col("buyers")),
        ["negated", "product_key"],
        "popularity_rank",
    )
    products = materialize(ranked.drop("negated"), "popularity")

    popular_candidates = (
        _generate_candidate_ranks(users, places)
        .join(products, "popularity_rank")
        .select(*_PAIR_KEYS)
    )
    return (
        interactions.join(popular_candidates, _PAIR_KEYS, "full")
        .fillna(0, ["views", "carts", "purchases"])
        .where(~has_bought)
        .join(users, "user_key")
        .join(products, "product_key")
    )


def _generate_candidate_ranks(users: DataFrame, places: int) -> DataFrame:
    """Generate ranks 1 to `user_bought + places` per user, repartitioned in blocks to avoid skew from heavy buyers."""
    max_ranks = users.select("user_key", (col("user_bought") + places).alias("last"))
    blocks = max_ranks.withColumn(
        "first", explode(sequence(lit(1), "last", lit(RANKS_PER_BLOCK)))
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(users.sparkSession), "user_key", "first"
    )
    ranks = sequence("first", least("last", col("first") + RANKS_PER_BLOCK - 1))
    return repartitioned.select("user_key", explode(ranks).alias("popularity_rank"))


def _with_purchase_label(pairs: DataFrame, later_events: DataFrame) -> DataFrame:
    purchased = (
        later_events.where(is_event_type(PURCHASE))
        .select(*_PAIR_KEYS)
        .distinct()
        .withColumn("bought", lit(True))
    )
    return pairs.join(purchased, _PAIR_KEYS, "left").fillna(False, ["bought"])
