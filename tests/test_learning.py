"""Tests that models outperform simple baselines on held-out events without data leakage."""

import logging
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    make_event,
    create_df,
    to_pandas,
    collect_tuples,
    run_duckdb_sql,
    read_valid_events,
)
from tillhouse.analytics.sessions import burst_users, count_view_transitions
from tillhouse.functions.clock import DAY_MS, epoch_ms
from tillhouse.learning import (
    anomalies,
    clusters,
    demand,
    embeddings,
    propensity,
    queries,
    recommendations,
)
from tillhouse.learning.queries import CUTOFF
from tillhouse.schema import CART, EVENT, EVENT_TYPES, PURCHASE, VIEW
from tillhouse.sources.inputs import RAW_EVENTS
from tillhouse.statements import load_statement

CUTOFF_MS = epoch_ms(CUTOFF)
USER_PRODUCT_KEYS = ["user_key", "product_key"]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def get_user_product_pairs(events: pd.DataFrame) -> set[tuple[int, int]]:
    return set(zip(events.user_key, events.product_key))


@pytest.fixture
def raw(spark, sample_data):
    return RAW_EVENTS.read(spark, sample_data)


def test_propensity_labels_every_known_user(spark, data_dir):
    events = read_valid_events(data_dir, "user_key")
    held_out = events[events.event_ts.between(CUTOFF_MS, CUTOFF_MS + 14 * DAY_MS - 1)]
    buyers = set(held_out[held_out.event_type == PURCHASE].user_key)

    predictions = collect_tuples(queries.purchase_propensity(spark, data_dir))
    known_users = set(events[events.event_ts < CUTOFF_MS].user_key)
    assert sorted(row[:2] for row in predictions) == sorted(
        (user, user in buyers) for user in known_users
    )
    assert all(0 <= row[2] <= 1 for row in predictions)


def test_propensity_beats_purchase_count_baseline_without_leakage(raw, sample_data):
    result = propensity.purchase_propensity(raw, CUTOFF)
    users = to_pandas(result.predictions)
    events = read_valid_events(sample_data, "user_key")
    purchase_counts = Counter(
        events[(events.event_ts < CUTOFF_MS) & (events.event_type == PURCHASE)].user_key
    )

    assert result.model == pytest.approx(
        compute_roc_auc(users.purchased, users.probability)
    )
    assert result.baseline == pytest.approx(
        compute_roc_auc(users.purchased, users.user_key.map(purchase_counts))
    )
    assert result.model > result.baseline
    train_only_result = propensity.purchase_propensity(
        raw.where(col("event_ts") < CUTOFF_MS), CUTOFF
    )
    assert_same_rows(
        train_only_result.predictions.drop("purchased"),
        result.predictions.drop("purchased"),
    )


def test_cart_model_labels_every_held_out_cart(spark, data_dir):
    events = read_valid_events(data_dir, *USER_PRODUCT_KEYS)
    purchase_times = (
        events[events.event_type == PURCHASE]
        .groupby(USER_PRODUCT_KEYS)
        .event_ts.agg(list)
        .to_dict()
    )

    def is_converted(cart):
        return any(
            0 <= ts - cart.event_ts <= DAY_MS
            for ts in purchase_times.get((cart.user_key, cart.product_key), [])
        )

    carts = events[(events.event_type == CART) & (events.event_ts >= CUTOFF_MS)]
    expected = [(cart.event_id, is_converted(cart)) for cart in carts.itertuples()]
    predictions = collect_tuples(queries.cart_conversion_model(spark, data_dir))
    assert sorted(row[:2] for row in predictions) == sorted(expected)
    assert all(0 <= row[2] <= 1 for row in predictions)


def test_cart_model_beats_user_conversion_rate_baseline_without_leakage(
    raw, sample_data
):
    events = read_valid_events(sample_data, *USER_PRODUCT_KEYS)
    result = propensity.cart_conversion(raw, CUTOFF)
    carts = to_pandas(result.predictions).merge(events)
    train_counts = Counter(
        zip(*events[events.event_ts < CUTOFF_MS][["user_key", "event_type"]].T.values)
    )
    user_rate = carts.user_key.map(
        lambda user: (train_counts[user, PURCHASE] + 1) / (train_counts[user, CART] + 2)
    )
    assert compute_roc_auc(carts.converted, carts.probability) > compute_roc_auc(
        carts.converted, user_rate
    )
    assert result.baseline == pytest.approx(compute_roc_auc(carts.converted, user_rate))

    end_ms = CUTOFF_MS + 2 * DAY_MS
    early_predictions = propensity.cart_conversion(
        raw.where(col("event_ts") < end_ms), CUTOFF
    ).predictions
    early_carts = carts[carts.event_ts < end_ms]
    assert_same_rows(
        early_predictions.drop("converted"),
        zip(early_carts.event_id, early_carts.probability),
    )


def test_recommendations_return_top_ten_known_unpurchased_products(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(recommendations, "RANKS_PER_BLOCK", 4)
    events = read_valid_events(data_dir, *USER_PRODUCT_KEYS)
    train = events[(events.event_ts < CUTOFF_MS) & events.event_type.isin(EVENT_TYPES)]
    products = set(train.product_key)
    purchased = get_user_product_pairs(train[train.event_type == PURCHASE])

    predictions = to_pandas(
        queries.product_recommendations(spark, data_dir)
    ).sort_values("place")
    assert set(predictions.user_key) == set(train.user_key)
    for user, user_recs in predictions.groupby("user_key"):
        eligible = {product for product in products if (user, product) not in purchased}
        assert list(user_recs.place) == list(range(1, min(10, len(eligible)) + 1))
        assert (
            user_recs.product_key.is_unique and set(user_recs.product_key) <= eligible
        )
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )


def test_recommendations_beat_popularity_baseline_without_leakage(raw, sample_data):
    events = read_valid_events(sample_data, *USER_PRODUCT_KEYS)
    train = events[(events.event_ts < CUTOFF_MS) & events.event_type.isin(EVENT_TYPES)]
    purchased = get_user_product_pairs(train[train.event_type == PURCHASE])
    held_out_pairs = get_user_product_pairs(
        events[(events.event_ts >= CUTOFF_MS) & (events.event_type == PURCHASE)]
    )
    buyer_counts = Counter(product for _, product in purchased)
    popular = sorted(
        set(train.product_key), key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        pair
        for user in set(train.user_key)
        for pair in [
            (user, product) for product in popular if (user, product) not in purchased
        ][:10]
    }

    result = recommendations.recommend_products(raw, CUTOFF)
    assert result.model == len(
        get_user_product_pairs(to_pandas(result.predictions)) & held_out_pairs
    )
    assert result.baseline == len(baseline & held_out_pairs)
    assert result.model > result.baseline
    train_only_result = recommendations.recommend_products(
        raw.where(col("event_ts") < CUTOFF_MS), CUTOFF
    )
    assert_same_rows(train_only_result.predictions, result.predictions)


def test_forecast_covers_every_product_and_day(spark, data_dir):
    events = read_valid_events(data_dir, "product_key")
    purchases = events[events.event_type == PURCHASE]
    actual = Counter(zip(purchases.product_key, purchases.event_date))
    products = set(purchases[purchases.event_ts < CUTOFF_MS].product_key)
    days = pd.date_range(CUTOFF, periods=14).date

    forecasts = collect_tuples(queries.product_demand_forecast(spark, data_dir))
    assert sorted(row[:3] for row in forecasts) == sorted(
        (key, day, actual[key, day]) for key in products for day in days
    )
    assert all(0 <= row[3] < np.inf for row in forecasts)


def test_forecast_beats_recent_mean_baseline_without_leakage(raw, sample_data):
    result = demand.forecast_demand(raw, CUTOFF)
    predictions = to_pandas(result.predictions)
    events = read_valid_events(sample_data, "product_key")
    recent = events[
        (events.event_type == PURCHASE)
        & events.event_ts.between(CUTOFF_MS - 28 * DAY_MS, CUTOFF_MS - 1)
    ]

    assert result.model == pytest.approx(
        ((predictions.forecast - predictions.actual) ** 2).sum()
    )
    recent_mean = predictions.product_key.map(Counter(recent.product_key)) / 28
    assert result.baseline == pytest.approx(
        ((recent_mean - predictions.actual) ** 2).sum()
    )
    assert result.model < result.baseline
    train_only_result = demand.forecast_demand(
        raw.where(col("event_ts") < CUTOFF_MS), CUTOFF
    )
    assert_same_rows(
        train_only_result.predictions.drop("actual"), result.predictions.drop("actual")
    )


@pytest.mark.parametrize(
    "sold_on",
    [
        lambda day: 10 if day < -28 else 50 + day % 3,
        lambda day: 100 if day % 7 > 4 else 10,
    ],
    ids=["sudden growth", "busy weekends"],
)
def test_forecast_captures_level_shifts_and_weekly_seasonality(spark, sold_on):
    days = [day for day in range(-60, 14) for _ in range(sold_on(day))]
    sales = [
        make_event(f"e{n}", event_type=PURCHASE, event_ts=CUTOFF_MS + day * DAY_MS)
        for n, day in enumerate(days)
    ]
    result = demand.forecast_demand(create_df(spark, sales, EVENT), CUTOFF)
    assert result.model <= 1.05 * result.baseline
    assert list(
        to_pandas(result.predictions).sort_values("date_key").forecast
    ) == pytest.approx([sold_on(day) for day in range(14)], abs=15)


def test_forecast_is_robust_to_old_outlier_purchases(spark, raw):
    ages = [*range(100, 160), 700_000]
    outliers = [
        make_event(
            f"stray{age}", event_type=PURCHASE, event_ts=CUTOFF_MS - age * DAY_MS
        )
        for age in ages
    ]
    result = demand.forecast_demand(
        raw.union(create_df(spark, outliers, EVENT)), CUTOFF
    )
    predictions = to_pandas(result.predictions)
    assert (
        result.model <= 1.05 * result.baseline
        and predictions.forecast.sum()
        == pytest.approx(predictions.actual.sum(), rel=0.3)
    )


def test_queries_log_model_summaries(spark, awkward_data, caplog):
    with caplog.at_level(logging.INFO, queries.log.name):
        queries.product_demand_forecast(spark, awkward_data)
        queries.behaviour_segments(spark, awkward_data)
    assert re.search(r"demand forecast .* errors [\d.]+, baseline [\d.]+", caplog.text)
    assert caplog.text.count("behaviour segment: {'cluster_no'") == 5


def test_behaviour_segments_have_lower_inertia_than_activity_quintiles(spark, data_dir):
    events = read_valid_events(data_dir, "user_key")
    counts = Counter(zip(events.user_key, events.event_type))
    by_user = events.groupby("user_key")
    active_days = by_user.event_date.nunique()
    expected = [
        (user, *(counts[user, event_type] for event_type in EVENT_TYPES), days)
        for user, days in active_days.items()
    ]
    segments_df = queries.behaviour_segments(spark, data_dir)
    assert_same_rows(segments_df.drop("cluster_no"), expected)

    users = to_pandas(segments_df)
    users = users.assign(events=users.user_key.map(by_user.size())).sort_values(
        ["events", "user_key"]
    )
    log_features = np.log1p(users[list(clusters.BEHAVIOUR_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .sum()
            .sum()
        )

    assert compute_inertia(users.cluster_no) < compute_inertia(
        np.arange(len(users)) * 5 // len(users)
    )
    assert list(
        scaled_features.sum(axis=1).groupby(users.cluster_no).mean().sort_values().index
    ) == [0, 1, 2, 3, 4]


def test_users_with_identical_behaviour_share_one_segment(spark):
    events_df = create_df(
        spark, [make_event(f"e{user}", user_key=user) for user in range(7)], EVENT
    )
    assert_same_rows(
        clusters.segment_by_behaviour(events_df).clusters(),
        [(0, 7, 1.0, 0.0, 0.0, 1.0)],
    )


def test_every_viewed_product_gets_a_row_and_vectors_have_unit_length(spark, data_dir):
    events = read_valid_events(data_dir, *USER_PRODUCT_KEYS)
    result = to_pandas(queries.product_embeddings(spark, data_dir))
    assert sorted(result.product_key) == sorted(
        set(events[events.event_type == VIEW].product_key)
    )
    for product in result.dropna().itertuples():
        assert np.linalg.norm(product.vector) == pytest.approx(1)
        assert product.product_key not in product.similar_products
        assert list(product.similarities) == sorted(product.similarities, reverse=True)

    vectors = np.stack(result.dropna().vector)
    top_five_threshold = np.sort(vectors @ vectors.T)[:, -6]
    assert (
        np.mean(
            np.stack(result.dropna().similarities) >= top_five_threshold[:, None] - 1e-9
        )
        >= 0.95
    )


def test_non_adjacent_products_with_the_same_neighbours_are_similar(spark):
    paths = [(start, 100 + start, start + 1) for start in range(30)] + [
        (3, product, 17) for product in (201, 202)
    ]
    views = [
        (user, product, step)
        for user, path in enumerate(paths)
        for step, product in enumerate(path)
    ]
    views.append((len(paths) - 1, 999, DAY_MS))
    rows = [
        make_event(f"v{n}", user_key=user, product_key=key, event_ts=ts)
        for n, (user, key, ts) in enumerate(views)
    ]
    similar = (
        to_pandas(embeddings.embed_products(create_df(spark, rows, EVENT)))
        .set_index("product_key")
        .similar_products
    )
    assert similar[201][0] == 202 and similar[202][0] == 201
    assert len(similar[999]) == 5 and {3, 17, 202} & set(similar[999])


def test_similar_products_beat_popularity_baseline_on_held_out_views(raw):
    product_embeddings = to_pandas(
        embeddings.embed_products(raw.where(col("event_ts") < CUTOFF_MS))
    ).dropna()
    similar = dict(
        zip(product_embeddings.product_key, product_embeddings.similar_products)
    )
    popular = set(product_embeddings.nlargest(5, "views").product_key)
    transitions = [
        row
        for row in collect_tuples(
            count_view_transitions(raw.where(col("event_ts") >= CUTOFF_MS))
        )
        if row[1] in similar
    ]

    hits = sum(
        count
        for product, previous_product, count in transitions
        if product in similar[previous_product]
    )
    assert hits > 1.5 * sum(
        count for product, _, count in transitions if product in popular
    )


def test_every_session_gets_a_score(spark, data_dir):
    scored_df = queries.unusual_sessions(spark, data_dir)
    expected = [
        row[:4]
        for row in collect_tuples(
            run_duckdb_sql(load_statement("user_sessions"), data_dir)
        )
    ]
    assert_same_rows(
        scored_df.select("user_key", "session_start", "session_end", "events"), expected
    )
    assert all(
        0 <= score < np.inf for (score,) in collect_tuples(scored_df.select("score"))
    )


def test_burst_sessions_are_flagged_and_anomaly_rate_stays_low(raw):
    sessions = to_pandas(anomalies.score_sessions(raw))
    matched = sessions.merge(to_pandas(burst_users(raw)))
    burst_sessions = matched[
        matched.first_burst_ts.between(matched.session_start, matched.session_end)
    ]
    assert len(burst_sessions) > 0 and burst_sessions.unusual.all()
    assert sessions.unusual.mean() < 0.02


def test_injected_anomalous_sessions_are_flagged(spark, raw):
    # Synthetic anomalies: bot traffic, high spend and a client sending invalid events.
    bot_events = [
        make_event(f"s{n}", user_key=-101, event_ts=CUTOFF_MS + 500 * n)
        for n in range(300)
    ]
    timestamps = list(enumerate(CUTOFF_MS + 9000 * n * n for n in range(15)))
    high_spend = {"event_type": PURCHASE, "quantity": 5, "amount": 499.0}
    purchases = [
        make_event(f"p{n}", user_key=-102, product_key=n, event_ts=ts, **high_spend)
        for n, ts in timestamps
    ]
    invalid_events = [
        make_event(f"b{n}", user_key=-103, product_key=None, quantity=-1, event_ts=ts)
        for n, ts in timestamps
    ]

    sessions = to_pandas(
        anomalies.score_sessions(
            raw.union(create_df(spark, bot_events + purchases + invalid_events, EVENT))
        )
    )
    injected = sessions.set_index("user_key").loc[[-101, -102, -103]]
    assert injected.unusual.all() and sessions.unusual.mean() < 0.05
    assert (
        injected.reason[-102] in ("high_spend", "many_purchases")
        and injected.reason[-103] == "broken_events"
    )
