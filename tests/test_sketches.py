"""Tests that compare sketch-based estimates with exact results."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, md5

from tests.support import collect_tuples, run_duckdb_sql, read_valid_events
from tillhouse.operators import bloom
from tillhouse.sketches import estimates, queries
from tillhouse.sources.tables import StoredTable
from tillhouse.statements import load_statement


def value_counts(data_dir: str, table: str, column: str) -> dict:
    sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
    return dict(collect_tuples(run_duckdb_sql(sql, data_dir)))


def test_approx_active_users_within_tolerance_at_every_grain(spark, data_dir):
    events = read_valid_events(data_dir, "user_key")
    month_start = [day.replace(day=1) for day in events.event_date]
    expected = {
        (grain, start): users
        for grain, starts in {
            "day": events.event_date,
            "week": events.week_start,
            "month": month_start,
        }.items()
        for start, users in events.groupby(starts).user_key.nunique().items()
    }
    expected["all", None] = events.user_key.nunique()

    actual = collect_tuples(queries.approx_active_users(spark, data_dir))
    assert len(actual) == len(expected)
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_user_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    events = spark.range(600_000).selectExpr(
        "'e' AS event_id", "id div 2 AS user_key", "id % 2 * 86400000 AS event_ts"
    )
    sketches = estimates.daily_user_sketches(events)
    assert max(len(sketch) for _, sketch in collect_tuples(sketches)) < 40_000
    assert [
        row[2] for row in collect_tuples(estimates.active_users(sketches))
    ] == pytest.approx([300_000] * 5, rel=0.03)


def test_approx_audience_overlap_within_tolerance(spark, data_dir):
    audiences = (
        read_valid_events(data_dir, "user_key", "product_key")
        .groupby(["week_start", "category"])
        .user_key.agg(set)
    )
    pairs = [
        (*left, right[1])
        for left, right in combinations(sorted(audiences.index), 2)
        if left[0] == right[0]
    ]

    actual = sorted(collect_tuples(queries.approx_audience_overlap(spark, data_dir)))
    assert [row[:3] for row in actual] == pairs
    for week, left, right, approx_union, approx_overlap in actual:
        exact_union = len(audiences[week, left] | audiences[week, right])
        assert approx_union == pytest.approx(exact_union, rel=0.05, abs=2)
        assert approx_overlap == pytest.approx(
            len(audiences[week, left] & audiences[week, right]),
            abs=max(2, 0.1 * exact_union),
        )
        assert 0 <= approx_overlap <= approx_union


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    category_by_product = {
        row[0]: row[3]
        for row in collect_tuples(
            run_duckdb_sql(load_statement("dim_product"), data_dir)
        )
    }
    sql = """
        SELECT product_key, amount FROM raw_events
        WHERE event_id IS NOT NULL AND event_type = 'purchase' AND isfinite(amount)
    """
    purchases = [
        (category_by_product[product], amount)
        for product, amount in collect_tuples(run_duckdb_sql(sql, data_dir))
    ]

    actual = collect_tuples(queries.approx_amount_quantiles(spark, data_dir))
    assert len({row[:2] for row in actual}) == len(actual) == 25
    for group, percentile, count, amount in actual:
        amounts = np.array(
            [value for category, value in purchases if group in (category, "ALL")]
        )
        ranks = np.flatnonzero(np.sort(amounts) == amount) + 1
        assert count == len(amounts)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.005 * count + 1


def assert_heavy_hitters(
    approx_counts: dict[int, int], exact_counts: dict[int, int]
) -> None:
    non_null_count = sum(exact_counts.values())
    assert {
        value
        for value, count in exact_counts.items()
        if count >= 0.005 * non_null_count
    } <= set(approx_counts)
    for value, estimate in approx_counts.items():
        assert exact_counts[value] >= 0.004 * non_null_count
        assert abs(estimate - exact_counts[value]) <= math.ceil(0.001 * non_null_count)


def test_finds_all_heavy_hitters(spark, data_dir):
    actual = collect_tuples(queries.approx_heavy_hitters(spark, data_dir))
    for key in ("user_key", "product_key"):
        exact_counts = value_counts(data_dir, "raw_events", key)
        assert_heavy_hitters(
            {value: events for name, value, events in actual if name == key},
            exact_counts,
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 3 = 0 THEN int(sqrt(pmod(hash(id), 8000))) ELSE id + 1000 END"
    df = spark.range(1_200_000, numPartitions=4).select(expr(key_expr).alias("key"))
    actual = {
        value: events
        for _, value, events in collect_tuples(estimates.heavy_hitters(df, ["key"]))
    }
    assert actual
    assert_heavy_hitters(
        actual, dict(collect_tuples(df.dropna().groupBy("key").count()))
    )


def test_stored_id_screen_has_no_false_negatives(spark, data_dir):
    stored, incoming = (
        value_counts(data_dir, table, "event_id")
        for table in ("raw_events", "event_batches")
    )

    actual = collect_tuples(queries.approx_stored_id_screen(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(incoming.items())
    assert all(
        might_contain for event_id, _, might_contain in actual if event_id in stored
    )
    false_positive_flags = [
        might_contain for event_id, _, might_contain in actual if event_id not in stored
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_bloom_filter_uses_under_four_bytes_per_id(spark, tmp_path):
    ids = spark.range(200_000).select("id", md5(col("id").cast("string")).alias("key"))
    table = StoredTable(spark, str(tmp_path), bloom.BLOOM_FILTER)
    table.replace(bloom.build_filter(ids.where("id < 100000"), "key"))
    positives = bloom.add_bloom_flag(ids, table.read(), "key", "maybe").where("maybe")

    assert table.size() < 4 * 100_000
    assert positives.where("id < 100000").count() == 100_000
    assert positives.where("id >= 100000").count() < 1000
