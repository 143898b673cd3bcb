"""Tests comparing sliced windows, as-of joins and SCD lookups with single-task reference implementations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, spark_partition_id, struct

from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_tuples,
    settings,
    utc,
)
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.sequences import (
    Sequences,
    running_max,
    running_min,
    running_sum,
)
from tillhouse.operators.timeline import with_versions
from tillhouse.session import SLICE_ROWS


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data with two hot keys (one null) and values so sparse that many slices contain only nulls."""
    rng = random.Random(1)
    records = [
        (
            rng.choice(("hot", None, f"cold-{rng.randrange(40)}")),
            rng.randrange(-20, 20),
            n,
            n if n % 37 == 0 else None,
        )
        for n in range(900)
    ]
    return create_df(spark, records, "key string, time long, n long, value long")


@pytest.mark.parametrize("keys", [["key"], []])
def test_chained_operations_match_native_windows(rows, any_size, keys):
    value = col("value")
    predicate = (col("time") % 7 == 0) | (col("n") < 9)
    sliced = (
        Sequences.of(rows, keys, ["time", "n"])
        .with_running(
            total=running_sum(value), most=running_max(value), least=running_min(value)
        )
        .where(predicate)
        .with_previous("before", "n", "total")
    )

    window = Window.partitionBy(*keys).orderBy("time", "n")
    expected_df = (
        rows.withColumns(
            {"total": F.sum(value).over(window), "most": F.max(value).over(window)}
        )
        .withColumn("least", F.min(value).over(window))
        .where(predicate)
        .withColumn("before", lag(struct("n", "total")).over(window))
    )
    assert_same_rows(sliced.rows, expected_df)


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS key", "5 AS time"
    )
    with settings(spark, {SLICE_ROWS: 500, "spark.sql.adaptive.enabled": "false"}):
        numbered_df = (
            Sequences.of(skewed_df, ["key"], ["time", "id"])
            .with_running(n=running_sum(lit(1)))
            .rows
        )
        partition_stats = collect_tuples(
            numbered_df.groupBy(spark_partition_id()).agg(F.count("*"), F.max("n"))
        )
    assert max(max_row_number for _, _, max_row_number in partition_stats) == 40_001
    assert max(row_count for _, row_count, _ in partition_stats) < 60_000 / 4


def test_plan_stays_small_with_a_thousand_slices(spark):
    with settings(spark, {SLICE_ROWS: 16, "spark.sql.shuffle.partitions": 200}):
        sequences = Sequences.of(spark.range(20_000), [], ["id"]).with_previous(
            "before", "id"
        )
        totals_df = sequences.with_running(
            total=running_sum(col("id") - col("before.id"))
        ).rows
        assert get_physical_plan(totals_df).count("CASE WHEN") < 200
        assert totals_df.where("total = id").count() == 19_999


def test_plan_uses_single_native_window_without_hot_keys(rows):
    plan = get_physical_plan(
        Sequences.of(rows, ["key"], ["time", "n"]).with_previous("before", "n").rows
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_the_nearest_row(spark, any_size, forward):
    rng = random.Random(2)

    def generate_rows(count):
        return [
            (rng.choice((1, 1, 2, 3, None)), rng.choice((None, *range(-15, 15))), n)
            for n in range(count)
        ]

    left = generate_rows(300) + [(9, 0, -1)]
    right = generate_rows(60)

    def find_nearest(key, time):
        candidates = [
            (ts, n)
            for right_key, ts, n in right
            if right_key == key and None not in (ts, time)
        ]
        matches = sorted(
            (ts, n) for ts, n in candidates if (ts >= time if forward else ts <= time)
        )
        return matches[0 if forward else -1][1] if matches else None

    schema = "key long, time long, n long"
    joined_df = as_of_join(
        create_df(spark, left, schema),
        create_df(spark, right, schema),
        ["key"],
        "time",
        "match",
        forward,
    )
    assert_same_rows(
        joined_df.selectExpr("n", "match.n AS match"),
        [(n, find_nearest(key, time)) for key, time, n in left],
    )


def test_version_lookup_falls_back_to_earlier_versions_when_later_ones_expire(
    spark, any_size
):
    rng = random.Random(3)

    def hour_to_ts(hour):
        return None if hour is None else utc(2024, 1, 1) + timedelta(hours=hour)

    nested = [(1, start, 120 - start) for start in range(55)]
    durations = (-1, 0, 1, 2, 3, 9, 40)
    overlapping = [
        (
            rng.choice((2, 3, 4, None)),
            start,
            rng.choice((None, *(start + duration for duration in durations))),
        )
        for start in rng.choices(range(100), k=120)
    ]
    versions = [
        (key, hour_to_ts(start), f"v{n}", hour_to_ts(end))
        for n, (key, start, end) in enumerate(nested + overlapping)
    ]
    lookups = [
        (key, hour_to_ts(hour))
        for key in (1, 2, 3, 4, 5, None)
        for hour in (None, *range(-1, 145))
    ]

    def find_latest_version(key, predicate):
        matches = [
            (start, scd_id)
            for version_key, start, scd_id, end in versions
            if key and version_key == key and predicate(start, end)
        ]
        return max(matches)[1] if matches else None

    expected = [
        (
            key,
            ts,
            find_latest_version(
                key, lambda start, end: ts and start <= ts and (end is None or end > ts)
            ),
            find_latest_version(key, lambda start, end: end is None),
        )
        for key, ts in lookups
    ]
    schema = "key long, valid_from timestamp, scd_id string, valid_to timestamp"
    history_df = create_df(spark, versions + versions[::9], schema)
    actual_df = with_versions(
        create_df(spark, lookups, "key long, at timestamp"), history_df, "key", "at"
    )
    assert_same_rows(
        actual_df.selectExpr(
            "key", "at", "version_then.scd_id", "version_now.scd_id AS now"
        ),
        expected,
    )
