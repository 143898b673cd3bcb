"""Tests for deduplication, data quality checks, co-occurrence counts and graph solvers on synthetic inputs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_tuples,
    settings,
)
from tillhouse.operators import dedup
from tillhouse.operators.checks import AcceptedValues, NotNull, Unique, run_checks
from tillhouse.operators.components import connected_components
from tillhouse.operators.fixed_point import NotConverged, solve_linear
from tillhouse.operators.overlap import count_shared_groups, similar_item_links


def test_dedup_keeps_first_row_per_new_key_and_all_null_keys(spark, any_size):
    rows = [
        ("a", 3, 1),
        ("a", 1, None),
        ("A", 2, 5),
        ("b", 4, 6),
        ("", 5, 7),
        (None, 6, 8),
        (None, 7, 8),
    ]
    incoming_df = create_df(spark, rows, "id string, arrival int, value int")
    existing_df = create_df(spark, [("b",), (None,), ("a ",)], "id string")
    assert_same_rows(
        dedup.get_rows_to_insert(
            incoming_df, existing_df, "id", ["arrival"], len(rows)
        ),
        [*rows[1:3], *rows[4:]],
    )


def test_existing_key_filter_broadcasts_only_small_batches(spark):
    incoming_df = spark.range(10)
    existing_df = spark.range(1000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" in get_physical_plan(
            dedup.exclude_existing_keys(incoming_df, existing_df, "id", 10)
        )
        assert "Broadcast" not in get_physical_plan(
            dedup.exclude_existing_keys(incoming_df, existing_df, "id", 10**9)
        )


def test_checks_list_and_count_their_violations(spark):
    df = create_df(
        spark, [(value,) for value in ("a", "a", "a", "b", "B", None, None)], "c string"
    )
    unique = Unique("t", "c")
    not_null = NotNull("t", "c")
    accepted = AcceptedValues("t", "c", ("a", "b"))
    assert collect_tuples(unique.violations(df)) == [("a", 3)]
    assert collect_tuples(not_null.violations(df)) == [(None,), (None,)]
    assert collect_tuples(accepted.violations(df)) == [("B", 1)]

    relations = {"t": df, "again": df, "empty": df.limit(0)}
    assert_same_rows(
        run_checks(
            relations,
            [unique, not_null, accepted, NotNull("again", "c"), Unique("empty", "c")],
        ),
        [
            ("t", "c", "unique", 1, "fail"),
            ("t", "c", "not_null", 2, "fail"),
            ("t", "c", "accepted_values", 1, "fail"),
            ("again", "c", "not_null", 2, "fail"),
            ("empty", "c", "unique", 0, "pass"),
        ],
    )


def test_shared_group_counts_are_exact_across_tiles(spark):
    rng = random.Random(4)
    groups = [
        rng.sample(range(60), size)
        for size in (50, 35, 35, 12, *rng.choices(range(1, 6), k=80))
    ]
    counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    members_df = create_df(
        spark,
        [(group, item) for group, items in enumerate(groups) for item in items],
        "g int, i int",
    )
    expected = [(*pair, count) for pair, count in counts.items() if count > 1]
    assert_same_rows(count_shared_groups(members_df, "g", "i", tile_items=8), expected)


def test_single_large_group_is_not_self_joined(spark):
    # A self-join of this group would produce twenty billion pairs.
    large_df = spark.range(200_000).selectExpr("0 AS g", "id AS i")
    small_df = create_df(
        spark, [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7), (2, -1)], "g int, i long"
    )
    assert_same_rows(
        count_shared_groups(large_df.union(small_df), "g", "i"),
        [(5, 6, 3), (5, 7, 2), (6, 7, 2)],
    )


def test_connected_components_span_long_paths(spark):
    shuffled = random.Random(5).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(-20, 40)),
        *pairwise(shuffled),
        (500, 501),
        (501, 500),
        (502, 501),
        (600, 600),
    ]
    expected = (
        [(n, -20) for n in range(-19, 40)]
        + [(n, 100) for n in range(101, 160)]
        + [(501, 500), (502, 500)]
    )
    assert_same_rows(
        connected_components(create_df(spark, edges, "a long, b long")), expected
    )


@pytest.fixture(scope="module")
def slow_walk(spark):
    """Build a slowly converging random walk: a chain leading into a cycle with exit probability 1/10,000."""
    weights = [
        (0, 1, 1.0),
        (1, 0, 0.9999),
        *((node + 1, node, 0.5) for node in range(1, 6)),
    ]
    bases = [(node, 0.00005 if node == 1 else 0.0) for node in range(8)]
    matrix = np.eye(8)
    for node, source, weight in weights:
        matrix[node, source] -= weight
    exact_solution = np.linalg.solve(matrix, [base for _, base in bases])
    weights = create_df(spark, weights, "node long, source long, weight double")
    return create_df(spark, bases, "node long, base double"), weights, exact_solution


def test_solver_converges_where_naive_fixed_point_iteration_is_slow(slow_walk):
    bases, weights, exact_solution = slow_walk
    values = dict(collect_tuples(solve_linear(bases, weights, max_passes=12)))
    assert [values[node] for node in range(8)] == pytest.approx(
        exact_solution, abs=1e-7
    )


def test_solver_raises_when_not_converged(slow_walk):
    with pytest.raises(NotConverged):
        solve_linear(*slow_walk[:2], max_passes=1)


@pytest.mark.parametrize("min_percent", [2, 45])
def test_similar_item_links_give_same_components_as_all_similar_pairs(
    spark, min_percent
):
    rng = random.Random(min_percent)
    templates = [set(rng.sample(range(25), rng.randint(1, 5))) for _ in range(25)]
    groups = {
        key: rng.choice(templates) | {100 * key - n for n in range(rng.randrange(4))}
        for key in range(1, 90)
    }

    def find_components(edges):
        components = {item: {item} for item in groups}
        for src, dst in edges:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
        return components

    def is_similar(left, right):
        return len(left & right) >= 2 and 100 * len(left & right) >= min_percent * len(
            left | right
        )

    members_df = create_df(
        spark,
        [(key, item) for item in groups for key in groups[item]],
        "basket long, product long",
    )
    edges = similar_item_links(members_df, "basket", "product", min_percent).collect()
    assert find_components(edges) == find_components(
        (a, b) for a in groups for b in groups if is_similar(groups[a], groups[b])
    )


def test_large_identical_groups_produce_one_link_per_item(spark):
    members_df = spark.range(150_000).selectExpr(
        "id % 3 AS basket", "id div 3 AS product"
    )
    assert (
        similar_item_links(members_df, "basket", "product", 2)
        .where("leader = 0")
        .count()
        == 50_000
    )
