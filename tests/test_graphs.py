"""Test the random-walk algorithms against exact solutions of their linear systems."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.support import collect_tuples, read_valid_events
from tillhouse.graphs.queries import product_pagerank, purchase_reach_probability
from tillhouse.schema import EVENT_TYPES, PURCHASE, VIEW

HALF_HOUR_MS = 1_800_000


def steps(data_dir, event_types):
    """Pair each event of the given types with the user's next such event, or None if none follows within 30 minutes."""
    events = read_valid_events(data_dir, "user_key", "product_key")
    events_by_user = defaultdict(list)
    for event in sorted(
        events.itertuples(), key=lambda event: (event.event_ts, event.event_id)
    ):
        if event.event_type in event_types:
            events_by_user[event.user_key].append(event)
    return [
        (
            event,
            (
                next_event
                if next_event and next_event.event_ts - event.event_ts <= HALF_HOUR_MS
                else None
            ),
        )
        for user_events in events_by_user.values()
        for event, next_event in pairwise([*user_events, None])
    ]


def test_pagerank_matches_stationary_distribution(spark, data_dir):
    transitions = steps(data_dir, [VIEW])
    index = {
        product: i
        for i, product in enumerate({view.product_key for view, _ in transitions})
    }
    num_nodes = len(index)
    adjacency = np.zeros((num_nodes, num_nodes))
    for view, next_view in transitions:
        if next_view and next_view.product_key != view.product_key:
            adjacency[index[view.product_key], index[next_view.product_key]] += 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0,
        0.85 * adjacency / np.maximum(out_degree, 1) + 0.15 / num_nodes,
        1 / num_nodes,
    )
    stationary_probs = np.linalg.matrix_power(transition_matrix, 512)[0]

    scores = collect_tuples(product_pagerank(spark, data_dir))
    assert len(scores) == num_nodes
    assert dict(scores) == pytest.approx(
        {product: stationary_probs[i] for product, i in index.items()}, rel=1e-9
    )


def test_purchase_reach_matches_absorption_probability(spark, data_dir):
    transitions = [
        (event, next_event)
        for event, next_event in steps(data_dir, EVENT_TYPES)
        if event.event_type != PURCHASE
    ]
    index = {
        product: i
        for i, product in enumerate({event.product_key for event, _ in transitions})
    }
    event_counts = np.zeros(len(index))
    purchase_counts = np.zeros(len(index))
    transition_counts = np.zeros((len(index), len(index)))
    for event, next_event in transitions:
        event_counts[index[event.product_key]] += 1
        if next_event and next_event.event_type == PURCHASE:
            purchase_counts[index[event.product_key]] += 1
        elif next_event:
            transition_counts[
                index[event.product_key], index[next_event.product_key]
            ] += 1
    purchase_probs = np.linalg.solve(
        np.diag(event_counts) - transition_counts, purchase_counts
    )

    actual = sorted(collect_tuples(purchase_reach_probability(spark, data_dir)))
    assert [row[:2] for row in actual] == sorted(
        (product, event_counts[i]) for product, i in index.items()
    )
    assert [row[2] for row in actual] == pytest.approx(
        [purchase_probs[index[row[0]]] for row in actual], abs=1e-10
    )
