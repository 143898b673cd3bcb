"""Tests comparing nearest-neighbour search with brute force on random unit vectors, its worst case."""

import numpy as np
import pyarrow as pa
import pytest

from tillhouse.operators.neighbours import nearest_neighbours


def generate_unit_vectors(spark, count):
    vectors = np.random.default_rng(3).normal(size=(count, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = pa.table(
        {
            "id": np.arange(count),
            "vector": pa.array(vectors.tolist(), pa.list_(pa.float64())),
        }
    )
    return vectors, spark.createDataFrame(table).repartition(8)


def find_exact_top_five(vectors, query_id):
    scores = vectors @ vectors[query_id]
    scores[query_id] = -np.inf
    top_ids = np.argpartition(-scores, min(5, len(vectors) - 1))[:5]
    return sorted(
        set(top_ids.tolist()) - {query_id}, key=lambda neighbour: -scores[neighbour]
    )


def test_large_catalogue_meets_recall_threshold(spark, record_property):
    vectors, vectors_df = generate_unit_vectors(spark, 110_000)
    actual = nearest_neighbours(vectors_df, "id", 16, 5).toPandas()
    sample = actual[actual.id % 100 == 0].groupby("id").neighbour.agg(set)
    recall = np.mean(
        [
            neighbour in sample[key]
            for key in range(0, len(vectors), 100)
            for neighbour in find_exact_top_five(vectors, key)
        ]
    )
    record_property("recall", recall)
    assert recall >= 0.9
    assert (
        len(actual)
        == len(actual.drop_duplicates(["id", "neighbour"]))
        == 5 * len(vectors)
    )


@pytest.mark.parametrize("count", [0, 1, 3, 2500])
def test_small_catalogue_returns_exact_neighbours(spark, count):
    vectors, vectors_df = generate_unit_vectors(spark, count)
    actual = (
        nearest_neighbours(vectors_df, "id", 16, 5)
        .select("id", "place", "neighbour")
        .collect()
    )
    expected = [
        (key, *ranked)
        for key in range(count)
        for ranked in enumerate(find_exact_top_five(vectors, key), 1)
    ]
    assert sorted(map(tuple, actual)) == expected
