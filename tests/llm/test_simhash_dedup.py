import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    edited,
    generate_random_words,
    create_documents_df,
)
from tests.support import create_df, collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.golay import nearby_codewords
from tillhouse.llm.simhash_dedup import link_similar_fingerprints, group_near_duplicates
from tillhouse.llm.tables import DOCUMENTS


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hashes))) for column in bit_columns
        ),
        2,
    )


def label_connected_components(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def reference_components(fingerprints, max_distance=3):
    values = np.array(fingerprints, np.uint64)
    return label_connected_components(
        len(fingerprints),
        np.argwhere(
            np.bitwise_count(values[:, None] ^ values) <= max_distance
        ).tolist(),
    )


def compute_actual_components(spark, fingerprints, max_distance, bucket_size):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = collect_tuples(
        link_similar_fingerprints(
            create_df(spark, zip(signed), "fingerprint long"), max_distance, bucket_size
        )
    )
    node_index = {value: i for i, value in enumerate(signed)}
    return label_connected_components(
        len(fingerprints), [(node_index[src], node_index[dst]) for src, dst in edges]
    )


def test_words_within_two_bits_share_one_of_at_most_six_codewords(spark):
    rng = random.Random(2)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range(3)
        for bits in combinations(range(23), num_bits)
    ]
    word_pairs = [
        (word, word ^ mask)
        for mask in flip_masks
        for word in (rng.getrandbits(23) for _ in range(20))
    ]
    pairs_df = create_df(spark, word_pairs, "one long, other long")
    for left, right in collect_tuples(
        pairs_df.select(nearby_codewords(col("one")), nearby_codewords(col("other")))
    ):
        assert len(left) in (1, 6) and max(left) < 4096 and set(left) & set(right)


def test_links_fingerprints_for_every_three_bit_difference(spark):
    rng = random.Random(3)
    fingerprints = []
    for bits in combinations(range(64), 3):
        value = rng.getrandbits(64)
        fingerprints += [value, value ^ sum(1 << bit for bit in bits)]
    assert compute_actual_components(spark, fingerprints, 3, 512) == [
        i - i % 2 for i in range(len(fingerprints))
    ]


@pytest.mark.parametrize("distance", [1, 3])
def test_oversized_buckets_preserve_connected_components(spark, as_if_large, distance):
    rng = random.Random(4)
    base = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 10 + 7 * distance)
    fingerprints = list(
        {
            base ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(3, 6)))
            for _ in range(500)
        }
    )
    expected = reference_components(fingerprints, distance)
    assert 10 < len(set(expected)) < len(fingerprints) - 10
    assert (
        compute_actual_components(spark, fingerprints, distance, bucket_size=48)
        == expected
    )


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(5)
    original = generate_random_words(rng, 400)
    texts = (
        [" ".join(edited(rng, original, rng.randrange(12))) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + ["ONE", "É é"]
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = reference_components(fingerprints)
    actual = sort_by_id(group_near_duplicates(documents(spark, texts)))
    assert [row["fingerprint"] % 2**64 for row in actual] == fingerprints
    assert [row["component_id"] for row in actual] == components
    assert [row["component_size"] for row in actual] == [
        components.count(root) for root in components
    ]
    assert {row["doc_id"] for row in actual if not row["is_duplicate"]} == set(
        components
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "d e f"),
        (2, "d e f"),
        (None, "a b c"),
        (None, "g h i"),
    ]
    actual_df = group_near_duplicates(create_documents_df(spark, rows)).select(
        "doc_id", "text", "component_id", "is_duplicate"
    )
    expected_labels = [
        (1, False),
        (1, False),
        (1, False),
        (1, True),
        (1, True),
        (None, False),
    ]
    assert sorted(collect_tuples(actual_df), key=str) == [
        (*row, *labels) for row, labels in zip(rows, expected_labels)
    ]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="distances"):
        group_near_duplicates(documents(spark, ["a"]), max_distance=4)


def test_query_matches_brute_force(spark, sample_data):
    docs = sort_by_id(DOCUMENTS.read(spark, sample_data))
    fingerprints = [reference_fingerprint(row["text"]) for row in docs]
    expected = [
        (f"{value:016x}", docs[root]["doc_id"])
        for value, root in zip(fingerprints, reference_components(fingerprints))
    ]
    actual = sort_by_id(queries.simhash_near_dedup(spark, sample_data))
    assert [(row["fingerprint"], row["component_id"]) for row in actual] == expected
