import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    edited,
    generate_random_words,
)
from tests.support import create_df
from tillhouse.llm import arrays, queries
from tillhouse.llm.decontamination import find_benchmark_leaks, hash_shingles
from tillhouse.llm.tables import BENCHMARK, DOCUMENTS


def benchmark(spark, texts):
    return create_df(spark, enumerate(texts), BENCHMARK.schema)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def reference_max_similarities(texts, items):
    """For each text, yield each item's maximum weighted Jaccard similarity over item-sized windows, if at least 0.8."""
    bags = {
        item_id: Counter(shingles(item))
        for item_id, item in enumerate(items)
        if shingles(item)
    }
    doc_freq = Counter(shingle for bag in bags.values() for shingle in bag)

    def weighted_jaccard(bag, window):
        weights = {
            key: round(
                16 * math.log1p(len(bags) / (doc_freq[key] if key in bag else 1))
            )
            for key in bag | window
        }
        intersection, union = (
            sum(weights[key] * counts[key] for key in counts)
            for counts in (bag & window, bag | window)
        )
        return intersection / union

    for doc_shingles in map(shingles, texts):
        unique_shingles = set(doc_shingles)
        max_similarities = {
            item_id: max(
                weighted_jaccard(
                    bag, Counter(doc_shingles[start : start + bag.total()])
                )
                for start in range(max(len(doc_shingles) - bag.total(), 0) + 1)
            )
            for item_id, bag in bags.items()
            if not unique_shingles.isdisjoint(bag)
        }
        yield {
            item_id: similarity
            for item_id, similarity in max_similarities.items()
            if similarity >= 0.8
        }


def get_max_similarity_by_item(row):
    return dict(sorted((leak["item_id"], leak["similarity"]) for leak in row["leaks"]))


@pytest.mark.parametrize("part_shingles", [10**6, 400])
def test_leaks_match_brute_force(spark, part_shingles):
    rng = random.Random(13)
    instruction = generate_random_words(rng, 30)
    items = [
        instruction * (i < 6) + generate_random_words(rng, rng.randint(6, 90))
        for i in range(16)
    ]
    word_lists = [
        generate_random_words(rng, 8) + edited(rng, rng.choice(items), rng.randrange(3))
        for _ in range(80)
    ]
    word_lists += [
        instruction + generate_random_words(rng, 40),
        items[7][:-1],
        items[8] + items[9],
        generate_random_words(rng, 50),
    ]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS
    items = [" ".join(words) for words in items + items[-1:]] + [None, "", "one"]
    result_df = find_benchmark_leaks(
        documents(spark, texts), benchmark(spark, items), part_shingles=part_shingles
    )
    expected = list(reference_max_similarities(texts, items))
    assert [
        get_max_similarity_by_item(row) for row in sort_by_id(result_df)
    ] == expected
    assert (
        sum(min(similarities.values(), default=1) < 1 for similarities in expected) > 10
    )


def test_locates_every_occurrence_ignoring_case_and_punctuation(spark):
    item = "Which planet’s orbit is the longest of all?"
    text = f"{'filler ' * 30_000}WHICH planet's orbit -- is the\nlongest of all {item}"
    benchmark_df = create_df(
        spark, [(None, item), (4, item), (4, item)], BENCHMARK.schema
    )
    (row,) = sort_by_id(find_benchmark_leaks(documents(spark, [text]), benchmark_df))
    spans = [(30_000, 30_009), (30_009, 30_018)]
    assert [tuple(leak.values()) for leak in row["leaks"]] == [
        (*span, item_id, 1.0) for span in spans for item_id in (None, 4)
    ]


@pytest.mark.parametrize("radius", [9, 14])
def test_index_returns_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(14)
    item = generate_random_words(rng, 40)
    texts = [
        " ".join(item[:prefix_len] + generate_random_words(rng, 40 - prefix_len))
        for prefix_len in range(20, 40)
        for _ in range(20)
    ]

    def compute_simhash(text):
        bits = arrays.unpack_bits(hash_shingles([text.encode()], 5)[0])
        return 2 * bits.sum(axis=0) > len(bits)

    expected = [
        np.sum(compute_simhash(text) != compute_simhash(" ".join(item))) <= radius
        for text in texts
    ]
    benchmark_df = benchmark(spark, [" ".join(item)])
    results = sort_by_id(
        find_benchmark_leaks(
            documents(spark, texts), benchmark_df, threshold=0.1, radius=radius
        )
    )
    assert [bool(row["leaks"]) for row in results] == expected and 20 < sum(
        expected
    ) < 380
    assert all(row["contaminated"] for row in results)


def test_detects_every_13_gram_overlap_but_ignores_shared_instruction(spark):
    rng = random.Random(15)
    instruction = generate_random_words(rng, 30)
    item = generate_random_words(rng, 48)
    passage = generate_random_words(rng, 60)
    items = [item, item] + [
        prefix + generate_random_words(rng, 40)
        for prefix in [passage] * 2 + [instruction] * 6
    ]
    quotes = [item[start : start + 13] for start in range(36)] + [
        item[:38],
        passage[5:35],
        instruction,
        item[:9],
        item,
    ]
    texts = [
        " ".join(
            generate_random_words(rng, 20) + quote + generate_random_words(rng, 20)
        )
        for quote in quotes
    ]
    results = sort_by_id(
        find_benchmark_leaks(
            documents(spark, texts), benchmark(spark, map(" ".join, items))
        )
    )
    assert [[span["item_id"] for span in row["excerpts"]] for row in results] == [
        [0, 1]
    ] * 37 + [[2, 3], [], [], []]
    assert [row["contaminated"] for row in results] == [True] * 38 + [
        False,
        False,
        True,
    ]
    for row, quote in zip(results, quotes):
        for span in row["excerpts"]:
            assert (
                0 <= 20 - span["start"] <= 2
                and 0 <= span["end"] - 20 - len(quote) <= 2
                and span["similarity"] == 1
            )


def test_empty_benchmark_produces_no_leaks(spark):
    (row,) = sort_by_id(
        find_benchmark_leaks(documents(spark, ["a b c d e f"]), benchmark(spark, []))
    )
    assert (row["leaks"], row["contaminated"]) == ([], False)


def test_query_reports_every_quoted_item_without_flagging_clean_documents(
    spark, sample_data
):
    items = {
        row["item_id"]: set(shingles(row["text"]))
        for row in sort_by_id(BENCHMARK.read(spark, sample_data), "item_id")
    }
    results = sort_by_id(queries.benchmark_decontamination(spark, sample_data))
    for row, doc in zip(
        results, sort_by_id(DOCUMENTS.read(spark, sample_data)), strict=True
    ):
        doc_shingles, reported_ids = set(shingles(doc["text"])), set(
            map(int, filter(None, row["items"].split(",")))
        )
        containment = {
            item_id: len(item & doc_shingles) / len(item)
            for item_id, item in items.items()
        }
        assert {
            item_id for item_id in items if containment[item_id] == 1
        } <= reported_ids
        assert all(containment[item_id] >= 0.8 for item_id in reported_ids) and row[
            "contaminated"
        ] == bool(reported_ids)
    assert any(row["contaminated"] for row in results)
