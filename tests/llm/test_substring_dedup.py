import hashlib
import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    edited,
    generate_random_words,
    create_documents_df,
    words_of,
)
from tillhouse.llm import queries
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.tables import DOCUMENTS


def reference_removed_positions(texts, window_size):
    """Yield, for each text, the word positions covered by a previously seen window."""
    seen = set()
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        yield removed_positions


def get_remaining_words(text, removed_positions):
    return [
        word for pos, word in enumerate(words_of(text)) if pos not in removed_positions
    ]


def repetitive_texts():
    rng = random.Random(1)
    passage = generate_random_words(rng, 90)
    long_text = generate_random_words(rng, 400)
    word_lists = [
        long_text,
        long_text,
        ["same"] * 70,
        passage[:19],
        passage[:20],
        passage[70:],
        passage[:25] * 3,
    ]
    word_lists += [
        generate_random_words(rng, rng.randrange(30))
        + edited(rng, passage, rng.randrange(6))
        for _ in range(40)
    ]
    word_lists += [generate_random_words(rng, 120, vocabulary=2) for _ in range(30)]
    rng.shuffle(word_lists)
    return [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS


@pytest.mark.parametrize("length", [20, 13])
def test_passage_removal_matches_brute_force(spark, length):
    texts = repetitive_texts()
    actual = sort_by_id(
        remove_repeated_passages(documents(spark, texts), length, block_bytes=2000)
    )
    removed_by_size = {
        length << step: list(reference_removed_positions(texts, length << step))
        for step in range(6)
    }
    for i, (row, text, removed_positions) in enumerate(
        zip(actual, texts, removed_by_size[length], strict=True)
    ):
        assert {
            pos
            for span in row["removed_spans"]
            for pos in range(span["start"], span["end"])
        } == removed_positions
        assert (row["n_words"], row["n_removed"]) == (
            len(words_of(text)),
            len(removed_positions),
        )
        assert words_of(row["text"]) == get_remaining_words(text, removed_positions)
        assert row["longest_repeat"] == max(
            (size for size in removed_by_size if removed_by_size[size][i]), default=0
        )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", "x\n\ty  a\nb c z\n"]
    actual = sort_by_id(remove_repeated_passages(documents(spark, texts), 3))
    assert [row["text"] for row in actual] == ["a b c", "x\n\ty  z\n"]


@pytest.mark.parametrize("partitions", [1, 4])
def test_duplicate_ids_tie_and_null_ids_sort_last(spark, partitions):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (1, "a b c d"),
        (2, "a b c"),
        (2, "a b c"),
    ]
    actual = sort_by_id(
        remove_repeated_passages(create_documents_df(spark, rows, partitions), 3)
    )
    assert [(row["doc_id"], row["n_removed"]) for row in actual] == [(1, 0)] * 3 + [
        (2, 3)
    ] * 2 + [(None, 3)]


def test_query_matches_brute_force(spark, sample_data):
    texts = [row["text"] for row in sort_by_id(DOCUMENTS.read(spark, sample_data))]
    actual = sort_by_id(queries.substring_dedup(spark, sample_data))
    for row, text, removed_positions in zip(
        actual, texts, reference_removed_positions(texts, 20), strict=True
    ):
        digest = hashlib.sha256(
            " ".join(get_remaining_words(text, removed_positions)).encode()
        ).hexdigest()
        assert (row["n_words"], row["n_removed"], row["kept_sha256"]) == (
            len(words_of(text)),
            len(removed_positions),
            digest,
        )
