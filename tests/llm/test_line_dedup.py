import random
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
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
from tests.support import get_physical_plan
from tillhouse.llm import queries
from tillhouse.llm.line_dedup import remove_similar_lines
from tillhouse.llm.tables import DOCUMENTS
from tillhouse.session import materialize


def reference_line_dedup(texts, threshold):
    """Yield each text's line count, removed line indices and remaining text, comparing each line to all earlier ones."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    set_sizes, inverted_index = [], defaultdict(list)
    for text in texts:
        lines, removed_indices = (text or "").split("\n"), []
        for i, line in enumerate(lines):
            words = set(words_of(line))
            overlaps = np.zeros(len(set_sizes), int)
            for word in words:
                overlaps[inverted_index[word]] += 1
                inverted_index[word].append(len(set_sizes))
            if (
                words
                and (
                    overlaps * denominator
                    >= numerator * (np.array(set_sizes) + len(words) - overlaps)
                ).any()
            ):
                removed_indices.append(i)
            set_sizes.append(len(words))
        yield len(lines), removed_indices, "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


def outcomes(df):
    return [
        (row["n_lines"], row["removed_lines"], row["text"]) for row in sort_by_id(df)
    ]


@pytest.mark.parametrize("threshold", [0.55, 0.8, 1.0])
def test_line_dedup_matches_brute_force(spark, as_if_large, threshold):
    rng = random.Random(6)
    originals = [
        generate_random_words(rng, size, 300)
        for size in (1, 2, 3, 4, 5, 6, 8, 9, 10, 14, 20, 25, 40, 100)
    ]

    def generate_line():
        if rng.random() < 0.3:
            return " ".join(generate_random_words(rng, rng.randrange(9), vocabulary=14))
        original = rng.choice(originals)
        return " ".join(
            edited(rng, original, rng.randrange(3 + len(original) // 2), 300)
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(25))) for _ in range(150)
    ] + EDGE_CASE_TEXTS * 2
    result_df = remove_similar_lines(documents(spark, texts), threshold, tile_lines=8)
    assert outcomes(result_df) == list(reference_line_dedup(texts, threshold))


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [
        (1, "a b c d\n\nkeep"),
        (1, "a b c d\n\nkeep"),
        (2, "e d c b a\n\nb c d\tx"),
        (3, "a b c d e f\nKeep"),
        (4, "\n".join(["again"] * 200_000)),
        (None, "keep"),
    ]
    results = [
        text
        for _, _, text in outcomes(
            remove_similar_lines(create_documents_df(spark, rows))
        )
    ]
    assert results == [
        "a b c d\n\nkeep",
        "a b c d\n\nkeep",
        "\nb c d\tx",
        "Keep",
        "again",
        "",
    ]


def test_truncated_hash_collisions_do_not_cause_false_matches(spark):
    # Two synthetic URLs whose hashes collide in the first 40 bits.
    url_a = "https://example.com/item/56582"
    url_b = "https://example.com/item/2381448"
    texts = [
        url_a,
        url_b,
        f"a b c d e f {url_a}",
        f"a b c d e f {url_b}",
        f"{url_a} {url_b}",
        f"{url_b} {url_a}",
    ]
    results = [
        text for _, _, text in outcomes(remove_similar_lines(documents(spark, texts)))
    ]
    assert results == [*texts[:-1], ""]


def test_rarity_lookup_table_is_not_inlined_in_plans_or_rows(spark, monkeypatch):
    plans = {}

    def materialize_spy(df, label):
        plans[label] = get_physical_plan(df)
        return materialize(df, label)

    monkeypatch.setattr("tillhouse.llm.documents.materialize", materialize_spy)
    texts = ["a b c d e", "e d c b a\nother"]
    assert outcomes(remove_similar_lines(documents(spark, texts))) == list(
        reference_line_dedup(texts, 0.8)
    )
    assert max(map(len, plans.values())) < 50_000
    assert [
        label
        for label, plan in plans.items()
        if "AS grades" in plan and label != "rarities"
    ] == []


def test_rereads_candidates_without_sorting_or_shuffling_full_texts(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df, label):
        df.explain("formatted")
        return materialize(df, label)

    monkeypatch.setattr("tillhouse.llm.documents.materialize", explain_and_materialize)
    texts = [
        "a b c d e",
        "\n".join("e d c b a" if i == 70 else f"own{i}" for i in range(200)),
    ]
    docs = materialize(documents(spark, texts), "documents")
    assert outcomes(remove_similar_lines(docs)) == list(
        reference_line_dedup(texts, 0.8)
    )
    sort_and_shuffle_inputs = re.findall(
        r"\) (?:Sort|Exchange)\nInput (.*)", capsys.readouterr().out
    )
    assert sort_and_shuffle_inputs
    assert [columns for columns in sort_and_shuffle_inputs if "text#" in columns] == []


def test_rejects_threshold_of_one_half(spark):
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(documents(spark, ["a"]), 0.5)


def test_query_matches_brute_force(spark, sample_data):
    texts = [row["text"] for row in sort_by_id(DOCUMENTS.read(spark, sample_data))]
    assert outcomes(queries.line_dedup(spark, sample_data)) == list(
        reference_line_dedup(texts, 0.8)
    )
