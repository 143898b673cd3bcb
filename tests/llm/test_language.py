import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import sort_by_id, documents
from tests.support import create_df
from tillhouse.llm import queries
from tillhouse.llm.language import identify_languages, train_language_models
from tillhouse.llm.suffix_automaton import PADDING, build_automaton, count_phrases
from tillhouse.llm.tables import DOCUMENTS

LABELLED_TEXTS = [
    ("The weather is fine and the children are playing in the garden.", "en"),
    ("Das Wetter ist schön und die Kinder spielen im Garten.", "de"),
    ("Погода хорошая, и дети играют в саду.", "ru"),
    ("Unlabelled words teach nothing.", None),
    ("12345", "digits"),
    (None, "none"),
]


def reference_phrases(reference, text):
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@pytest.mark.parametrize("size", [0, 1, 5, 300])
def test_cross_parsing_matches_brute_force(size):
    rng = random.Random(size)
    reference = bytes(rng.choices(b"abc", k=size))
    texts = [bytes(rng.choices(b"aabbcd", k=rng.randrange(41))) for _ in range(200)]
    padded_texts = (
        np.frombuffer(b"".join(text.ljust(40, PADDING) for text in texts), np.uint8)
        .reshape(-1, 40)
        .T
    )
    assert count_phrases(build_automaton(reference), padded_texts).tolist() == [
        reference_phrases(reference, t) for t in texts
    ]


def test_predictions_on_edge_case_texts(spark):
    models = train_language_models(
        create_df(spark, LABELLED_TEXTS * 2, "text string, lang string")
    )
    assert [model.name for model in models] == ["de", "en", "ru"]
    mostly_german = "the children " * 100 + "die Kinder spielen " * 20_000
    texts = [
        "THE CHILDREN!",
        "дети в саду",
        mostly_german,
        "漢字だけの文章",
        None,
        "",
        "12 + 34 €",
    ]
    results = sort_by_id(identify_languages(documents(spark, texts), models))
    assert [row["lang_pred"] for row in results[:3] + results[4:]] == [
        "en",
        "ru",
        "de",
        "und",
        "und",
        "und",
    ]
    assert [row["lang_accepted"] for row in results] == [True] * 3 + [False] * 4
    assert results[3]["lang_pred"] != "und" and [
        row["score"] for row in results[4:]
    ] == [0, 0, 0]


def test_predicts_first_language_on_tie_and_undetermined_without_models(spark):
    docs = documents(spark, ["same words"])
    models = train_language_models(
        create_df(
            spark, [("same words", name) for name in "cab"], "text string, lang string"
        )
    )
    (tied,), (unknown,) = sort_by_id(identify_languages(docs, models)), sort_by_id(
        identify_languages(docs, [])
    )
    assert (tied["lang_pred"], tied["score"], tied["lang_accepted"]) == (
        "a",
        pytest.approx(1 / 3),
        False,
    )
    assert (unknown["lang_pred"], unknown["lang_accepted"]) == ("und", False)


def test_references_are_bounded_and_independent_of_partitioning(spark, sample_data):
    docs = DOCUMENTS.read(spark, sample_data)
    baseline, repartitioned = (
        train_language_models(df, 20, 1000)
        for df in (docs, docs.union(docs).repartition(5))
    )
    assert all(model.reference_bytes == 1000 for model in baseline)
    assert all(
        np.array_equal(left.automaton, right.automaton)
        for left, right in zip(baseline, repartitioned, strict=True)
    )


def test_held_out_accuracy(spark, sample_data):
    pairs = list(
        zip(
            sort_by_id(queries.language_id(spark, sample_data)),
            sort_by_id(DOCUMENTS.read(spark, sample_data)),
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row, _ in pairs
    )
    assert all(0 <= row["score"] <= 1 for row, _ in pairs)
    assert (
        np.mean(
            [row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]]
        )
        >= 0.97
    )
    assert np.mean([row["lang_accepted"] for row, _ in pairs]) >= 0.99
