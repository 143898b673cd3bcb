import random
import re
from operator import itemgetter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_random_words,
    write_documents,
)
from tillhouse.llm import queries
from tillhouse.llm.license_texts import NOTICES, PHRASES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.tables import DOCUMENTS


def reference_phrase_stats(text):
    """Return the word count, phrase match count, first and last match positions, and matched labels."""
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = [(label, phrase.encode().split()) for label, phrase in PHRASES]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for label, tokens in phrases
        if words[pos : pos + len(tokens)] == tokens
    ]
    positions = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        ",".join(labels),
    )


def scan_license_spans(spark, texts, **options):
    rows = sort_by_id(scan_licenses(documents(spark, texts), **options))
    return [
        list(map(itemgetter("start", "end", "label", "similarity"), row["licenses"]))
        for row in rows
    ]


def test_phrase_stats_match_brute_force(spark, sample_data, tmp_path):
    texts = [
        row["text"] for row in sort_by_id(DOCUMENTS.read(spark, sample_data))
    ] + EDGE_CASE_TEXTS
    texts += ["cc", "CC-BY", "cc cc by cc by by", "écc by", "cc\xa0by"]
    texts += ["All_rights\nRESERVED all rights", "cc by " * 3000]
    results = sort_by_id(queries.license_scan(spark, write_documents(tmp_path, texts)))
    for row, text in zip(results, texts, strict=True):
        assert itemgetter(
            "n_words", "n_base", "first_word", "last_word", "base_labels"
        )(row) == reference_phrase_stats(text)
        labels = set(row["labels"].split(","))
        assert set(row["base_labels"].split(",")) - {""} <= labels and (
            row["score"] > 0
        ) == bool(row["labels"])
        assert ("mit" in labels) == ("under the MIT License" in (text or ""))


def test_fuzzy_notice_matches_are_merged_across_adjacent_diagonals_and_verified(spark):
    words = generate_random_words(random.Random(7), 20)
    with_insertions = words[:8] + ["x", "y"] + words[8:]
    with_deletions = words[:6] + words[7:13] + words[14:]
    word_lists = [
        ["lead", *words],
        with_insertions,
        with_deletions,
        words * 2,
        words[:15],
        words[10:] + words[:10],
    ]
    word_lists.append(words[:10] + ["far"] * 5 + words[10:])
    assert scan_license_spans(
        spark, map(" ".join, word_lists), phrases=[], notices=[("own", " ".join(words))]
    ) == [
        [(1, 21, "own", 1.0)],
        [(0, 22, "own", 0.9)],
        [(0, 18, "own", 0.9)],
        [(0, 20, "own", 1.0), (20, 40, "own", 1.0)],
        [],
        [],
        [],
    ]


def test_single_edit_counts_once_regardless_of_position(spark):
    notices = [
        (f"of{size}", generate_random_words(random.Random(size), size))
        for size in (5, 8, 20)
    ]
    cases = [
        (
            label,
            len(words),
            [
                "lead",
                "in",
                *words[:pos],
                *inserted,
                *words[pos + n_deleted :],
                "and",
                "out",
            ],
        )
        for label, words in notices
        for pos in range(1, len(words))
        for inserted, n_deleted in ((["x"], 0), (["x"], 1), ([], 1))
    ]
    texts, notices = [" ".join(case[2]) for case in cases], [
        (label, " ".join(words)) for label, words in notices
    ]
    results = scan_license_spans(spark, texts, phrases=[], notices=notices)
    assert [[span[2:] for span in spans] for spans in results] == [
        [(label, 1 - 1 / size)] for label, size, _ in cases
    ]


def test_span_covers_full_notice_with_edit_near_boundary(spark):
    texts = [
        "Licensed under the Apache License 2.0",
        "Licensed under Apache License, Version 2.0",
    ]
    assert scan_license_spans(spark, texts) == [[(0, 7, "apache-2.0", 0.875)]] * 2


def test_each_notice_matches_only_its_own_label(spark):
    results = scan_license_spans(spark, [text for _, text in NOTICES], phrases=[])
    assert [{span[2] for span in spans} for spans in results] == [
        {label} for label, _ in NOTICES
    ]
