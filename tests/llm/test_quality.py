import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    generate_random_words,
    words_of,
    write_documents,
)
from tests.support import create_df
from tillhouse.llm import queries
from tillhouse.llm.quality import fit_prior, judge_quality
from tillhouse.llm.tables import DOCUMENTS


def reference_signals(text):
    words = words_of(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(
            bool(words_of(line)) and line in lines[:i] for i, line in enumerate(lines)
        ),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_signals_match_brute_force(spark, sample_data, tmp_path):
    rng = random.Random(8)
    texts = [
        row["text"] for row in sort_by_id(DOCUMENTS.read(spark, sample_data))
    ] + EDGE_CASE_TEXTS
    texts += [" ".join(generate_random_words(rng, size, 2)) for size in range(60)] + [
        "a\n \n \na\na \na\r",
        "x " * 9,
        "x " * 8,
    ]
    for row, text in zip(
        sort_by_id(queries.quality_rules(spark, write_documents(tmp_path, texts))),
        texts,
        strict=True,
    ):
        assert reference_signals(text).items() <= row.items() and not (
            row["kept"] and row["base_failed"]
        )


def test_quality_filter_agrees_with_labels(spark, sample_data):
    base_passed_df = queries.quality_rules(spark, sample_data).where("not base_failed")
    rows = sort_by_id(
        base_passed_df.join(
            spark.read.parquet(f"{sample_data}/labels.parquet"), "doc_id"
        )
    )
    assert np.mean([row["kept"] for row in rows if row["quality"]]) >= 0.95
    assert np.mean([row["kept"] == bool(row["quality"]) for row in rows]) >= 0.93


def test_drops_clean_documents_only_for_hosts_with_sufficient_failure_evidence(
    spark, as_if_large
):
    clean_text = " ".join(generate_random_words(random.Random(9), 40))
    host_stats = {f"good{i}.example": (40, 2 + i % 5) for i in range(60)}
    host_stats |= {
        "https://WWW.Junk.example/a": (100, 80),
        "junk.example": (100, 90),
        "new.example": (3, 2),
        None: (50, 49),
    }
    rows = [
        (host, "short" if i < n_failed else clean_text)
        for host, (n_docs, n_failed) in host_stats.items()
        for i in range(n_docs)
    ]
    docs = create_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )
    results = sort_by_id(judge_quality(docs))
    assert not any(
        row["kept"] for row in results if row["failed_rules"] == ["too_short"]
    )
    passing_by_host = {row["source"]: row for row in results if not row["failed_rules"]}
    assert {host for host, row in passing_by_host.items() if not row["kept"]} == {
        "https://WWW.Junk.example/a",
        "junk.example",
    }
    assert 0.8 < passing_by_host["junk.example"]["host_failure_rate"] < 0.85
    assert 0.1 < passing_by_host["new.example"]["host_failure_rate"] < 0.4
    assert passing_by_host[None]["host_failure_rate"] is None


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(10)
    doc_counts = rng.integers(1, 200, 20_000)
    failure_counts = rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts)))
    host_stats_df = create_df(
        spark,
        zip(doc_counts.tolist(), failure_counts.tolist()),
        "size long, failures long",
    )
    assert fit_prior(host_stats_df) == pytest.approx((0.2, 20), rel=0.1)
