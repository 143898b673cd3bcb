"""Rule-based document quality filtering, with host-level filtering by failure rate.

A host that mostly serves low-quality content is suspect even when an individual document passes. However, most hosts
have few documents, and two failures out of two is weak evidence. Each host's failure rate is therefore smoothed
towards a beta prior fitted to all hosts (empirical Bayes shrinkage), and hosts are filtered on the smoothed rate.
"""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    expr,
    size,
    var_samp,
    when,
)

from tillhouse.llm.batches import with_batch_columns, make_batch_function
from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    build_doc_key,
    materialize_and_release_shuffles,
    text_of,
)
from tillhouse.llm.urls import extract_host

REPEAT_WORDS = 8
SYMBOLS = b"#*$%&|<>"
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_capital_words",
)

# Each rule is a SQL predicate on the signals that is true when a document fails.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "symbols": "4 * n_symbols > n_words",
    "capitals": "2 * n_capital_words > n_words",
}

# Lower and upper bounds on the prior's weight, as an equivalent number of documents per host.
PRIOR_WEIGHTS = (5.0, 1000.0)


def judge_quality(
    docs: DataFrame,
    host_column: str = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Add the quality `SIGNALS` (see `text_signals`), `failed_rules`, and host- and document-level filter flags.

    `host_column` holds a host name or a URL. `host_failure_rate` is the host's smoothed document failure rate.
    `host_kept` is false if that exceeds both `max_host_rate` and the mean rate across hosts. `kept` is true if the
    document passes every rule and its host is kept. Documents without a host have a null rate and depend only on the
    rules. Empty text has all-zero signals and so fails `too_short`. Rows with the same id, text and host count once.
    """
    doc_key = build_doc_key("doc_id", "text", host_column)
    texts = docs.select(
        *doc_key, extract_host(col(host_column)).alias("host"), text_of().alias("text")
    )
    signals = with_batch_columns(
        texts,
        ", ".join(f"{name} long" for name in SIGNALS),
        make_batch_function(text_signals),
    ).drop("text")
    failed_rules = array_compact(
        array(*(when(expr(condition), name) for name, condition in rules.items()))
    )
    evaluated = materialize_and_release_shuffles(
        signals.distinct().withColumn(
            "failed_rules", failed_rules.cast("array<string>")
        ),
        "quality-signals",
    )

    has_failures = size("failed_rules") > 0
    by_host = evaluated.dropna(subset="host").groupBy("host")
    host_stats = by_host.agg(
        count("*").alias("size"), count_if(has_failures).alias("failures")
    )
    flagged = evaluated.join(
        _score_hosts(
            materialize_and_release_shuffles(host_stats, "host-failures"), max_host_rate
        ),
        "host",
        "left",
    )
    flagged = (
        flagged.fillna({"host_kept": True})
        .withColumn("kept", col("host_kept") & ~has_failures)
        .drop("host")
    )
    output_columns = [name for name in flagged.columns if name not in DOC_KEY_COLUMNS]
    return join_doc_results(
        docs,
        materialize_and_release_shuffles(flagged, "quality-verdicts"),
        lambda results: {name: results[name] for name in output_columns},
        doc_key,
    )


def text_signals(text: bytes) -> tuple[int, ...]:
    """Compute the quality `SIGNALS` for a text.

    Returns counts of words, code points in words, `SYMBOLS`, non-blank lines, duplicates of an earlier line, words
    covered by repeated n-grams of length `REPEAT_WORDS`, and ASCII uppercase words.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_ngram_words(words),
        sum(map(bytes.isupper, words)),
    )


def _count_repeated_ngram_words(words: list[bytes]) -> int:
    shifted = [words[shift:] for shift in range(REPEAT_WORDS)]
    ngram_counts = Counter(zip(*shifted))
    if len(ngram_counts) == len(shifted[-1]):
        return 0
    starts = [
        start for start, ngram in enumerate(zip(*shifted)) if ngram_counts[ngram] > 1
    ]
    return REPEAT_WORDS + sum(
        min(next_start - start, REPEAT_WORDS)
        for start, next_start in zip(starts, starts[1:])
    )


def fit_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-host `failures` and `size` by the method of moments, returning its mean and weight.

    Hosts are weighted equally, so a large host cannot dominate the prior. Sampling variance is subtracted from the
    variance of the rates; a larger remainder means more true variation between hosts and gives a weaker prior.
    """
    failure_rate = col("failures") / col("size")
    mean, variance, mean_inverse_size = host_stats.agg(
        avg(failure_rate), var_samp(failure_rate), avg(1 / col("size"))
    ).first()
    min_weight, max_weight = PRIOR_WEIGHTS
    if not variance or mean_inverse_size == 1:
        return round(mean or 0.0, 9), max_weight
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    weight = 1 / correlation - 1 if correlation > 0 else max_weight
    # Round so that the results do not depend on floating-point summation order across partitions.
    return round(mean, 9), round(min(max(weight, min_weight), max_weight), 6)


def _score_hosts(host_stats: DataFrame, max_host_rate: float) -> DataFrame:
    prior_mean, prior_weight = fit_prior(host_stats)
    smoothed_rate = (col("failures") + prior_mean * prior_weight) / (
        col("size") + prior_weight
    )
    within_threshold = F.round(smoothed_rate, 9) <= max(max_host_rate, prior_mean)
    return host_stats.select(
        "host",
        smoothed_rate.alias("host_failure_rate"),
        within_threshold.alias("host_kept"),
    )
