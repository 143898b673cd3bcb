"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed, left to right, into the longest phrases that occur in a language's reference text. Each
phrase costs the number of bits in a pointer into that reference, which makes references of different sizes
comparable, and the bits per byte estimate the cross-entropy. The language with the lowest cost is predicted.
Prediction runs in a single pass without a shuffle.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    length,
    lit,
    pmod,
    shiftright,
    substr,
    xxhash64,
)

from tillhouse.llm.arrays import bounds_of
from tillhouse.llm.batches import with_batch_columns
from tillhouse.llm.documents import materialize_and_release_shuffles
from tillhouse.llm.suffix_automaton import PADDING, build_automaton, count_phrases
from tillhouse.operators.joins import broadcast_if_small

UNDETERMINED = "und"
# Limit on the combined size of all reference texts. Their automata are broadcast and are at most 36 times as large.
MAX_REFERENCE_BYTES = 16 << 20
# Parsing restarts after this many bytes, so it can be vectorised across all chunks of all texts.
CHUNK_BYTES = 256

_ASCII_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


class LanguageModel(NamedTuple):
    """A trained model for one language, holding the length and suffix automaton of its reference text."""

    name: str
    reference_bytes: int
    automaton: np.ndarray


def train_language_models(
    labelled: DataFrame, sample_texts: int = 512, reference_bytes: int = 1 << 16
) -> list[LanguageModel]:
    """Train one model per `lang` on a bounded sample of `text`. Rows with no label or no letters are ignored.

    For each language, one text is sampled from each of `sample_texts` hash buckets and contributes an equal share to
    a reference of at most `reference_bytes`. The result is therefore independent of ids, row order and duplicates.
    """
    texts = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts = texts.select("lang", "text", xxhash64("lang", "text").alias("draw"))
    sample_keys = materialize_and_release_shuffles(
        texts.groupBy("lang", pmod("draw", lit(sample_texts))).agg(
            F.min("draw").alias("draw")
        ),
        "drawn",
    )
    n_languages, n_samples = sample_keys.agg(count_distinct("lang"), count("*")).first()
    if n_languages * reference_bytes > MAX_REFERENCE_BYTES:
        raise ValueError(
            f"{n_languages} languages allow references of {MAX_REFERENCE_BYTES // n_languages} bytes"
        )

    sample = texts.join(
        broadcast_if_small(sample_keys.select("draw"), n_samples), "draw", "left_semi"
    )
    offset = greatest(lit(0), shiftright(length("text") - reference_bytes, 1))
    excerpts = sample.withColumn(
        "text", substr("text", offset + 1, lit(reference_bytes)).cast("binary")
    ).distinct()
    automata = excerpts.groupBy("lang").applyInArrow(
        lambda group: _train_language_model(group, reference_bytes),
        "lang string, size long, automaton binary",
    )
    return [
        LanguageModel(name, size, np.frombuffer(automaton, np.int32).reshape(-1, 3))
        for name, size, automaton in sorted(automata.collect())
    ]


def identify_languages(
    docs: DataFrame,
    languages: Sequence[LanguageModel],
    min_score: float = 0.5,
    min_match_bytes: float = 2.0,
) -> DataFrame:
    """Predict each document's language from its full `text` alone.

    Adds `lang_pred`, `score` (confidence relative to the other languages, from 0 to 1), `match_bytes` (mean phrase
    length for the predicted language) and `lang_accepted`. A prediction is rejected if `score` is below `min_score`
    (e.g. when languages tie) or `match_bytes` is below `min_match_bytes` (e.g. for a script unseen in training). Ties
    are broken by the order of `languages`. If the text has no letters or `languages` is empty, the prediction is
    `und` with a score of 0.
    """
    models_bc = docs.sparkSession.sparkContext.broadcast(
        [tuple(language) for language in languages]
    )
    schema = "lang_pred string, score double, match_bytes double"
    predictions = with_batch_columns(
        docs, schema, partial(_predict, models_bc), slice_bytes=4 << 20
    )
    meets_thresholds = (col("score") >= min_score) & (
        col("match_bytes") >= min_match_bytes
    )
    return predictions.withColumn(
        "lang_accepted", (col("lang_pred") != UNDETERMINED) & meets_thresholds
    )


def normalise(text: bytes) -> bytes:
    """Lowercase `text`, replace ASCII digits and punctuation with spaces, and surround words with single spaces.

    Return empty bytes if the text has no letters.
    """
    decoded = text.decode(errors="ignore")
    if not any(map(str.isalpha, decoded)):
        return b""
    return b" %b " % b" ".join(
        decoded.lower().encode().translate(_ASCII_LETTERS_ONLY).split()
    )


def _train_language_model(sample: pa.Table, reference_bytes: int) -> pa.Table:
    """Build a language's automaton from the middle of each text. Budget unused by short texts goes to longer ones."""
    texts = sorted(
        map(normalise, sample["text"].to_pylist()), key=lambda text: (len(text), text)
    )
    reference = b""
    for i, text in enumerate(texts):
        n_bytes = min(len(text), (reference_bytes - len(reference)) // (len(texts) - i))
        reference += text[(len(text) - n_bytes) // 2 :][:n_bytes]
    automaton = build_automaton(reference).tobytes()
    return pa.table(
        {"lang": sample["lang"][:1], "size": [len(reference)], "automaton": [automaton]}
    )


def _predict(languages: Broadcast, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    if not languages.value:
        return (
            np.full(len(texts), UNDETERMINED),
            np.zeros(len(texts)),
            np.zeros(len(texts)),
        )
    names, sizes, automata = zip(*languages.value)
    texts = [normalise(text) for text in texts]
    lengths = np.array([len(text) for text in texts])
    padded = b"".join(text + PADDING * (-len(text) % CHUNK_BYTES) for text in texts)
    chunks = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, CHUNK_BYTES).T
    )
    bounds = bounds_of(-(-lengths // CHUNK_BYTES))
    phrase_counts = np.array(
        [
            np.diff(bounds_of(count_phrases(automaton, chunks))[bounds])
            for automaton in automata
        ]
    )

    # A pointer encodes a reference offset or a literal byte. Needing one fewer phrase multiplies the odds by e.
    pointer_bits = np.log2(np.array(sizes) + 256)
    costs = phrase_counts * (pointer_bits / pointer_bits.mean())[:, None]
    scores = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
    best_indices = costs.argmin(axis=0)
    match_bytes = lengths / np.maximum(
        phrase_counts[best_indices, np.arange(len(texts))], 1
    )
    return (
        np.where(lengths > 0, np.array(names)[best_indices], UNDETERMINED),
        scores * (lengths > 0),
        match_bytes,
    )
