"""Queries that run the corpus operators on a data directory's tables, replacing large outputs with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from tillhouse.llm.decontamination import find_benchmark_leaks
from tillhouse.llm.documents import WHITESPACE_PATTERN
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.language import identify_languages, train_language_models
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import remove_similar_lines
from tillhouse.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.simhash_dedup import group_near_duplicates
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.tables import BENCHMARK, DOCUMENTS, PAGES

PIECE_MODEL_FILE = "piece_bpe_32k.model"
# One of this many folds is held out of language model training for evaluation.
FOLDS = 5


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages and return each document's word counts and a digest of its remaining words."""
    deduplicated = remove_repeated_passages(
        DOCUMENTS.read(spark, data_dir), window_words=20
    )
    text_digest = sha2(trim(regexp_replace("text", WHITESPACE_PATTERN, " ")), 256)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        text_digest.alias("kept_sha256"),
        "longest_repeat",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and connected component, linking fingerprints within Hamming distance 3."""
    grouped = group_near_duplicates(
        DOCUMENTS.read(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        "component_id",
        "component_size",
        "is_duplicate",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that have a word-set similarity of at least 0.8 with an earlier line."""
    deduplicated = remove_similar_lines(DOCUMENTS.read(spark, data_dir), threshold=0.8)
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, labels for base and all matches, and highest similarity."""

    def format_labels(spans_column: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_column}.label")), ",")

    scanned = scan_licenses(DOCUMENTS.read(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("licenses", lambda span: span["is_phrase"])
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        coalesce(array_max("licenses.similarity"), lit(0.0)).alias("score"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using models trained on the documents that are not `held_out`."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % FOLDS == 0
    )
    predictions = identify_languages(
        docs, train_language_models(docs.where(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "match_bytes", "lang_accepted"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality signals and filter flags, with `source` as host. `base_failed` marks short or repetitive text."""
    evaluated = judge_quality(DOCUMENTS.read(spark, data_dir), host_column="source")
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repeated_passages"])
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_kept",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(PAGES.read(spark, data_dir))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_lines")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, with token and source byte counts."""
    model = default_piece_model()
    decoded = decode_pieces(
        encode_pieces(DOCUMENTS.read(spark, data_dir), model), model
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        (array_max("offsets") - array_min("offsets"))
        .cast("long")
        .alias("n_source_bytes"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, full or partial benchmark matches, and highest similarity."""
    scanned = find_benchmark_leaks(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return scanned.withColumn("leaks", concat("leaks", "excerpts")).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_leaks"),
        concat_ws(
            ",", sort_array(array_distinct("leaks.item_id")).cast("array<string>")
        ).alias("items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
    )


def default_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load `PIECE_MODEL_FILE` from `model_dir`, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.from_file(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
