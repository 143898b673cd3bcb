"""Turn crawled documents into training tokens: filter by language, deduplicate, decontaminate and tokenize.

Each stage is written to the shared checkpoint directory and read back by the next, so a lost executor costs at most the
running stage's tasks. All stages but the last return exactly the columns of the documents table. Null, empty
and duplicate rows follow the conventions of `tillhouse.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tillhouse.llm.decontamination import find_benchmark_leaks
from tillhouse.llm.documents import materialize_and_release_shuffles
from tillhouse.llm.language import identify_languages, train_language_models
from tillhouse.llm.line_dedup import remove_similar_lines
from tillhouse.llm.pieces import encode_pieces
from tillhouse.llm.queries import default_piece_model
from tillhouse.llm.simhash_dedup import remove_near_duplicates
from tillhouse.llm.tables import BENCHMARK, DOCUMENTS

COLUMNS = DOCUMENTS.schema.names


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or clearly match none of the languages labelled in `docs`."""
    return (
        identify_languages(docs, train_language_models(docs))
        .where("lang_accepted")
        .select(COLUMNS)
    )


def drop_similar_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates of earlier lines, and any documents left blank as a result."""
    deduped_df = remove_similar_lines(docs, threshold=0.8)
    filtered_df = deduped_df.where(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per SimHash group: the document with the smallest id, even if that row is duplicated."""
    return remove_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `data_dir`."""
    return (
        find_benchmark_leaks(docs, BENCHMARK.read(spark, data_dir))
        .where(~col("contaminated"))
        .select(COLUMNS)
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token `ids`, byte `offsets`, and a flag for whether the ids decode to the original text."""
    encoded_df = encode_pieces(docs, default_piece_model(), verify=True)
    return encoded_df.select(
        *COLUMNS,
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        "offsets",
        "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_similar_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents table in `data_dir`."""
    docs = DOCUMENTS.read(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, data_dir), name)
    return docs
