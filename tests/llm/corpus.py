"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import create_df, collect_dicts
from tillhouse.llm.tables import DOCUMENTS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "Ünï cødé wörds 漢字 😀",
    "a\x0bb\x0cc\rd\x1ce\x00f",
    "12 34 !!",
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of texts with sequential ids from 0, shuffled across partitions."""
    return create_documents_df(spark, enumerate(texts), n_partitions)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").repartition(n_partitions)


def write_documents(data_dir: Path, texts: Iterable[str | None]) -> str:
    """Write `texts` as the documents table in `data_dir` and return the directory path."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(DOCUMENTS.schema)),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


def sort_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect the rows as dicts sorted by id, with nulls last."""
    return sorted(
        collect_dicts(df), key=lambda row: (row[id_column] is None, row[id_column])
    )


def generate_random_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def edited(
    rng: random.Random, words: list[str], n_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy of `words` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(2), vocabulary
        )
    return words


def words_of(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
