"""Helpers for building document keys and joining operator results back to the input rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tillhouse.session import materialize

# Composite document key: a non-null id and a hash of the text.
DOC_KEY_COLUMNS = ("doc", "version")
NULL_ID_SENTINEL = 2**63 - 1

# Word separators, matching those used by `bytes.split`.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_of(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def build_doc_key(id_column: str, *content_columns: str) -> list[Column]:
    """Build the `DOC_KEY_COLUMNS` expressions from an id column and string content columns."""
    doc_id = coalesce(col(id_column).cast("long"), lit(NULL_ID_SENTINEL))
    return [
        doc_id.alias("doc"),
        xxhash64(*map(text_of, content_columns)).alias("version"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `DOC_KEY_COLUMNS` and a non-null `text`, so operators can add columns without name collisions."""
    return docs.select(*build_doc_key("doc_id", "text"), text_of().alias("text"))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_doc_results(
    df: DataFrame,
    results: DataFrame,
    columns: Callable[[Column], dict[str, Column]],
    key: list[Column] | None = None,
) -> DataFrame:
    """Left join per-document `results` to `df` and add the columns derived from them.

    `columns` receives the matching result row as a struct, which is null if there is no match. `results` must have
    at most one row per `DOC_KEY_COLUMNS`. The text is hashed before the join, so it is shuffled only if it is used
    downstream.
    """
    doc_col, version_col, result_col = (
        get_unused_column_name(df, name) for name in ("_doc", "_version", "_found")
    )
    keyed = df.withColumns(
        dict(zip((doc_col, version_col), key or build_doc_key("doc_id", "text")))
    )
    result_structs = results.select(
        col("doc").alias(doc_col),
        col("version").alias(version_col),
        struct("*").alias(result_col),
    )
    return (
        keyed.join(result_structs, [doc_col, version_col], "left")
        .withColumns(columns(col(result_col)))
        .drop(doc_col, version_col, result_col)
    )


def select_distinct_docs(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row per document whose key is in `selected_keys`. Deduplication and the join share one shuffle."""
    key = [get_unused_column_name(docs, f"_{name}") for name in DOC_KEY_COLUMNS]
    keyed = docs.withColumns(dict(zip(key, build_doc_key("doc_id", "text"))))
    return (
        keyed.dropDuplicates(key)
        .join(selected_keys.select(*DOC_KEY_COLUMNS).toDF(*key), key, "left_semi")
        .drop(*key)
    )


def materialize_and_release_shuffles(
    df: DataFrame, label: str, extra_conf: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `df` to shared scratch storage and have Spark delete its upstream shuffle files immediately.

    A multi-step job then needs only enough executor disk for its largest step, rather than for all steps combined.
    `extra_conf` holds additional Spark settings that apply to this step only.
    """
    conf = df.sparkSession.conf
    overrides = {_SHUFFLE_CLEANUP_KEY: "true", **(extra_conf or {})}
    original_values = {name: conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        return materialize(df, label)
    finally:
        for name, value in original_values.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
