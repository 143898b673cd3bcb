"""Deduplication by full row, by key within a batch, and by key against an existing table.

As with a SQL unique constraint, null keys never conflict. Rows with a null key bypass the shuffles on that
key, so they cannot skew a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from tillhouse.operators.joins import broadcast_if_small, prefilter_for_join
from tillhouse.session import materialize


def distinct_rows(df: DataFrame, unique_key: str | None = None) -> DataFrame:
    """Remove exact duplicate rows.

    If `unique_key` is given, its non-null values must be unique. Only rows with a null key can then be
    duplicates, so only those are shuffled.
    """
    if unique_key is None:
        return df.distinct()
    keyed_df, null_key_df = split_by_null_key(df, unique_key)
    return keyed_df.unionByName(null_key_df.distinct())


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the members of a dimension: the distinct combinations of `keys`, including nulls."""
    return df.select(*keys).distinct()


def split_by_null_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a non-null key and rows with a null key."""
    return df.where(col(key).isNotNull()), df.where(col(key).isNull())


def split_by_uniqueness(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is non-null and guaranteed unique, and all remaining rows.

    Only key hashes are counted, so a hash collision can put a unique key in the second result.
    """
    keyed_df, null_key_df = split_by_null_key(df, key)
    hashes_df = (
        keyed_df.groupBy(xxhash64(key).alias("_hash"))
        .count()
        .where("count > 1")
        .drop("count")
    )
    hashes_df = materialize(hashes_df, "repeated-hashes")
    dupes_df = broadcast_if_small(hashes_df, hashes_df.count())
    cond = xxhash64(key) == col("_hash")
    return keyed_df.join(dupes_df, cond, "left_anti"), null_key_df.union(
        keyed_df.join(dupes_df, cond, "left_semi")
    )


def first_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each non-null key, ordered by `order_by`.

    Partial aggregation reduces each task to one row per key before the shuffle.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    first_df = (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(struct(*order_by, *other_cols)).alias("_first"))
    )
    return first_df.select(key, "_first.*").select(df.columns)


def first_write_wins(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on `key`, keeping the first row by `order_by`. All rows with a null key are kept."""
    keyed_df, null_key_df = split_by_null_key(df, key)
    return null_key_df.union(first_row_per_key(keyed_df, key, order_by))


def exclude_existing_keys(
    batch_df: DataFrame, target_df: DataFrame, key: str, max_batch_rows: int
) -> DataFrame:
    """Return the rows of `batch_df` whose key is null or not in `target_df`.

    `max_batch_rows` is an upper bound on the row count of `batch_df`.
    """
    keyed_df, null_key_df = split_by_null_key(batch_df, key)
    existing_keys = prefilter_for_join(
        target_df.select(key), keyed_df, key, max_batch_rows
    )
    return null_key_df.unionByName(keyed_df.join(existing_keys, key, "left_anti"))


def get_rows_to_insert(
    batch_df: DataFrame,
    target_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    max_batch_rows: int,
) -> DataFrame:
    """Return the first row for each new key and all rows with a null key, as in ``ON CONFLICT DO NOTHING``."""
    keyed_df, null_key_df = split_by_null_key(batch_df, key)
    existing_keys = prefilter_for_join(
        target_df.select(key), keyed_df, key, max_batch_rows
    )
    return null_key_df.unionByName(
        first_row_per_key(keyed_df, key, order_by).join(existing_keys, key, "left_anti")
    )
