"""Join helpers that check a DataFrame's size before broadcasting it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from tillhouse.operators import bloom
from tillhouse.session import BROADCAST_BYTES, get_setting

# Estimated size of a row with a few fixed-width columns in a broadcast hash table.
BROADCAST_ROW_BYTES = 64


def fits_broadcast(spark: SparkSession, num_rows: int, extra_bytes: int = 0) -> bool:
    """Return whether `num_rows` fixed-width rows plus `extra_bytes` of text fit within the broadcast limit."""
    return num_rows * BROADCAST_ROW_BYTES + extra_bytes <= get_setting(
        spark, BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to `df` if `max_rows` fixed-width rows fit the limit; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df.sparkSession, max_rows) else df


def semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], max_key_rows: int
) -> DataFrame:
    """Return the rows of `df` whose fixed-width `keys` occur in `keys_df`, which has at most `max_key_rows` rows."""
    return df.join(
        broadcast_if_small(keys_df.select(*keys).distinct(), max_key_rows),
        list(keys),
        "left_semi",
    )


def prefilter_for_join(
    df: DataFrame, batch_df: DataFrame, key: str, max_batch_rows: int
) -> DataFrame:
    """Prefilter `df` before a join, returning a superset of the rows whose `key` occurs in `batch_df`.

    A left or anti join cannot broadcast its left side, so it would otherwise shuffle all of `df` for every small
    batch. Instead, a small batch's key hashes are broadcast to filter `df` during the scan; their size is fixed
    regardless of key length. A larger batch uses a Bloom filter capped at the broadcast limit. If that filter would
    be too saturated to help (over two keys per byte), `df` is returned unfiltered.
    """
    if not fits_broadcast(df.sparkSession, max_batch_rows):
        num_words = min(
            max_batch_rows // bloom.KEYS_PER_WORD + 1,
            get_setting(df.sparkSession, BROADCAST_BYTES) // 8,
        )
        is_selective = max_batch_rows <= num_words * bloom.MAX_KEYS_PER_WORD
        return (
            bloom.bloom_prefilter(df, batch_df, key, num_words) if is_selective else df
        )
    hashes_df = broadcast(batch_df.select(xxhash64(key).alias("_batch_hash")))
    return df.join(hashes_df, xxhash64(key) == col("_batch_hash"), "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left-sided join with null-safe key equality. The output key columns come from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
