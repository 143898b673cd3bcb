"""A blocked Bloom filter stored as a table, so it can exceed the memory of a single machine.

Each key sets a few bits within a single 64-bit word (Putze, Sanders and Singler, 2007). Building the filter
takes one aggregation, and probing it takes one equi-join on uniformly distributed word indexes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.schema import struct_of

# Every row repeats the filter size in `words`, which adds negligible storage in Parquet.
BLOOM_FILTER = struct_of(word="long", bits="long", words="long")

# Two bytes per key gives a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6
# Above this many keys per word, the false positive rate is about one third or worse.
MAX_KEYS_PER_WORD = 16

_WORDS_PER_ROW = 1024


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the non-null values of `key`, using the `BLOOM_FILTER` schema."""
    num_words = df.count() // KEYS_PER_WORD + 1
    return (
        df.where(col(key).isNotNull())
        .groupBy(_word_index(key, num_words).alias("word"))
        .agg(
            bit_or(_bit_mask(key)).alias("bits"),
            lit(num_words).cast("long").alias("words"),
        )
    )


def add_bloom_flag(
    df: DataFrame, bloom_filter: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the boolean `output_col`, which is true for every key in the filter and for rare false positives."""
    first_row = bloom_filter.select("words").first()
    joined_df = df.join(
        bloom_filter,
        _word_index(key, first_row.words if first_row else 1) == col("word"),
        "left",
    )
    return joined_df.select(
        *df.columns,
        col("bits")
        .bitwiseAND(_bit_mask(key))
        .eqNullSafe(_bit_mask(key))
        .alias(output_col),
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int
) -> DataFrame:
    """Filter `df` with a broadcast Bloom filter of `num_words` 64-bit words, built from `key` in `keys_df`."""
    zeros_df = df.sparkSession.range(num_words).select(
        col("id").alias("word"), lit(0).cast("long").alias("bits")
    )
    masks_df = zeros_df.union(
        keys_df.select(_word_index(key, num_words), _bit_mask(key))
    )
    words_df = masks_df.groupBy("word").agg(bit_or("bits").alias("bits"))
    bit_array = sort_array(collect_list(struct("word", "bits")))["bits"]
    packed_df = words_df.groupBy(floor(col("word") / _WORDS_PER_ROW).alias("_row")).agg(
        bit_array.alias("_words")
    )
    index = _word_index(key, num_words)
    is_match = get("_words", (index % _WORDS_PER_ROW).cast("int")).bitwiseAND(
        _bit_mask(key)
    ) == _bit_mask(key)
    return df.join(
        broadcast(packed_df),
        (floor(index / _WORDS_PER_ROW) == col("_row")) & is_match,
        "left_semi",
    )


def _word_index(key: str, num_words: int) -> Column:
    return pmod(xxhash64(key), lit(num_words))


def _bit_mask(key: str) -> Column:
    second_hash = f"xxhash64(`{key}`, 1)"
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({second_hash}, {6 * i}) & 63))"
            for i in range(BITS_PER_KEY)
        )
    )
