"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code fuzzy hashing to generate candidates.

A fingerprint has three segments. If two fingerprints differ in at most three bits, by the pigeonhole principle either

- one segment is equal and the next differs in at most two bits, or
- every segment differs in exactly one bit, so that the second and third each have an equal half.

A blocking key combines these exact-match bits with a codeword near the remaining segment. This gives about 37 keys of
at least 32 bits per fingerprint, versus 16-bit keys with four plain blocks, so buckets stay small for tens of billions
of documents. Fingerprints are deduplicated first, and oversized buckets are split using the same pigeonhole argument.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    explode,
    inline,
    lit,
    nullif,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.batches import with_batch_columns
from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    join_doc_results,
    select_keyed_texts,
    select_distinct_docs,
    materialize_and_release_shuffles,
)
from tillhouse.llm.golay import nearby_codewords
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.session import get_shuffle_partitions

HASH_SEED = 42
MAX_DISTANCE = 3
# Maximum number of fingerprints compared pairwise in one bucket. Does not affect results.
BUCKET_SIZE = 512

_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Adds `fingerprint` (64 bits as a long), `component_id` (the component's smallest `doc_id`; null if all its ids
    are null), `component_size` (its document count) and `is_duplicate`, which is false for exactly one document per
    component: the one with the smallest id, with ties broken by smallest text hash. Texts without words have
    fingerprint zero and are linked like any others.
    """
    doc_components, components = _build_duplicate_groups(
        docs, shingle_words, max_distance, bucket_size
    )
    return join_doc_results(
        docs,
        materialize_and_release_shuffles(
            doc_components.join(components, "root"), "grouped"
        ),
        lambda results: {
            "fingerprint": results["fingerprint"],
            "component_id": nullif(results["first"]["doc"], lit(NULL_ID_SENTINEL)),
            "component_size": results["size"],
            "is_duplicate": results["first"]
            != struct(*(results[name].alias(name) for name in DOC_KEY_COLUMNS)),
        },
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return one unchanged row for each document that `group_near_duplicates` does not flag as a duplicate."""
    _, components = _build_duplicate_groups(
        docs, shingle_words, max_distance, BUCKET_SIZE
    )
    return select_distinct_docs(docs, components.select("first.*"))


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `fingerprint` and component `root`, and each component's `first` document and `size`."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE}")
    if shingle_words < 1 or bucket_size < 2**MAX_DISTANCE:
        raise ValueError(
            "a shingle needs a word, and a bucket must hold 8 fingerprints"
        )
    fingerprinted = with_batch_columns(
        select_keyed_texts(docs),
        "fingerprint long",
        lambda texts: [[simhash(text, shingle_words) for text in texts]],
    )
    fingerprints = materialize_and_release_shuffles(
        fingerprinted.select(*DOC_KEY_COLUMNS, "fingerprint").distinct(), "fingerprints"
    )
    # Repartition explicitly: Spark would size tasks by their small input, ignoring the fan-out into blocking keys.
    distinct_fingerprints = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("task", xxhash64("fingerprint"))
    )
    repartitioned = distinct_fingerprints.repartition(
        get_shuffle_partitions(docs.sparkSession), "task"
    ).drop("task")
    edges = link_similar_fingerprints(repartitioned, max_distance, bucket_size)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    doc_components = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    doc_components = materialize_and_release_shuffles(doc_components, "rooted")
    components = doc_components.groupBy("root").agg(
        F.min(struct(*DOC_KEY_COLUMNS)).alias("first"), F.count("*").alias("size")
    )
    return doc_components, materialize_and_release_shuffles(components, "groups")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed fingerprint whose bits are those set in more than half of the XXH64 shingle hashes.

    Only A to Z are lowercased, repeated shingles count each time, and a text shorter than a shingle forms one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = arrays.unpack_bits(hashes).sum(axis=0, dtype=np.uint32)
    return int(arrays.pack_bits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges over distinct `fingerprint` values with the same connectivity as all pairs within `max_distance`."""
    buckets = reduce(
        DataFrame.union,
        _split_oversized_buckets(
            _explode_blocking_keys(fingerprints), max_distance, bucket_size
        ),
    )
    sorted_buckets = buckets.repartition("key").sortWithinPartitions("key")
    return sorted_buckets.mapInArrow(
        partial(_join_and_verify, max_distance), "one long, other long"
    )


def _explode_blocking_keys(fingerprints: DataFrame) -> DataFrame:
    """Explode each `fingerprint` into one row per blocking key."""

    def split_in_half(segment: range) -> tuple[range, range]:
        return segment[: len(segment) // 2], segment[len(segment) // 2 :]

    first, second, third = _SEGMENTS
    layouts = [(first, second), (second, third), (third, first)]
    layouts += [
        ((*left, *right), first)
        for left, right in product(split_in_half(second), split_in_half(third))
    ]
    fingerprint = col("fingerprint")
    key_parts = (
        struct(
            lit(layout_id).alias("layout"),
            fingerprint.bitwiseAND(_mask(exact_bits)).alias("equal"),
            shiftrightunsigned(
                fingerprint.bitwiseAND(_mask(fuzzy_bits)), fuzzy_bits.start
            ).alias("fuzzy"),
        )
        for layout_id, (exact_bits, fuzzy_bits) in enumerate(layouts)
    )
    exploded = fingerprints.select("fingerprint", inline(array(*key_parts)))
    exploded = exploded.withColumn("codeword", explode(nearby_codewords(col("fuzzy"))))
    return exploded.select(
        xxhash64("layout", "equal", "codeword").alias("key"), "fingerprint"
    )


def _mask(bits: range | tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with the given `bits` set."""
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)


def _split_oversized_buckets(
    members: DataFrame, max_distance: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield (`key`, `fingerprint`) DataFrames with at most `bucket_size` rows per key, preserving all matching pairs.

    The bits that vary within an oversized bucket are split into `max_distance + 1` blocks. Two fingerprints within
    `max_distance` must agree on at least one block, so they share the sub-bucket keyed by that block's bits.
    """
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = members.groupBy("key").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        block_masks = _split_mask(col("varying"), max_distance + 1).alias("blocks")
        oversized = materialize_and_release_shuffles(
            bucket_stats.where(col("size") > bucket_size).select("key", block_masks),
            "crowded-buckets",
        )
        n_oversized = oversized.count()
        if not n_oversized:
            yield members
            return
        oversized = broadcast_if_small(oversized, n_oversized)
        yield members.join(oversized, "key", "left_anti")
        exploded = members.join(oversized, "key").select(
            "key", "fingerprint", explode("blocks").alias("block")
        )
        sub_bucket_key = xxhash64(
            "key", "block", col("fingerprint").bitwiseAND(col("block"))
        )
        members = materialize_and_release_shuffles(
            exploded.select(sub_bucket_key.alias("key"), "fingerprint"), "split-buckets"
        )


def _split_mask(mask: Column, n_blocks: int) -> Column:
    """Distribute the set bits of `mask` round-robin across an array of `n_blocks` masks."""
    zero = lit(0).cast("long")
    set_bits = F.filter(
        array(*(lit(_mask((bit,))) for bit in range(64))),
        lambda bit: mask.bitwiseAND(bit) != 0,
    )

    def build_block_mask(block_index: Column) -> Column:
        return aggregate(
            F.filter(set_bits, lambda _, index: index % n_blocks == block_index),
            zero,
            lambda acc, bit: acc.bitwiseOR(bit),
        )

    return transform(sequence(lit(0), lit(n_blocks - 1)), build_block_mask)


def _join_and_verify(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge-join a key-sorted partition with itself, carrying each batch's last bucket over to the next batch."""
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        keys = np.append(keys, batch["key"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        last_bucket_start = np.searchsorted(keys, keys[-1])
        yield _spanning_links(
            keys[:last_bucket_start], fingerprints[:last_bucket_start], max_distance
        )
        keys = keys[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _spanning_links(keys, fingerprints, max_distance)


def _spanning_links(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each fingerprint to the smallest in its connected component, using matches within the given buckets."""
    distinct_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    pairs = [np.empty((2, 0), np.int64)]
    left = np.arange(len(keys))
    for offset in count(1):
        left = left[left + offset < len(keys)]
        left = left[keys[left] == keys[left + offset]]
        if not len(left):
            break
        matches = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        pairs.append(nodes[[matches, matches + offset]])

    roots = np.arange(len(distinct_fingerprints))
    edges = np.concatenate(pairs, axis=1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(distinct_fingerprints))
    return pa.record_batch(
        {
            "one": distinct_fingerprints[is_non_root],
            "other": distinct_fingerprints[roots[is_non_root]],
        }
    )
