"""Detect benchmark contamination in training texts using SimHash over item-sized and excerpt-sized sliding windows.

1. Weight shingles by inverse document frequency across items, to down-weight instructions that many items share.
2. Compute a weighted SimHash for each window whose shingle count matches an item's. Prune windows with too little
   weight in shingles from such items to reach the threshold. This is lossless and skips nearly all of a clean corpus.
3. Use multi-index hashing (Norouzi, Punjani and Fleet, 2012) to find every item of that size within the Hamming
   radius. At least one fingerprint block must be within radius / number of blocks, and all such values are probed.
4. Verify each candidate with the exact weighted Jaccard similarity of the two shingle multisets.
5. Repeat steps 2 to 4 for every short excerpt of every item to detect partially quoted items.

The corpus is scanned without a shuffle. A benchmark too large for one broadcast is split into shards.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count_distinct,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.batches import with_batch_columns
from tillhouse.llm.documents import (
    materialize_and_release_shuffles,
    get_unused_column_name,
)

# Approximate limit on item shingles per broadcast. Each takes about 190 bytes, including its excerpts.
SHINGLES_PER_SHARD = 500_000
BLOCKS, BLOCK_BITS = 5, 13
WINDOW_BATCH_SIZE = 128
# Probes return a fraction of all fingerprints, so the lookup batch shrinks with each multiple of this index size.
LARGE_INDEX_THRESHOLD = 100_000

_LEAKS_TYPE = "array<struct<start:long,end:long,item_id:long,similarity:double>>"
_ASCII_WORDS_ONLY = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")


class _BenchmarkIndex(NamedTuple):
    """A SimHash lookup index whose entries are either whole benchmark items or their excerpts."""

    item_ids: list[int | None]
    # Concatenated shingles of all items, then each entry's item index, start offset and shingle count.
    shingles: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    # Sorted distinct (shingle, size of an entry containing it) pairs, with each shingle's weight.
    known: np.ndarray
    known_sizes: np.ndarray
    known_weights: np.ndarray
    # Maximum weight, given to shingles that occur in at most one item.
    full_weight: int
    fingerprints: np.ndarray
    # Sorted keys of all fingerprint blocks, and the entry each key belongs to.
    block_keys: np.ndarray
    block_entries: np.ndarray


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 19,
    part_shingles: int = SHINGLES_PER_SHARD,
    excerpt_words: int = 13,
) -> DataFrame:
    """Match passages of `text` against `benchmark` items and add `leaks`, `excerpts` and `contaminated` columns.

    Each leak has zero-based word offsets `start` and `end` (exclusive), an `item_id` and a `similarity` of at least
    `threshold`. Among overlapping windows for an item, the most similar is kept, with ties going to the earliest.
    Case, punctuation and whitespace are ignored. At a similarity of 0.8, fingerprints differ in about 10 of 64 bits
    and exceed the default `radius` about 0.1% of the time. Items with identical text are all reported, and duplicate
    rows are reported once. On either side, a text that is null or shorter than one shingle never matches.

    `excerpts` has the same fields and lists passages, outside the item's leaks, that meet the same threshold against
    a span of `excerpt_words` words from the item. Overlapping excerpts are merged and keep the highest similarity.
    Wording shared by k distinct items counts 1/k towards that length, so a common instruction needs a much longer
    match than wording unique to an item. `contaminated` is true if the text has any leak or excerpt.
    """
    excerpt_shingles = max(excerpt_words - shingle_words + 1, 1)
    items, full_weight = _build_weighted_items(benchmark, shingle_words)
    n_shards = (
        items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    ) // part_shingles + 1
    probes = _build_bit_flip_masks(radius // BLOCKS)
    temp_cols = {
        name: get_unused_column_name(docs, f"_{name}") for name in ("leaks", "excerpts")
    }
    schema = ", ".join(f"{temp_col} {_LEAKS_TYPE}" for temp_col in temp_cols.values())
    docs = docs.withColumns({name: array().cast(_LEAKS_TYPE) for name in temp_cols})
    for shard in range(n_shards):
        shard_items = items.where(pmod("item", lit(n_shards)) == shard).toArrow()
        indexes = [
            tuple(index)
            for index in _build_indexes(shard_items, full_weight, excerpt_shingles)
        ]
        indexes_bc = docs.sparkSession.sparkContext.broadcast(indexes)
        docs = with_batch_columns(
            docs,
            schema,
            partial(_scan, indexes_bc, shingle_words, threshold, radius, probes),
        )
        docs = docs.withColumns(
            {
                name: sort_array(concat(name, temp_col))
                for name, temp_col in temp_cols.items()
            }
        )
        docs = docs.drop(*temp_cols.values())
    return docs.withColumn("contaminated", F.size("leaks") + F.size("excerpts") > 0)


def hash_shingles(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of `texts` and the offsets that delimit each text."""
    normalised = (
        _NON_ASCII_PUNCTUATION.sub(
            " ", text.decode(errors="replace").casefold()
        ).encode()
        for text in texts
    )
    words, bounds = arrays.hash_words(
        text.translate(_ASCII_WORDS_ONLY).split() for text in normalised
    )
    shingles = arrays.hash_windows(words, shingle_words)[
        arrays.window_starts(bounds, shingle_words)
    ]
    return shingles.view(np.int64), arrays.bounds_of(
        np.maximum(np.diff(bounds) - shingle_words + 1, 0)
    )


def _build_weighted_items(
    benchmark: DataFrame, shingle_words: int
) -> tuple[DataFrame, int]:
    """Return the items with their IDF-weighted `shingles`, and the maximum weight.

    Each shingle has a position, a hash, an integer weight and the number of distinct item wordings containing it.
    """

    def shingle_batch(texts: list[bytes]) -> list[list[np.ndarray]]:
        shingles, bounds = hash_shingles(texts, shingle_words)
        return [np.split(shingles, bounds[1:-1])]

    items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    items = with_batch_columns(
        items.withColumn("item", xxhash64("item_id", "text")),
        "shingles array<long>",
        shingle_batch,
    )
    items = items.withColumn("wording", xxhash64("shingles"))
    item_shingles = items.select(
        "item", "item_id", "wording", posexplode("shingles").alias("place", "hash")
    )
    item_shingles = materialize_and_release_shuffles(item_shingles, "item-shingles")
    n_items = item_shingles.select("item").distinct().count()
    full_weight = round(16 * np.log1p(n_items))
    weight = least(
        F.round(16 * log1p(n_items / count_distinct("item"))), lit(full_weight)
    ).cast("long")
    weights = item_shingles.groupBy("hash").agg(
        weight.alias("weight"), count_distinct("wording").alias("holders")
    )
    weighted = item_shingles.join(
        materialize_and_release_shuffles(weights, "shingle-weights"), "hash"
    )
    sorted_shingles = sort_array(
        collect_list(struct("place", "hash", "weight", "holders"))
    )
    return (
        materialize_and_release_shuffles(
            weighted.groupBy("item", "item_id").agg(sorted_shingles.alias("shingles")),
            "weighted-items",
        ),
        full_weight,
    )


def _build_indexes(
    items: pa.Table, full_weight: int, excerpt_shingles: int
) -> Iterator[_BenchmarkIndex]:
    """Yield the whole-item index, followed by the excerpt index."""
    shingle_lists = items["shingles"].combine_chunks()
    item_ids = items["item_id"].to_pylist()
    bounds = arrays.bounds_of(shingle_lists.value_lengths().to_numpy())
    _, shingles, weights, doc_freqs = (
        field.to_numpy() for field in shingle_lists.flatten().flatten()
    )
    for starts, sizes in (
        (bounds[:-1], np.diff(bounds)),
        _find_excerpt_spans(bounds, doc_freqs, excerpt_shingles),
    ):
        fingerprints = np.zeros(len(starts), np.uint64)
        shingle_rows = [np.empty((0, 3), np.int64)]
        for size in np.unique(sizes).tolist():
            entries = np.flatnonzero(sizes == size)
            covered = _get_covered_positions(starts[entries], size)
            shingle_rows.append(
                np.stack(
                    (shingles[covered], np.full(len(covered), size), weights[covered]),
                    axis=1,
                )
            )
            for batch in np.split(
                entries, range(WINDOW_BATCH_SIZE, len(entries), WINDOW_BATCH_SIZE)
            ):
                fingerprints[batch] = _compute_window_fingerprints(
                    shingles, weights, starts[batch], size
                )
        lookup = np.unique(np.concatenate(shingle_rows), axis=0).T.copy()
        keys = _build_block_keys(fingerprints, sizes).ravel()
        order = np.argsort(keys)
        item_indices = np.searchsorted(bounds, starts, side="right") - 1
        yield _BenchmarkIndex(
            item_ids,
            shingles,
            item_indices,
            starts,
            sizes,
            *lookup,
            full_weight,
            fingerprints,
            keys[order],
            order // BLOCKS,
        )


def _find_excerpt_spans(
    bounds: np.ndarray, doc_freqs: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the minimal spans in each item that reach `min_length` shingles.

    Each shingle counts as the reciprocal of its document frequency.
    """
    scale = 1 << 30
    prefix_sums = arrays.bounds_of(-(-scale // doc_freqs))
    ends = np.searchsorted(prefix_sums, prefix_sums[:-1] + min_length * scale)
    is_shortest = np.diff(ends, append=-1) != 0
    starts = np.flatnonzero(
        is_shortest & (ends <= np.repeat(bounds[1:], np.diff(bounds)))
    )
    return starts, ends[starts] - starts


def _scan(
    shared: Broadcast,
    shingle_words: int,
    threshold: float,
    radius: int,
    probes: np.ndarray,
    texts: list[bytes],
) -> list[list[list[tuple]]]:
    item_index, excerpt_index = (_BenchmarkIndex(*fields) for fields in shared.value)
    shingles, bounds = hash_shingles(texts, shingle_words)
    hits = np.flatnonzero(arrays.find(item_index.known, shingles) >= 0)
    columns: list[list[list[tuple]]] = [[[] for _ in texts] for _ in shared.value]
    for row in np.unique(np.searchsorted(bounds, hits, side="right") - 1):
        doc_shingles = shingles[bounds[row] : bounds[row + 1]]
        candidates = [
            (
                entry,
                start,
                end,
                _weighted_jaccard(item_index, entry, doc_shingles[start:end]),
            )
            for start, end, entry in _find_candidate_windows(
                item_index, doc_shingles, threshold, radius, probes
            )
        ]
        leaks = []
        leak_positions: dict[int, set[int]] = defaultdict(set)
        for item, start, end, similarity in sorted(
            candidates, key=lambda match: (-match[3], match[1])
        ):
            if similarity >= threshold and leak_positions[item].isdisjoint(
                (start, end - 1)
            ):
                leak_positions[item].update(range(start, end))
                leaks.append((item, start, end, similarity))
        candidates = [
            (
                excerpt_index.items[entry],
                start,
                end,
                _weighted_jaccard(excerpt_index, entry, doc_shingles[start:end]),
            )
            for start, end, entry in _find_candidate_windows(
                excerpt_index, doc_shingles, threshold, radius, probes
            )
            if leak_positions[excerpt_index.items[entry]].isdisjoint((start, end - 1))
        ]
        excerpts = _merge_overlapping_matches(
            [match for match in candidates if match[3] >= threshold]
        )
        for column, matches in zip(columns, (leaks, excerpts)):
            for item, start, end, similarity in matches:
                column[row].append(
                    (
                        start,
                        end + shingle_words - 1,
                        item_index.item_ids[item],
                        similarity,
                    )
                )
    return columns


def _merge_overlapping_matches(matches: list[tuple]) -> list[tuple]:
    """Merge overlapping (item, start, end, similarity) matches per item, keeping the highest similarity."""
    merged: list[tuple] = []
    for item, start, end, similarity in sorted(matches):
        if merged and merged[-1][0] == item and start < merged[-1][2]:
            _, start, prev_end, prev_similarity = merged.pop()
            end = max(end, prev_end)
            similarity = max(similarity, prev_similarity)
        merged.append((item, start, end, similarity))
    return merged


def _find_candidate_windows(
    index: _BenchmarkIndex,
    shingles: np.ndarray,
    threshold: float,
    radius: int,
    probes: np.ndarray,
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, entry) for each window of a text whose fingerprint is within `radius` of an entry's."""
    batch_size = max(
        WINDOW_BATCH_SIZE // (len(index.fingerprints) // LARGE_INDEX_THRESHOLD + 1), 1
    )
    left, right = (
        np.searchsorted(index.known, shingles, side) for side in ("left", "right")
    )
    positions = np.repeat(np.arange(len(shingles)), right - left)
    lookup_rows = arrays.concat_ranges(left, right - left)
    matched_shingles = np.unique(shingles[positions])
    for size in np.unique(index.known_sizes[lookup_rows]).tolist():
        size_mask = index.known_sizes[lookup_rows] == size
        known_weights = np.zeros(len(shingles), np.int64)
        known_weights[positions[size_mask]] = index.known_weights[
            lookup_rows[size_mask]
        ]
        weights = np.where(known_weights > 0, known_weights, index.full_weight)
        width = min(size, len(shingles))
        known_sums, total_sums = (
            cumsum[width:] - cumsum[:-width]
            for cumsum in map(arrays.bounds_of, (known_weights, weights))
        )
        candidate_starts = np.flatnonzero(known_sums / total_sums >= threshold)
        for offset in range(0, len(candidate_starts), batch_size):
            starts = candidate_starts[offset : offset + batch_size]
            fingerprints = _compute_window_fingerprints(
                shingles, weights, starts, width
            )
            windows, entries = _find_pairs_within_radius(
                index, fingerprints, size, radius, probes
            )
            # Most false positives share no shingles with the text.
            entry_shingles = index.shingles[
                arrays.concat_ranges(index.starts[entries], index.sizes[entries])
            ]
            has_overlap = (
                (arrays.find(matched_shingles, entry_shingles) >= 0)
                .reshape(-1, size)
                .any(axis=1)
            )
            for start, entry in set(
                zip(
                    starts[windows[has_overlap]].tolist(), entries[has_overlap].tolist()
                )
            ):
                yield start, start + width, entry


def _compute_bit_weights(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a shingle-by-bit matrix with +weight where the bit is set and -weight elsewhere."""
    return np.where(arrays.unpack_bits(shingles), weights[:, None], -weights[:, None])


def _get_covered_positions(starts: np.ndarray, width: int) -> np.ndarray:
    """Return the positions covered by at least one window. `starts` must be in ascending order."""
    return arrays.concat_ranges(
        starts, np.minimum(np.diff(starts, append=starts[-1] + width), width)
    )


def _compute_window_fingerprints(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Compute each window's SimHash using prefix sums over only the shingles covered by a window."""
    covered = _get_covered_positions(starts, width)
    prefix_sums = np.cumsum(
        np.pad(
            _compute_bit_weights(shingles[covered], weights[covered]), ((1, 0), (0, 0))
        ),
        axis=0,
    )
    offsets = np.searchsorted(covered, starts)
    return arrays.pack_bits(prefix_sums[offsets + width] > prefix_sums[offsets])


def _build_block_keys(fingerprints: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Pack the entry size, block index and block bits into one integer key per fingerprint block."""
    blocks = np.arange(BLOCKS)
    bits = (fingerprints[:, None] >> (blocks * BLOCK_BITS).astype(np.uint64)).astype(
        np.int64
    ) & (2**BLOCK_BITS - 1)
    return (np.reshape(sizes, (-1, 1)) * BLOCKS + blocks) << BLOCK_BITS | bits


def _build_bit_flip_masks(max_flips: int) -> np.ndarray:
    bits = [1 << bit for bit in range(BLOCK_BITS)]
    return np.array(
        [
            sum(flipped)
            for count in range(max_flips + 1)
            for flipped in combinations(bits, count)
        ]
    )


def _find_pairs_within_radius(
    index: _BenchmarkIndex,
    fingerprints: np.ndarray,
    size: int,
    radius: int,
    probes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (window, entry) index pairs within Hamming distance `radius`, for entries of `size` shingles."""
    keys = (_build_block_keys(fingerprints, size)[:, :, None] ^ probes).ravel()
    bucket_starts = arrays.find(index.block_keys, keys)
    hits = np.flatnonzero(bucket_starts >= 0)
    counts = (
        np.searchsorted(index.block_keys, keys[hits], "right") - bucket_starts[hits]
    )
    windows = np.repeat(hits // (BLOCKS * len(probes)), counts)
    entries = index.block_entries[arrays.concat_ranges(bucket_starts[hits], counts)]
    within_radius = (
        np.bitwise_count(fingerprints[windows] ^ index.fingerprints[entries]) <= radius
    )
    return windows[within_radius], entries[within_radius]


def _weighted_jaccard(index: _BenchmarkIndex, entry: int, window: np.ndarray) -> float:
    """Compute the weighted Jaccard similarity between the shingle multisets of an entry and a window.

    Shingles that are not in the entry get the maximum weight.
    """
    shingles = index.shingles[
        index.starts[entry] : index.starts[entry] + index.sizes[entry]
    ]
    weights = dict(
        zip(
            shingles.tolist(),
            index.known_weights[np.searchsorted(index.known, shingles)].tolist(),
        )
    )
    entry_counts = Counter(shingles.tolist())
    window_counts = Counter(window.tolist())
    intersection_weight, union_weight = (
        sum(
            count * weights.get(shingle, index.full_weight)
            for shingle, count in counts.items()
        )
        for counts in (entry_counts & window_counts, entry_counts | window_counts)
    )
    return intersection_weight / union_weight
