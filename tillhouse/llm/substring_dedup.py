"""Substring deduplication by prefix doubling (after Karp, Miller and Rosenberg, 1972).

The first level scans every short window in the corpus and assigns an id (the `name` field) to each repeated word
sequence. A window of twice the length can repeat only if both halves do, so the pair of their ids identifies it.
Later levels therefore process only these pairs, without rereading the text, until no candidate pairs remain.

Each level takes two shuffles. Blocks of whole documents send their distinct windows to hash buckets as requests. The
buckets respond with which windows repeat and which occur earlier elsewhere, and each block merges its responses. A
block sends each sequence only once, which avoids bucket skew, and windows are shuffled in packed arrays at about
eight bytes each.
"""

import pickle
import zlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, first, lit, octet_length

from tillhouse.llm import arrays
from tillhouse.llm.batches import (
    with_batch_columns,
    make_batch_function,
    slice_by_bytes,
)
from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    select_keyed_texts,
    materialize_and_release_shuffles,
)

# Bytes of text per block, which also sets the windows per bucket. Bounds task memory without affecting results.
BLOCK_BYTES = 4 << 20
BYTES_PER_WORD = 5

# Shorter windows repeat by chance too often to prune many candidates.
MIN_WINDOW_WORDS = 8
# A sequence is identified by its bucket and an 8-byte hash tag. Levels below the target length (`window_words`) can
# use shorter tags, since a collision there matters only if the other half of the doubled window also matches.
FULL_TAG, SHORT_TAG = 8, 6

_DOCUMENT = np.dtype([("doc", "<i8"), ("version", "<i8"), ("start", "<i8")])
_WINDOW = np.dtype([("place", "<u4"), ("name", "<u8"), ("later", "?")])
_REQUEST_SCHEMA = "bucket long, block long, tags binary, places binary, docs binary, twice binary, memo binary"
_RESPONSE_SCHEMA = "block long, windows binary, memo binary"
_LEVEL_SCHEMA = "block long, length long, documents binary, gaps binary, names binary, later binary, candidates long"
_SPANS_TYPE = "array<struct<start:long,end:long>>"
_REPEATS_SCHEMA = f"doc long, version long, length long, spans {_SPANS_TYPE}"
_IS_WHITESPACE = np.array([bytes([code]).isspace() for code in range(256)])
# All levels stay on disk until the last one finishes, and sequence ids compress only with entropy coding.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from `text` every word covered by a window of `window_words` words that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by position in the document, so the first occurrence of a passage is kept
    and documents that share an id do not affect each other. Words are compared without normalisation, windows are
    matched on the original input, and the remaining text retains its whitespace. Text shorter than a window is left
    unchanged, and null text becomes empty.

    Adds `n_words` (before removal), `n_removed`, `removed_spans` (zero-based, end-exclusive word ranges) and
    `longest_repeat`: the largest of `window_words` times 1, 2, 4, ... at which the document repeats earlier text, or 0.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    levels = _build_levels(select_keyed_texts(docs), window_words, block_bytes)
    eligible_levels = reduce(DataFrame.union, levels).where(
        col("length") >= window_words
    )
    repeats = eligible_levels.mapInArrow(
        partial(_find_repeated_spans, window_words), _REPEATS_SCHEMA
    )
    repeats_by_doc = repeats.groupBy(*DOC_KEY_COLUMNS).agg(
        F.max("length").alias("longest"), first("spans", True).alias("spans")
    )
    docs_with_spans = join_doc_results(
        docs,
        materialize_and_release_shuffles(repeats_by_doc, "repeated-passages"),
        lambda results: {
            "removed_spans": coalesce(results["spans"], array().cast(_SPANS_TYPE)),
            "longest_repeat": coalesce(results["longest"], lit(0)),
        },
    )
    return with_batch_columns(
        docs_with_spans,
        "text string, n_words long, n_removed long",
        make_batch_function(_remove_spans),
        col("removed_spans"),
    )


def _build_levels(
    texts: DataFrame, window_words: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield one materialized DataFrame per level, holding each block's repeated windows and their sequence ids."""
    length = window_words
    while length % 2 == 0 and length // 2 >= MIN_WINDOW_WORDS:
        length //= 2

    def get_bucket_count(n_windows: int) -> int:
        return n_windows * BYTES_PER_WORD // block_bytes + 1

    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    tag_bytes = SHORT_TAG if length < window_words else FULL_TAG
    # Sort so that a retried task builds the same blocks.
    sorted_texts = texts.withColumn(
        "text", col("text").cast("binary")
    ).sortWithinPartitions(*DOC_KEY_COLUMNS)
    emit_requests = partial(
        _emit_initial_requests,
        length,
        block_bytes,
        get_bucket_count(text_bytes // BYTES_PER_WORD),
        tag_bytes,
    )
    requests = sorted_texts.mapInArrow(emit_requests, _REQUEST_SCHEMA)
    while True:
        level = materialize_and_release_shuffles(
            _resolve_requests(requests, length, tag_bytes),
            f"windows-{length}",
            _COMPRESSION_CONF,
        )
        yield level
        n_candidates = level.agg(F.sum("candidates")).first()[0]
        if not n_candidates:
            return
        requests = level.where("candidates > 0").mapInArrow(
            partial(_emit_doubled_requests, get_bucket_count(n_candidates)),
            _REQUEST_SCHEMA,
        )
        length, tag_bytes = 2 * length, FULL_TAG


def _resolve_requests(requests: DataFrame, length: int, tag_bytes: int) -> DataFrame:
    responses = requests.groupBy("bucket").applyInArrow(
        lambda bucket: _resolve_bucket(bucket, tag_bytes), _RESPONSE_SCHEMA
    )
    return responses.groupBy("block").applyInArrow(
        lambda block: _merge_responses(block, length), _LEVEL_SCHEMA
    )


def _emit_initial_requests(
    length: int,
    block_bytes: int,
    buckets: int,
    tag_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], block_bytes)
    )
    for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
        word_hashes, bounds = arrays.hash_words(
            text.split() for text in block["text"].to_pylist()
        )
        documents = np.rec.fromarrays(
            [block["doc"], block["version"], bounds[:-1]], dtype=_DOCUMENT
        )
        positions = arrays.window_starts(bounds, length)
        bucket_hashes, tags = (
            arrays.hash_windows(word_hashes, length, seed)[positions] for seed in (0, 1)
        )
        yield from _build_block_requests(
            block_id,
            documents,
            positions,
            bucket_hashes % np.uint64(buckets),
            tags,
            tag_bytes,
        )


def _emit_doubled_requests(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, length, documents, windows in _decode_blocks(batches):
        left, right = _find_adjacent_windows(documents, windows, length)
        bucket_hashes, tags = (
            arrays.combine(left["name"], right["name"], seed) for seed in (0, 1)
        )
        yield from _build_block_requests(
            block_id,
            documents,
            left["place"],
            bucket_hashes % np.uint64(buckets),
            tags,
            FULL_TAG,
        )


def _build_block_requests(
    block_id: int,
    documents: np.ndarray,
    positions: np.ndarray,
    buckets: np.ndarray,
    tags: np.ndarray,
    tag_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Build one request row per bucket, containing the block's first occurrence of each sequence.

    One row also passes block metadata through in `memo`: its documents and the local duplicates left out of the
    requests. Occurrence order does not matter below the target length, so document ids are zeroed at those levels.
    """
    if not len(positions):
        return
    order = np.argsort(tags, kind="stable")
    positions = positions[order].astype("<u4")
    buckets = buckets[order].astype(np.int64)
    tags = tags[order]
    doc_indices = _document_indices(documents, positions)
    doc_ids = (
        documents["doc"][doc_indices]
        if tag_bytes == FULL_TAG
        else np.zeros(len(doc_indices), np.int64)
    )
    is_first = arrays.run_start_mask(tags)
    first_indices = np.flatnonzero(is_first)
    duplicate_indices = np.flatnonzero(~is_first)
    original_indices = first_indices[np.cumsum(is_first)[duplicate_indices] - 1]
    has_earlier_in_block = (doc_ids[duplicate_indices] > doc_ids[original_indices]) | (
        doc_indices[duplicate_indices] == doc_indices[duplicate_indices - 1]
    )
    metadata = pickle.dumps(
        (
            documents.tobytes(),
            positions[duplicate_indices],
            positions[original_indices],
            has_earlier_in_block,
        )
    )

    repeats_in_block = np.append(~is_first[1:], False)
    first_indices = first_indices[
        np.argsort(buckets[first_indices] << 32 | positions[first_indices])
    ]
    bounds = np.append(
        np.flatnonzero(arrays.run_start_mask(buckets[first_indices])),
        len(first_indices),
    )
    metadata_by_row = [None] * (len(bounds) - 1)
    metadata_by_row[zlib.crc32(metadata) % len(metadata_by_row)] = metadata
    yield pa.record_batch(
        {
            "bucket": buckets[first_indices[bounds[:-1]]],
            "block": np.full(len(bounds) - 1, block_id),
            "tags": _pack_binary(
                tags[first_indices].view(np.uint8).reshape(-1, FULL_TAG)[:, :tag_bytes],
                bounds,
            ),
            "places": _pack_binary(
                *arrays.delta_encode(positions[first_indices], bounds)
            ),
            "docs": _pack_binary(doc_ids[first_indices], bounds),
            "twice": _pack_binary(repeats_in_block[first_indices], bounds),
            "memo": pa.array(metadata_by_row, pa.binary()),
        }
    )


def _resolve_bucket(requests: pa.Table, tag_bytes: int) -> pa.Table:
    """Return each block's repeated windows in one bucket, with their sequence ids and whether they occur earlier."""
    tag_prefixes = _unpack_binary(requests["tags"], np.uint8).reshape(-1, tag_bytes)
    tags = np.pad(tag_prefixes, ((0, 0), (0, FULL_TAG - tag_bytes))).view("<u8").ravel()
    doc_ids = _unpack_binary(requests["docs"], "<i8")
    _, sequence_indices, block_counts = np.unique(
        tags, return_inverse=True, return_counts=True
    )
    min_doc_ids = np.full(len(block_counts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, sequence_indices, doc_ids)

    repeated_indices = np.flatnonzero(
        (block_counts[sequence_indices] > 1) | _unpack_binary(requests["twice"], bool)
    )
    sequence_indices = sequence_indices[repeated_indices]
    sequence_ids = sequence_indices + (requests["bucket"][0].as_py() << 32)
    request_bounds = arrays.bounds_of(pc.binary_length(requests["twice"]).to_numpy())
    positions = arrays.delta_decode(
        _unpack_binary(requests["places"], np.uint8), request_bounds
    )[repeated_indices]
    windows = np.rec.fromarrays(
        [
            positions,
            sequence_ids,
            doc_ids[repeated_indices] > min_doc_ids[sequence_indices],
        ],
        dtype=_WINDOW,
    )
    response_bounds = np.searchsorted(repeated_indices, request_bounds)
    responses = pa.table(
        {
            "block": requests["block"],
            "windows": _pack_binary(windows, response_bounds),
            "memo": requests["memo"],
        }
    )
    return responses.filter(
        (np.diff(response_bounds) > 0) | requests["memo"].is_valid().to_numpy()
    )


def _merge_responses(responses: pa.Table, length: int) -> pa.Table:
    """Merge a block's bucket responses and its local duplicate windows into one row of the level table."""
    documents, duplicate_positions, original_positions, has_earlier_in_block = (
        pickle.loads(responses["memo"].drop_null()[0].as_py())
    )
    resolved = _unpack_binary(responses["windows"], _WINDOW)
    resolved = resolved[np.argsort(resolved["place"])]
    duplicates = resolved[np.searchsorted(resolved["place"], original_positions)]
    duplicates["place"] = duplicate_positions
    duplicates["later"] |= has_earlier_in_block
    windows = np.concatenate((resolved, duplicates))
    windows = windows[np.argsort(windows["place"])]
    row = {
        "block": responses["block"][0].as_py(),
        "length": length,
        "documents": documents,
        "gaps": np.diff(windows["place"], prepend=0).astype("<u4").tobytes(),
        "names": windows["name"].tobytes(),
        "later": windows["later"].tobytes(),
        "candidates": len(
            _find_adjacent_windows(
                np.frombuffer(documents, _DOCUMENT), windows, length
            )[0]
        ),
    }
    return pa.Table.from_pylist([row])


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield the block id, window length, documents and repeated windows of each row from `_merge_responses`."""
    for batch in batches:
        for index in range(len(batch)):
            row = batch.slice(index, 1).to_pylist()[0]
            positions = np.cumsum(np.frombuffer(row["gaps"], "<u4"))
            fields = [
                positions,
                np.frombuffer(row["names"], "<u8"),
                np.frombuffer(row["later"], bool),
            ]
            documents = np.frombuffer(row["documents"], _DOCUMENT)
            yield row["block"], row["length"], documents, np.rec.fromarrays(
                fields, dtype=_WINDOW
            )


def _find_adjacent_windows(
    documents: np.ndarray, windows: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right halves of every window of `2 * length` words whose halves both repeat."""
    positions = windows["place"].astype(np.int64)
    right_indices = arrays.find(positions, positions + length)
    doc_indices = _document_indices(documents, positions)
    has_adjacent = (right_indices >= 0) & (doc_indices[right_indices] == doc_indices)
    return windows[has_adjacent], windows[right_indices[has_adjacent]]


def _find_repeated_spans(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the documents that repeat earlier text at each level, with word spans only at length `window_words`."""
    for _, length, documents, windows in _decode_blocks(batches):
        positions = windows["place"][windows["later"]].astype(np.int64)
        if not len(positions):
            continue
        doc_indices = _document_indices(documents, positions)
        word_offsets = positions - documents["start"][doc_indices]
        start_indices = np.flatnonzero(
            arrays.run_start_mask(doc_indices)
            | (np.diff(positions, prepend=0) > length)
        )
        end_indices = np.append(start_indices[1:], len(positions)) - 1
        spans = pa.StructArray.from_arrays(
            [word_offsets[start_indices], word_offsets[end_indices] + length],
            ["start", "end"],
        )
        first_span_indices = np.flatnonzero(
            arrays.run_start_mask(doc_indices[start_indices])
        )
        spans_by_doc = pa.ListArray.from_arrays(
            np.append(first_span_indices, len(start_indices)).astype(np.int32), spans
        )
        matched_docs = documents[doc_indices[start_indices[first_span_indices]]]
        yield pa.record_batch(
            {
                "doc": matched_docs["doc"],
                "version": matched_docs["version"],
                "length": np.full(len(matched_docs), length),
                "spans": (
                    spans_by_doc
                    if length == window_words
                    else pa.nulls(len(matched_docs), spans_by_doc.type)
                ),
            }
        )


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[str, int, int]:
    """Remove `spans` and their trailing whitespace, returning the text and the original and removed word counts."""
    is_whitespace = _IS_WHITESPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    bounds = [
        0,
        *(word_starts[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        remaining_text.decode(errors="replace"),
        len(word_starts) - 1,
        sum(span["end"] - span["start"] for span in spans),
    )


def _document_indices(documents: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(documents["start"], positions, side="right") - 1


def _pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack `values` into an Arrow binary array, with one element per slice between consecutive `bounds`."""
    offsets = (bounds * (values.nbytes // max(len(values), 1))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack_binary(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
