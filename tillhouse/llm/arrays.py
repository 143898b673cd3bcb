"""Vectorised hashing of words and windows, and small array helpers for use inside tasks."""

from collections.abc import Iterable

import numpy as np
import xxhash


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values: the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine(first: np.ndarray, second: np.ndarray, seed: int = 0) -> np.ndarray:
    """A hash of each ordered pair; different seeds give independent hashes."""
    return mix64(mix64(first + np.uint64(seed + 1)) + second)


def hash_words(texts: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of one or more texts, end to end, and the bounds of the texts among them."""
    hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        for words in texts
    ]
    return np.concatenate(hashes), bounds_of([len(part) for part in hashes])


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """The places at which `length` consecutive words lie within one text."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))


def hash_windows(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of every `length` consecutive words, built from the hashes of two halves that may overlap."""

    def weighted_sums(size: int) -> np.ndarray:
        if size == 1:
            return words
        halves = weighted_sums((size + 1) // 2)
        shift = size // 2
        return (
            halves[:-shift]
            * np.uint64(xxhash.xxh3_64_intdigest(b"%d" % size, seed) | 1)
            + halves[shift:]
        )

    return mix64(weighted_sums(length) + np.uint64(seed))


def bounds_of(sizes: Iterable[int]) -> np.ndarray:
    """The start of each of some consecutive runs, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, end to end."""
    bounds = bounds_of(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def find(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted value in an ascending array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    index = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[index] == wanted, index, -1)


def delta_encode(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Non-empty ascending runs of non-negative `values` as varints of their gaps, and the runs' bounds in bytes."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    gaps[bounds[:-1]] = values[bounds[:-1]]
    sizes = np.searchsorted(1 << np.arange(7, 63, 7), gaps, side="right") + 1
    edges = bounds_of(sizes)
    coded = (
        np.repeat(gaps, sizes) >> 7 * concat_ranges(np.zeros_like(sizes), sizes)
    ).astype(np.uint8) | 128
    coded[edges[1:] - 1] &= 127
    return coded, edges[bounds]


def delta_decode(coded: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The values that `encode_gaps` was given along with these `bounds`."""
    edges = np.append(0, np.flatnonzero(coded < 128) + 1)
    sizes = np.diff(edges)
    totals = bounds_of((coded & 127) << 7 * concat_ranges(np.zeros_like(sizes), sizes))[
        edges
    ]
    return totals[1:] - np.repeat(totals[bounds[:-1]], np.diff(bounds))


def unpack_bits(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 bits per hash, lowest first."""
    return np.unpackbits(
        hashes.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """The inverse of `bits_of`."""
    return np.packbits(bits.ravel(), bitorder="little").view("<u8")
