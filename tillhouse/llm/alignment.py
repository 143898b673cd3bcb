"""Divide-and-conquer longest common subsequence (Hirschberg, 1975) with bit-parallel rows (Hyyrö, 2004)."""

from collections.abc import Hashable, Sequence
from itertools import accumulate

# Rows are computed in blocks of this many columns to limit bitmask memory to a few megabytes.
STRIP = 4096


def longest_common_subsequence(
    one: Sequence[Hashable], other: Sequence[Hashable]
) -> list[int]:
    """Return the ascending indices in `one` of a longest common subsequence (LCS) of `one` and `other`."""
    common_items = set(one) & set(other)
    indices = [index for index, item in enumerate(one) if item in common_items]
    one, other = [one[index] for index in indices], [
        item for item in other if item in common_items
    ]
    if len(one) <= 1 or one == other:
        return indices
    middle = len(one) // 2
    prefix_lengths = _compute_lcs_lengths(one[:middle], other)
    suffix_lengths = _compute_lcs_lengths(one[: middle - 1 : -1], other[::-1])[::-1]
    split = max(
        range(len(other) + 1),
        key=lambda column: prefix_lengths[column] + suffix_lengths[column],
    )
    left_indices = longest_common_subsequence(one[:middle], other[:split])
    right_indices = longest_common_subsequence(one[middle:], other[split:])
    return [indices[index] for index in left_indices] + [
        indices[middle + index] for index in right_indices
    ]


def _compute_lcs_lengths(one: list[Hashable], other: list[Hashable]) -> list[int]:
    """Return the LCS length between `one` and each prefix of `other`."""
    increments, carries = [0], [0] * len(one)
    for start in range(0, len(other), STRIP):
        block, masks = other[start : start + STRIP], {}
        for column, item in enumerate(block):
            masks[item] = masks.get(item, 0) | 1 << column
        row = full_mask = (1 << len(block)) - 1
        for index, item in enumerate(one):
            matched = row & masks.get(item, 0)
            total = row + matched + carries[index]
            carries[index], row = (
                total >> len(block),
                (total | (row - matched)) & full_mask,
            )
        increments += [1 - (row >> column & 1) for column in range(len(block))]
    return list(accumulate(increments))
