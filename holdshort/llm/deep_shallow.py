"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized over many small buckets.

A suffix's *rank* is the number of suffixes known to be smaller, so suffixes that are still tied
share a rank. Each step refines all tied groups at once using vectorized array operations.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdshort.llm.arrays import sliding_uint64, run_bounds

SHALLOW_BYTES = 24


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts` by their first `depth` bytes, within each bucket.

    A bucket is a run of equal values in `bucket_ids`. The sort is stable. Returns the suffix array
    as indices into `starts`, and a mask of the entries that differ from their predecessor.
    """
    bounds = run_bounds(bucket_ids)
    rank = np.repeat(bounds[:-1], np.diff(bounds))
    shallow_depth = min(SHALLOW_BYTES, depth - depth % 8)
    tied = _multikey_quicksort(data, starts, rank, shallow_depth)
    if shallow_depth < depth:
        _blind_trie_sort(
            sliding_window_view(data[shallow_depth:], depth - shallow_depth),
            starts,
            rank,
            tied,
        )
    order = np.sort((rank << 32) | np.arange(len(rank)))
    return order & (2**32 - 1), np.diff(order >> 32, prepend=-1) > 0


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, rank: np.ndarray, depth: int
) -> np.ndarray:
    """Refine `rank` in place by the first `depth` bytes, and return the suffixes still tied.

    Each group is partitioned three ways around a pivot's next eight bytes. Only the partition
    equal to the pivot advances to the following eight bytes.
    """
    keys = sliding_uint64(data, ">u8").astype(np.uint64)
    active = np.random.default_rng(0).permutation(len(starts))
    if not depth:
        return active
    bytes_compared = np.zeros(len(starts), np.int64)
    pivots = np.empty(len(starts), np.uint64)
    tied = []
    while len(active):
        group = rank[active]
        key = keys[starts[active] + bytes_compared]
        pivots[group] = key
        pivot = pivots[group]
        for is_upper in (key >= pivot, key > pivot):
            group += (
                is_upper * np.bincount(group[~is_upper], minlength=len(rank))[group]
            )
        rank[active] = group
        bytes_compared += 8 * (key == pivot)
        is_tied = np.bincount(group)[group] > 1
        tied.append(active[is_tied & (bytes_compared == depth)])
        unresolved = np.flatnonzero(is_tied & (bytes_compared < depth))
        active = active[unresolved]
        bytes_compared = bytes_compared[unresolved]
    return np.concatenate(tied)


def _blind_trie_sort(
    tails: np.ndarray, starts: np.ndarray, rank: np.ndarray, tied: np.ndarray
) -> None:
    """Finalize `rank` by building a blind trie over each tied group's `tails`, level by level.

    A node stores only the offset of its suffixes' first mismatch, not their text, and assigns each
    to a child by the byte at that offset. A long common prefix therefore takes a single step.
    Children are ranked left to right, and a node whose suffixes are all equal is a leaf.
    """
    width = tails.shape[1]
    tied = tied[np.argsort(rank[tied])]
    while len(tied):
        bounds = run_bounds(rank[tied])
        sizes = np.diff(bounds)
        text = tails[starts[tied]]
        mismatch = text != np.repeat(text[bounds[:-1]], sizes, axis=0)
        common_prefix_len = np.where(
            mismatch.any(axis=1), mismatch.argmax(axis=1), width
        )
        offset = np.repeat(np.minimum.reduceat(common_prefix_len, bounds[:-1]), sizes)

        branching = np.flatnonzero(offset < width)
        child = rank[tied[branching]] * 256 + text[branching, offset[branching]]
        order = np.argsort(child)
        tied, child = tied[branching[order]], child[order]
        child_start = np.searchsorted(child, child)
        rank[tied] += child_start - np.searchsorted(child, child - child % 256)
        tied = tied[np.searchsorted(child, child, "right") - child_start > 1]
