"""Task-local helpers for word shingle sets: hashing, MinHash signatures and Jaccard similarity."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from holdshort.llm.arrays import WordSequences, gram_hashes, mix64, sizes_to_offsets

SIGNATURE_TOKENS = 128

_PERMUTATIONS = (
    mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLE_BATCH_SIZE = 2**12


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingle hashes. A text under `width` words is one shingle."""
    words = WordSequences(texts)
    word_hashes = words.hashes()
    shingles = gram_hashes(word_hashes, width)
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < width:
            shingle_sets.append(gram_hashes(word_hashes[start:stop], stop - start))
        else:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            shingle_sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
    return shingle_sets


def fingerprint_sets(shingle_sets: list[np.ndarray]) -> list[bytes]:
    """Return a 16-byte fingerprint for each set. All sets must be non-empty."""
    shingles, offsets = _flatten_sets(shingle_sets)
    mixed_hashes = mix64(shingles)
    sums = [
        np.add.reduceat(hashes, offsets)
        for hashes in (mixed_hashes, mix64(~mixed_hashes))
    ]
    return [row.tobytes() for row in np.stack(sums, axis=1)]


def compute_minhash_signatures(shingle_sets: list[np.ndarray]) -> list[bytes]:
    """Return a MinHash signature of `SIGNATURE_TOKENS` four-byte tokens for each set.

    The probability that two signatures match at a position equals the sets' Jaccard similarity.
    """
    shingles, offsets = _flatten_sets(shingle_sets)
    shingles = mix64(shingles).astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, offsets)
        for multiplier in _PERMUTATIONS
    ]
    return [row.tobytes() for row in np.stack(min_hashes, axis=1)]


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two sets. At most one may be empty."""
    intersection_size = len(np.intersect1d(a, b, assume_unique=True))
    return intersection_size / (len(a) + len(b) - intersection_size)


def compute_pairwise_jaccard(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Compute the exact Jaccard similarity of every left-right pair by matrix multiplication.

    The incidence matrix only has columns for shingles present on both sides, processed in batches.
    """
    sizes = np.array([len(shingles) for shingles in (*left, *right)])
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    _, shingle_ids, n_sets = np.unique(
        np.concatenate([*left, *right]), False, True, True
    )
    n_left = np.bincount(shingle_ids[set_ids < len(left)], minlength=len(n_sets))
    is_shared = (n_left > 0) & (n_left < n_sets)
    set_ids = set_ids[is_shared[shingle_ids]]
    column_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    intersection_sizes = np.zeros((len(left), len(right)))
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (len(sizes), min(_SHINGLE_BATCH_SIZE, n_columns - start)), np.float32
        )
        in_batch = (column_ids >= start) & (column_ids < start + _SHINGLE_BATCH_SIZE)
        incidence[set_ids[in_batch], column_ids[in_batch] - start] = 1
        intersection_sizes += incidence[: len(left)] @ incidence[len(left) :].T
    return intersection_sizes / (
        sizes[: len(left), None] + sizes[len(left) :] - intersection_sizes
    )


def _flatten_sets(shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.concatenate(shingle_sets),
        sizes_to_offsets([len(shingles) for shingles in shingle_sets])[:-1],
    )
