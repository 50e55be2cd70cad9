"""Executor-side NumPy helpers for size-bounded batching, word tokenization and hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2**19
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left + _GOLDEN_GAMMA) + right


def gram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of consecutive hashes by repeatedly doubling the window size."""
    window_size = 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values in a non-empty array (see `sizes_to_offsets`)."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def sliding_uint64(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read the eight bytes at each offset as one integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def split_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `text`, plus one row."""
    for batch in filter(len, batches):
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, stop in pairwise(run_bounds(offsets // max_bytes)):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_bounds(batch[key].to_numpy(zero_copy_only=False))[-2]
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield concat_batches(buffered)


def concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def take_with_columns(
    batch: pa.RecordBatch, indices: np.ndarray, **columns
) -> pa.RecordBatch:
    """Select the rows at `indices` and append the given columns."""
    return pa.record_batch(
        dict(zip(batch.schema.names, batch.take(indices).columns)) | columns
    )


class ByteSequences:
    """A text column flattened into byte symbols: text `i` spans `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def hashes(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Hash each symbol in the range `[start, stop)`."""
        return self.data[start:stop].astype(np.uint64) * _FIRST

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Extract the text of each symbol range."""
        data = memoryview(self.data)
        return [
            bytes(data[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    @staticmethod
    def split(text: bytes) -> bytes:
        return text

    @staticmethod
    def join(parts: Iterable[bytes]) -> bytes:
        """Join slices of the output of `split` into a single text."""
        return b"".join(parts)


class WordSequences(ByteSequences):
    """A text column tokenized into words: maximal runs of bytes allowed by `word_byte_mask`."""

    def __init__(self, texts: pa.Array, word_byte_mask: np.ndarray = NOT_SPACE):
        super().__init__(texts)
        is_word_byte = np.concatenate([[False], word_byte_mask[self.data], [False]])
        is_boundary = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.bounds] = True
        self.starts = np.flatnonzero(is_boundary & is_word_byte[1:])
        self.stops = np.flatnonzero(is_boundary & is_word_byte[:-1])
        self.bounds = np.searchsorted(self.starts, self.bounds)
        self._eights = sliding_uint64(self.data, "<u8")

    def hashes(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        starts = self.starts[start:stop]
        lengths = self.stops[start:stop] - starts
        hashes = self._hash_eight(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        word, chunk = expand_runs((lengths[long_words] - 1) // 8)
        word, offset = long_words[word], 8 * (chunk + 1)
        np.add.at(
            hashes,
            word,
            self._hash_eight(starts[word] + offset, lengths[word] - offset),
        )
        return hashes

    def _hash_eight(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes of each word, together with its `remaining` byte count."""
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return mix64(
            (self._eights[starts] << excess_bits)
            + remaining.view(np.uint64) * _GOLDEN_GAMMA
        )

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        return super().excerpts(self.starts[starts], self.stops[stops - 1])

    @staticmethod
    def split(text: bytes) -> list[bytes]:
        return text.split()

    @staticmethod
    def join(parts: Iterable[list[bytes]]) -> bytes:
        return b" ".join(b" ".join(words) for words in parts if words)
