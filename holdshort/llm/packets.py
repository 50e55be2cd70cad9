"""Encode slices of an integer array as compact binary values (*packets*) and decode them.

A task may send a packet to each of a million receivers, so every step is vectorized across packets.
Packet `i` holds the values from `bounds[i]` to `bounds[i + 1]`.
"""

import numpy as np
import pyarrow as pa

from holdshort.llm.arrays import ByteSequences, sizes_to_offsets

# Number of low-order hash bytes stored as is: even after sorting they are too random to compress.
_LOW_BYTES = 5


def pack_counts(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode non-negative integers as varint packets: 7 data bits and a continuation bit per byte."""
    widths = np.ones(len(counts), np.int64)
    for bits in range(7, int(counts.max(initial=0)).bit_length(), 7):
        widths += counts >= 2**bits
    offsets = sizes_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = counts > 127
        data[positions] = counts.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        counts = counts[has_more] >> 7
    return _to_binary_array(data, offsets[bounds])


def unpack_counts(packets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode any sequence of packets from `pack_counts` into values and packet bounds."""
    encoded = ByteSequences(packets.combine_chunks())
    ends = np.flatnonzero(encoded.data < 128)
    counts = encoded.data[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset_from_end)
        counts[pending] = (
            counts[pending] << 7 | encoded.data[ends[pending] - offset_from_end] & 127
        )
    return counts, np.searchsorted(ends, encoded.bounds)


def pack_hashes(hashes: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each slice of sorted hashes as two packets: delta-encoded high bytes, raw low bytes."""
    high_bits = (hashes >> np.uint64(8 * _LOW_BYTES)).view(np.int64)
    deltas = np.diff(high_bits, prepend=0)
    packet_starts = bounds[bounds < len(hashes)]
    deltas[packet_starts] = high_bits[packet_starts]
    low_bytes = (
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_LOW_BYTES].ravel()
    )
    return pack_counts(deltas, bounds), _to_binary_array(low_bytes, _LOW_BYTES * bounds)


def unpack_hashes(
    high_packets: pa.ChunkedArray, low_packets: pa.ChunkedArray
) -> np.ndarray:
    """Decode any sequence of packet pairs from `pack_hashes` into hashes."""
    deltas, bounds = unpack_counts(high_packets)
    prefix_sums = sizes_to_offsets(deltas)
    high_bits = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    hashes = high_bits.astype("<u8") << np.uint64(8 * _LOW_BYTES)
    low_bytes = ByteSequences(low_packets.combine_chunks()).data.reshape(-1, _LOW_BYTES)
    hashes.view(np.uint8).reshape(-1, 8)[:, :_LOW_BYTES] = low_bytes
    return hashes


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
