import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdshort.llm.arrays import sizes_to_offsets
from holdshort.llm.packets import pack_counts, pack_hashes, unpack_counts, unpack_hashes


def partitions_strategy(bits: int) -> st.SearchStrategy:
    boundary_values = [2**n + delta for n in range(7, bits, 7) for delta in (-1, 0)]
    return st.lists(
        st.lists(st.integers(0, 2**bits - 1) | st.sampled_from(boundary_values))
    )


def flatten(partitions: list[list[int]]) -> list[int]:
    return [value for partition in partitions for value in partition]


def backwards(packets: pa.Array) -> pa.ChunkedArray:
    return pa.chunked_array(
        [packets[n : n + 1] for n in range(len(packets))][::-1], pa.binary()
    )


@settings(deadline=None)
@given(partitions_strategy(63))
def test_counts_round_trip_in_packet_order(partitions):
    packets = pack_counts(
        np.array(flatten(partitions), np.int64),
        sizes_to_offsets(list(map(len, partitions))),
    )
    counts, offsets = unpack_counts(backwards(packets))
    assert counts.tolist() == flatten(partitions[::-1])
    assert np.diff(offsets).tolist() == list(map(len, partitions[::-1]))


@settings(deadline=None)
@given(partitions_strategy(64))
def test_hashes_round_trip_in_packet_order(partitions):
    partitions = list(map(sorted, partitions))
    packets = pack_hashes(
        np.array(flatten(partitions), np.uint64),
        sizes_to_offsets(list(map(len, partitions))),
    )
    assert unpack_hashes(*map(backwards, packets)).tolist() == flatten(partitions[::-1])


def test_sorted_hashes_compress_to_about_six_bytes_each():
    hashes = np.sort(np.random.default_rng(0).integers(0, 2**64, 250_000, np.uint64))
    packets = pack_hashes(hashes, np.arange(0, len(hashes) + 1, 1_000))
    assert sum(column.nbytes for column in packets) < 6.2 * len(hashes)
