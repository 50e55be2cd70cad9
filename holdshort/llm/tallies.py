"""Sum per-hash counts with a tree aggregation and return to each sender the totals for its hashes.

Senders are hash-partitioned into *regions*, and each *shard* in a region sums one hash range. With
multiple regions, their shards act as senders to the next *tier* and propagate the resulting totals
back to their own senders. This bounds skew: a shard receives a given hash from only about `fan_in`
senders, regardless of the hash's frequency or the total number of senders.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdshort.llm.arrays import mix64, run_bounds
from holdshort.llm.packets import pack_counts, pack_hashes, unpack_counts, unpack_hashes
from holdshort.llm.staging import stage, staged

REQUEST_SCHEMA = "sender long, shard long, high binary, low binary, counts binary"
_REPLY_SCHEMA = "sender long, shard long, counts binary, n_counted long"


@dataclass(frozen=True)
class AggregationTier:
    """One level of the aggregation tree, with `n_shards` shards per region."""

    n_regions: int
    n_shards: int

    def requests(
        self, sender: int, region_key: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build a `REQUEST_SCHEMA` batch from distinct, sorted hashes.

        Senders with the same `region_key` are routed to the same region.
        """
        region = int(mix64(np.array([region_key], np.uint64))[0]) % self.n_regions
        shard_offsets = (hashes >> np.uint64(32)).view(np.int64) * self.n_shards >> 32
        bounds = run_bounds(shard_offsets)
        high, low = pack_hashes(hashes, bounds)
        return pa.record_batch(
            {
                "sender": np.full(len(high), sender),
                "shard": region * self.n_shards + shard_offsets[bounds[:-1]],
                "high": high,
                "low": low,
                "counts": pack_counts(counts, bounds),
            }
        )


def plan_tiers(n_senders: int, n_shards: int, fan_in: int) -> list[AggregationTier]:
    """Plan the tiers from the leaves to a single-region root, each with about `n_shards` shards."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    n_regions = max(1, math.ceil(n_senders / fan_in))
    tier = AggregationTier(n_regions, math.ceil(n_shards / n_regions))
    return (
        [tier] if n_regions == 1 else [tier, *plan_tiers(n_regions, n_shards, fan_in)]
    )


@staged
def replies_to(requests: DataFrame, tiers: Sequence[AggregationTier]) -> DataFrame:
    """Return one reply per lowest-tier request, with its hashes' `counts` summed over all senders.

    Summing `n_counted` over all rows gives the number of hashes with a nonzero total.
    """
    tier, *upper_tiers = tiers

    def aggregate_root(shard_requests: pa.Table) -> pa.Table:
        shard = _MergedShard(shard_requests)
        return shard.replies(shard.sums, np.count_nonzero(shard.sums))

    def aggregate_partial(shard_requests: pa.Table) -> pa.Table:
        shard = _MergedShard(shard_requests)
        shard_id = shard_requests["shard"][0].as_py()
        region = shard_id // tier.n_shards
        return pa.table(
            upper_tiers[0].requests(shard_id, region, shard.hashes, shard.sums)
        )

    def propagate_totals(shard_requests: pa.Table, replies: pa.Table) -> pa.Table:
        return _MergedShard(shard_requests).replies(
            unpack_totals(replies), replies["n_counted"].to_numpy().sum()
        )

    if not upper_tiers:
        return requests.groupBy("shard").applyInArrow(aggregate_root, _REPLY_SCHEMA)
    shards = stage(requests, "count-requests").groupBy("shard")
    totals = replies_to(
        shards.applyInArrow(aggregate_partial, REQUEST_SCHEMA), upper_tiers
    )
    return shards.cogroup(totals.groupBy("sender")).applyInArrow(
        propagate_totals, _REPLY_SCHEMA
    )


def unpack_totals(replies: pa.Table) -> np.ndarray:
    """Unpack the totals from all replies to one sender, in the order of its hashes."""
    return unpack_counts(replies.sort_by("shard")["counts"])[0]


class _MergedShard:
    """All requests to one shard, merged into distinct sorted `hashes` and their `sums`."""

    def __init__(self, shard_requests: pa.Table):
        self._addresses = shard_requests.select(["sender", "shard"])
        counts, self._bounds = unpack_counts(shard_requests["counts"])
        hashes = unpack_hashes(shard_requests["high"], shard_requests["low"])
        self.hashes, self._index = np.unique(hashes, return_inverse=True)
        self.sums = np.bincount(self._index, counts).astype(np.int64)

    def replies(self, totals: np.ndarray, n_counted: int) -> pa.Table:
        counts = pack_counts(totals[self._index], self._bounds)
        padded_n_counted = pa.array(np.pad([n_counted], (0, len(counts) - 1)))
        return self._addresses.append_column("counts", counts).append_column(
            "n_counted", padded_n_counted
        )
