from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from holdshort.llm.arrays import mix64
from holdshort.llm.tallies import AggregationTier, plan_tiers, replies_to, unpack_totals


def test_three_tier_aggregation_returns_totals_to_each_sender(spark):
    rng = np.random.default_rng(0)
    shared_hashes = np.array([0, 2**64 - 1], np.uint64)
    payloads, expected = {}, Counter()
    for sender in range(0, 20 * 2**33, 2**33):
        hashes = np.union1d(shared_hashes, mix64(rng.integers(1, 400, 50, np.uint64)))
        payloads[sender] = hashes, rng.choice([0, 1, 2**33], len(hashes))
        expected.update(dict(zip(hashes.tolist(), payloads[sender][1].tolist())))

    tiers = plan_tiers(len(payloads), n_shards=10, fan_in=3)
    assert [tier.n_regions for tier in tiers] == [7, 3, 1]
    requests = pa.Table.from_batches(
        tiers[0].requests(n, n, *payload) for n, payload in payloads.items()
    )
    replies = replies_to(spark.createDataFrame(requests), tiers).toArrow()

    assert pc.sum(replies["n_counted"]).as_py() == len(+expected)
    for sender, (hashes, _) in payloads.items():
        totals = unpack_totals(replies.filter(pc.equal(replies["sender"], sender)))
        assert totals.tolist() == [expected[value] for value in hashes.tolist()]


def test_hot_hash_is_distributed_across_regions():
    tier = plan_tiers(2_000, n_shards=1, fan_in=100)[0]
    payload = np.array([7], np.uint64), np.array([1])
    shard_loads = Counter(
        tier.requests(n, n << 33, *payload)["shard"][0].as_py() for n in range(2_000)
    )
    assert len(shard_loads) == 20 and max(shard_loads.values()) < 150


def test_plans_single_tier_when_senders_fit_within_fan_in():
    assert (
        plan_tiers(0, 8, fan_in=4)
        == plan_tiers(4, 8, fan_in=4)
        == [AggregationTier(1, 8)]
    )
    with pytest.raises(ValueError):
        plan_tiers(4, 8, fan_in=1)
