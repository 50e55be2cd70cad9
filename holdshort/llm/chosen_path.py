"""Set similarity candidate generation with chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

Each bucket samples on average 1 / threshold MinHash signature positions and partitions its sets by
the token at each one. A pair at the threshold therefore shares one child bucket per level in
expectation, while less similar pairs separate quickly. Small buckets are searched by brute force.
In *dense* buckets, whose members are too similar for splitting to help, members link to a hub node.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.llm.arrays import (
    Batches,
    ByteSequences,
    run_bounds,
    align_batches_to_groups,
)
from holdshort.llm.components import spanning_links
from holdshort.llm.shingles import SIGNATURE_TOKENS
from holdshort.llm.staging import salted_join, get_shuffle_partitions, stage, staged

_EXPECTED_DEPTH, _MAX_DEPTH = 4, 24
_NUM_PROBES = 4
_DISTANCE_BATCH_SIZE = 32
# Fraction of the false-negative budget reserved for MinHash estimation error.
_SIGNATURE_MISS_RATE = 0.01


@dataclass(frozen=True)
class ChosenPathSettings:
    """Search settings. Trees are added until pairs at exactly `threshold` reach `recall`."""

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit > 1
        ):
            raise ValueError(
                "Expected 0 < threshold <= 1, 0 < recall < 1 and bucket_limit > 1"
            )

    @property
    def least_agreement(self) -> float:
        """High-probability lower bound on the token match rate of a pair at the threshold."""
        p, n = self.threshold, SIGNATURE_TOKENS
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(prob <= _SIGNATURE_MISS_RATE * (1 - self.recall) for prob in cdf) / n

    def survival(self, depth: int) -> float:
        """Return the per-tree probability that a pair at the threshold collides at `depth`."""
        extra_branch_prob, n_branches = math.modf(1 / self.threshold)
        prob = 1.0
        for _ in range(depth):
            branch_survival = self.threshold * prob
            prob = 1 - (1 - branch_survival) ** n_branches * (
                1 - extra_branch_prob * branch_survival
            )
        return prob


@staged
def candidate_links(sets: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Return links (`a`, `b`) connecting all candidate pairs in `sets` (`node`, `signature`).

    Each bucket emits at most one link per member rather than one per pair.
    """
    link_dfs = []
    n_trees = 0
    miss_prob = 1.0
    depth = _EXPECTED_DEPTH
    max_miss_prob = (1 - _SIGNATURE_MISS_RATE) * (1 - settings.recall)
    while miss_prob > max_miss_prob:
        n_new_trees = 1
        while miss_prob * (1 - settings.survival(depth)) ** n_new_trees > max_miss_prob:
            n_new_trees += 1
        new_links, depth = _grow_trees(
            sets, range(n_trees, n_trees + n_new_trees), settings
        )
        link_dfs.append(new_links)
        n_trees += n_new_trees
        miss_prob *= (1 - settings.survival(depth)) ** n_new_trees
    return reduce(DataFrame.union, link_dfs)


def _grow_trees(
    sets: DataFrame, tree_ids: range, settings: ChosenPathSettings
) -> tuple[DataFrame, int]:
    """Build several trees together, level by level, and return their links and maximum depth."""
    sets = sets.select("node", "signature")
    roots = F.array(
        *(F.xxhash64(F.lit(settings.seed), F.lit(tree_id)) for tree_id in tree_ids)
    )

    # Most sets end up in singleton buckets after the first split, so join signatures afterwards.
    paths = _split_buckets(sets.withColumn("bucket", F.explode(roots)), settings).drop(
        "signature"
    )
    leaves, hub_links = [], []
    for depth in range(1, _MAX_DEPTH + 1):
        shared_buckets = stage(
            paths.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
        )
        members = salted_join(paths, shared_buckets, ["bucket"], "count", ["node"])
        members = stage(
            members.join(sets, "node") if depth == 1 else members, "bucket-members"
        )
        is_small = F.col("count") <= settings.bucket_limit
        leaves.append(members.filter(is_small))
        if shared_buckets.filter(~is_small).isEmpty():
            break
        oversized = _probed(members.filter(~is_small))
        is_dense = (F.col("agreement") >= settings.least_agreement) | F.lit(
            depth == _MAX_DEPTH
        )
        hub_links.append(oversized.filter(is_dense).select("node", "hub"))
        paths = _split_buckets(oversized.filter(~is_dense), settings)
    leaf_links = _brute_force_links(
        reduce(DataFrame.unionByName, leaves), settings.least_agreement
    )
    return reduce(DataFrame.union, hub_links, leaf_links), depth


def _split_buckets(members: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Assign each member to one child bucket per signature position sampled by its bucket."""
    uniform_draw = F.pmod(F.xxhash64("bucket"), F.lit(2**32)) / 2**32
    branch = F.explode(
        F.sequence(F.lit(1), F.floor(1 / settings.threshold + uniform_draw))
    )
    position = F.pmod(F.hash("bucket", "branch"), F.lit(SIGNATURE_TOKENS))
    child = F.xxhash64(
        "bucket", "branch", F.substring("signature", 4 * position + 1, 4)
    )
    return members.withColumn("branch", branch).select(
        "node", child.alias("bucket"), "signature"
    )


@staged
def _probed(members: DataFrame) -> DataFrame:
    """Add each bucket's smallest node as `hub` and the mean `agreement` of sampled signatures."""

    def sample_tokens(probe: int) -> Column:
        sampled = F.min_by("signature", F.xxhash64("bucket", F.lit(probe), "signature"))
        return F.regexp_extract_all(F.hex(sampled), F.lit(".{8}"), 0)

    def count_matches(a: Column, b: Column) -> Column:
        return F.size(
            F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda is_match: is_match)
        )

    matches = [
        count_matches(a, b)
        for a, b in combinations(map(sample_tokens, range(_NUM_PROBES)), 2)
    ]
    agreement = sum(matches) / (len(matches) * SIGNATURE_TOKENS)
    agg_exprs = F.min("node").alias("hub"), agreement.alias("agreement")
    bucket_stats = stage(members.groupBy("bucket", "count").agg(*agg_exprs), "probes")
    return salted_join(
        members.drop("count"), bucket_stats, ["bucket"], "count", ["node"]
    )


def _brute_force_links(leaves: DataFrame, min_agreement: float) -> DataFrame:
    """Compare all signature pairs within each small bucket and link those meeting `min_agreement`.

    Only one byte per token is compared, which can overestimate but never underestimate similarity.
    """

    def find_links(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "bucket"):
            nodes = batch["node"].to_numpy()
            bounds = run_bounds(batch["bucket"].to_numpy())
            tokens = (
                ByteSequences(batch["signature"])
                .data[::4]
                .reshape(len(nodes), -1)
                .copy()
            )
            n_following = (
                np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(nodes)) - 1
            )
            links = [(nodes[:0], nodes[:0])]
            for distance in range(1, n_following.max() + 1):
                rows = np.flatnonzero(n_following >= distance)
                is_match = tokens.take(rows, 0) == tokens.take(rows + distance, 0)
                rows = rows[np.einsum("ij->i", is_match.view(np.uint8)) >= min_matches]
                links.append((nodes[rows], nodes[rows + distance]))
                if len(links) > _DISTANCE_BATCH_SIZE:
                    links = [spanning_links(*np.hstack(links))]
            yield pa.record_batch(list(spanning_links(*np.hstack(links))), ["a", "b"])

    min_matches = round(min_agreement * SIGNATURE_TOKENS)
    return (
        leaves.select("bucket", "node", "signature")
        .repartition(get_shuffle_partitions(leaves), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_links, "a long, b long")
    )
