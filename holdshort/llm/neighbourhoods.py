"""Compute exact similarity link counts per component without materializing a row per pair.

The members of a component are hash-partitioned into *blocks* of bounded weight. A *tile* pairs two
blocks, or a block with itself, and a task only needs to hold one tile in memory at a time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.llm.arrays import (
    Batches,
    split_batches,
    run_bounds,
    align_batches_to_groups,
)
from holdshort.llm.components import spanning_links
from holdshort.llm.documents import DOC_KEY
from holdshort.llm.shingles import jaccard, build_shingle_sets, compute_pairwise_jaccard
from holdshort.llm.staging import salted_join, get_shuffle_partitions, stage, staged

# Minimum weight of a set, in shingles. This bounds the number of sets per block.
_MIN_WEIGHT = 512
# Number of members sampled to compute a centre. The sample affects performance, never the result.
_NUM_VOTERS = 7


@staged
def exact_links(
    members: DataFrame,
    width: int,
    threshold: float,
    block_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return rows of `node`, a partial count of its linked rows, and a `partner` in its class.

    Each row of `members` has a `node`, its `component`, `size`, `copies` and one `text`.

    Jaccard distance satisfies the triangle inequality, so the sets within half the maximum distance
    of a centre (the *core*) are all linked and can be counted without pairwise comparison. A large
    group of near-duplicates therefore takes linear time. Every other member is compared with its
    entire component. If `count_links` is false, only the classes are exact, and the core consists
    of the members linked to the centre.
    """
    core_df = core_nodes(members, width, threshold, block_shingles, count_links)
    members = members.join(core_df, "node", "left")
    is_core = F.col("core").isNotNull()

    def count_blocks(condition: Column) -> Column:
        required_blocks = F.ceil(
            F.sum(F.when(condition, _member_weight()).otherwise(0)) / block_shingles
        )
        return F.least(required_blocks, F.count_if(condition))

    tile_plans = members.groupBy("component").agg(
        F.count("*").alias("n_members"),
        count_blocks(~is_core).alias("outer_blocks"),
        count_blocks(is_core).alias("core_blocks"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(is_core, F.col("node"))).alias("core_hub"),
    )
    members = salted_join(
        members, stage(tile_plans, "tile-plans"), ["component"], "n_members", ["node"]
    )
    core_links = members.filter(is_core).selectExpr(
        "node", "core_copies - copies", "core_hub"
    )

    node_hash = F.xxhash64("node")
    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(is_core, outer_blocks + F.pmod(node_hash, core_blocks))
    block = block.otherwise(F.pmod(node_hash, outer_blocks))
    n_paired_blocks = F.when(is_core, outer_blocks).otherwise(
        outer_blocks + core_blocks
    )
    left_block = F.least("block", "other")
    right_block = F.greatest("block", "other")
    tiles = (
        members.filter(n_paired_blocks > 0)
        .withColumns(
            {
                "block": block,
                "other": F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)),
            }
        )
        .withColumns(
            {
                "left": F.col("block") == left_block,
                "right": F.col("block") == right_block,
            }
        )
        .withColumn("tile", F.concat_ws(":", "component", left_block, right_block))
    )
    return _compare_tiles(tiles, width, threshold).union(core_links)


@staged
def core_nodes(
    members: DataFrame,
    width: int,
    threshold: float,
    block_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return the core nodes of components that span more than one block."""
    core_threshold = (1 + threshold) / 2 if count_links else threshold

    def filter_core_nodes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            centres = (
                np.frombuffer(centre, np.uint64)
                for centre in batch["centre"].to_pylist()
            )
            similarities = map(
                jaccard, build_shingle_sets(batch["text"], width), centres
            )
            yield batch.select(["node"]).filter(
                np.fromiter(similarities, float) > core_threshold
            )

    centres = _centres(members, width, block_shingles, among_members=not count_links)
    joined_df = salted_join(members, centres, ["component"], "n", ["node"])
    core_df = joined_df.select("node", "text", "centre").mapInArrow(
        filter_core_nodes, "node long"
    )
    return core_df.withColumn("core", F.lit(True))


@staged
def _centres(
    members: DataFrame, width: int, block_shingles: int, among_members: bool
) -> DataFrame:
    """Return the size `n` and the `centre` shingle set of each large component.

    The centre holds the shingles found in a majority of up to `_NUM_VOTERS` sampled members.
    Majority voting is robust to outliers and recovers a template from its edited copies, which are
    only half as far from it as from each other. If `among_members` is true, the sampled member most
    similar to the majority set is used instead.
    """

    def compute_majority_centres(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres = []
            for texts in batch["texts"]:
                voter_sets = build_shingle_sets(texts.values, width)
                shingles, votes = np.unique(
                    np.concatenate(voter_sets), return_counts=True
                )
                centre = shingles[2 * votes > len(voter_sets)]
                if among_members:
                    centre = max(voter_sets, key=partial(jaccard, centre))
                centres.append(centre.tobytes())
            yield batch.drop_columns("texts").append_column(
                "centre", pa.array(centres, "binary")
            )

    sampled_nodes = (
        F.min_by("node", F.xxhash64(F.lit(seed), *DOC_KEY))
        for seed in range(_NUM_VOTERS)
    )
    component_stats = members.groupBy("component").agg(
        F.array_distinct(F.array(*sampled_nodes)).alias("voters"),
        F.count("*").alias("n"),
        F.sum(_member_weight()).alias("weight"),
    )
    voters = component_stats.filter(F.col("weight") > block_shingles).selectExpr(
        "explode(voters) node", "n"
    )
    return (
        members.join(stage(voters, "voters"), "node")
        .groupBy("component", "n")
        .agg(F.collect_list("text").alias("texts"))
        .mapInArrow(compute_majority_centres, "component long, n long, centre binary")
    )


def _member_weight() -> Column:
    return F.greatest("size", F.lit(_MIN_WEIGHT))


def _compare_tiles(tiles: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compare the `left` and `right` members of each `tile`. Both sides may be the same block."""

    def compare_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(split_batches(batches), "tile"):
            shingle_sets = build_shingle_sets(batch["text"], width)
            tile, node, copies, is_left, is_right = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns[:5]
            )
            n_links = np.zeros_like(node)
            partner = node.copy()
            for start, stop in pairwise(run_bounds(tile)):
                left, right = (
                    start + np.flatnonzero(mask[start:stop])
                    for mask in (is_left, is_right)
                )
                similarity = compute_pairwise_jaccard(
                    [shingle_sets[i] for i in left], [shingle_sets[i] for i in right]
                )
                adjacency = (similarity >= threshold) & (left[:, None] != right)
                n_links[left], n_links[right] = (
                    adjacency @ copies[right],
                    copies[left] @ adjacency,
                )
                left_idx, right_idx = np.nonzero(adjacency)
                rows, root_rows = spanning_links(left[left_idx], right[right_idx])
                partner[rows] = node[root_rows]
            links = pa.record_batch(
                {"node": node, "n_links": n_links, "partner": partner}
            )
            yield links.filter(n_links > 0)

    return (
        tiles.select("tile", "node", "copies", "left", "right", "text")
        .repartition(get_shuffle_partitions(tiles), "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(compare_batches, "node long, n_links long, partner long")
    )
