"""Connected components of an edge list, using randomised contraction (Boegeholz et al., 2020)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.llm.arrays import Batches, concat_batches
from holdshort.llm.staging import salted_join, stage, staged


@staged
def connected_components(links: DataFrame, links_per_task: int = 2**19) -> DataFrame:
    """Map each `node` in links (`a`, `b`) to its `component` representative, ignoring self-loops.

    In each iteration, tasks first sparsify their links locally. Each node is then contracted into
    the lowest-ranked of itself and its neighbours, and the links are relabelled. Ranks alternate
    between node id, which collapses each task's local components, and a random order, so that even
    a chain converges in a logarithmic number of iterations.
    """
    links = stage(links.filter("a != b"), "links")
    mappings = []
    while (n_links := links.count()) or not mappings:
        links = stage(_sparsify_links(links, n_links, links_per_task), "spanning-links")
        adjacency = links.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        rank = (
            F.xxhash64(F.lit(len(mappings)), "neighbour")
            if len(mappings) % 2
            else F.col("neighbour")
        )
        target = F.min_by("neighbour", rank).alias("target")
        mappings.append(
            stage(
                adjacency.groupBy("node").agg(target, F.count("*").alias("n")), "moves"
            )
        )
        for _ in "ab":
            links = salted_join(
                links.toDF("node", "other"), mappings[-1], ["node"], "n", ["other"]
            )
            links = links.selectExpr("other AS a", "target AS b")
        links = stage(_normalize_links(links), "links")

    components = mappings.pop().selectExpr("node", "target AS component")
    for mapping in reversed(mappings):
        resolved = components.withColumnRenamed("node", "target")
        resolved = stage(
            mapping.groupBy("target").count().join(resolved, "target"), "later-moves"
        )
        components = salted_join(
            mapping, resolved, ["target"], "count", ["node"], "left"
        )
        components = components.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return components


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the graph to one link from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    a, b = endpoints.reshape(2, -1)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    is_child = nodes[root] != nodes
    return nodes[is_child], nodes[root][is_child]


def _sparsify_links(links: DataFrame, n_links: int, links_per_task: int) -> DataFrame:
    """Apply `spanning_links` to size-bounded chunks of each partition."""

    def sparsify_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        for first_batch in batches:
            chunk = [first_batch]
            while sum(map(len, chunk)) < links_per_task and (
                batch := next(batches, None)
            ):
                chunk.append(batch)
            endpoints = spanning_links(
                *(col.to_numpy() for col in concat_batches(chunk).columns)
            )
            yield pa.record_batch(list(endpoints), ["a", "b"])

    n_tasks = max(1, math.ceil(n_links / links_per_task))
    return links.coalesce(n_tasks).mapInArrow(sparsify_partition, "a long, b long")


def _normalize_links(links: DataFrame) -> DataFrame:
    return (
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
