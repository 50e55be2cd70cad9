"""Exact maximum inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards. Each task multiplies one block by
one shard, a tile at a time, and keeps the top-k hits per query. A tree aggregation then merges the
partial results. Neither side is broadcast, so both can scale.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.llm.arrays import expand_runs
from holdshort.llm.staging import stage

_SCORES_PER_TILE = 2**20
_INT64_INFO = np.iinfo(np.int64)
# Hits store the bitwise complement of the score, so an ascending sort puts the best hit first.
_HITS_SCHEMA = (
    "query_id long, shard long, hits array<struct<inverted: long, vec_id: long>>"
)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null if any is null or non-finite."""
    components = vector.cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 8192,
    shard_rows: int = 8192,
    fan_in: int = 16,
) -> DataFrame:
    """Return the top `k` candidates per query, ranked by inner product.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. The output has
    `query_id`, `rank`, `vec_id` and `score`, and is empty if either input is empty.

    Candidates with the query's own id are excluded, and ties go to the smaller id. If there are
    fewer than `k` candidates, all are returned. Rows with a null id, vector or component are
    dropped, and identical rows are deduplicated. Different queries with the same id share one
    result list. Shorter vectors are zero-padded. Scores are exact, but clamped to the int64 range.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    queries, n_blocks = _partition_vectors(queries, "block", block_rows)
    candidates, n_shards = _partition_vectors(candidates, "shard", shard_rows)

    def search(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k)

    def replicate_and_group(df: DataFrame, partition_col: str, n_partitions: int):
        partition_ids = F.sequence(F.lit(0).cast("long"), F.lit(n_partitions - 1))
        return df.withColumn(partition_col, F.explode(partition_ids)).groupBy(
            "block", "shard"
        )

    hits_df = (
        replicate_and_group(queries, "shard", n_shards)
        .cogroup(replicate_and_group(candidates, "block", n_blocks))
        .applyInArrow(search, _HITS_SCHEMA)
    )
    top_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
    while n_shards:
        parent_shard = F.expr(f"shard div {fan_in}").alias("shard")
        hits_df = hits_df.groupBy("query_id", parent_shard).agg(top_hits.alias("hits"))
        n_shards = math.ceil(n_shards / fan_in) if n_shards > fan_in else 0
    return hits_df.select(
        "query_id", F.posexplode("hits").alias("place", "hit")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        F.bitwise_not("hit.inverted").alias("score"),
    )


def _partition_vectors(
    vectors: DataFrame, partition_col: str, target_rows: int
) -> tuple[DataFrame, int]:
    """Return distinct valid rows with a partition id in `partition_col`, and the partition count."""
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    df = stage(df.filter(is_valid).distinct(), "vectors")
    n_partitions = max(1, math.ceil(df.count() / target_rows))
    return (
        df.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_partitions))
        ),
        n_partitions,
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return the top `k` hits per query within `shard`, which must be sorted by id."""
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    left, right = _cast_for_exact_matmul(
        _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    )
    tile_hits = [(np.empty(0, np.int64),) * 3]
    step = max(1, _SCORES_PER_TILE // max(1, len(candidate_ids)))
    for start in range(0, len(query_ids) if len(candidate_ids) else 0, step):
        scores = left[start : start + step] @ right.T
        if scores.dtype == object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        scores = scores.astype(np.int64, copy=False)
        row, column = _select_top_k(
            scores, query_ids[start : start + step, None] != candidate_ids, k
        )
        tile_hits.append((row + start, ~scores[row, column], candidate_ids[column]))

    row, inverted_scores, hit_ids = map(np.concatenate, zip(*tile_hits))
    hits = pa.StructArray.from_arrays(
        [inverted_scores, hit_ids], ["inverted", "vec_id"]
    )
    offsets = np.searchsorted(row, np.arange(len(query_ids) + 1)).astype(np.int32)
    hits = pa.ListArray.from_arrays(offsets, hits)
    return pa.table(
        {"query_id": block["vec_id"], "shard": block["shard"], "hits": hits}
    )


def _select_top_k(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Locate each row's top `k` scores where `mask` is true, without sorting. Leftmost ties win."""
    kth = max(0, scores.shape[1] - k)
    threshold = np.partition(np.where(mask, scores, _INT64_INFO.min), kth, axis=1)[
        :, [kth]
    ]
    is_above = (scores > threshold) & mask
    is_tied = (scores == threshold) & mask
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining))
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[expand_runs(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _cast_for_exact_matmul(*matrices: np.ndarray) -> list[np.ndarray]:
    """Truncate to a common width and cast to the fastest dtype that keeps the product exact."""
    width = min(matrix.shape[1] for matrix in matrices)
    max_abs_values = [
        max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in matrices
    ]
    bound = width * math.prod(max_abs_values)
    dtype = (
        np.float64
        if bound < 2**53
        else np.int64 if bound <= _INT64_INFO.max else object
    )
    return [matrix[:, :width].astype(dtype) for matrix in matrices]
