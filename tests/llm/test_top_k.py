import math
import random

import pytest
from pyspark.sql import functions as F

from holdshort.llm.top_k import quantize, top_k
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force(rows, k: int) -> list[tuple]:
    valid_rows = {
        (i, tuple(v))
        for i, v in rows
        if i is not None and v is not None and None not in v
    }
    expected = []
    for query_id, query in valid_rows:
        scores = [
            (i, sum(a * b for a, b in zip(query, v)))
            for i, v in valid_rows
            if i != query_id
        ]
        hits = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), i) for i, score in scores
        )[:k]
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(hits, 1)
        ]
    return sorted(hit for hit in expected if hit[0] % 3 == 0)


@pytest.mark.parametrize(
    "k, shard_rows, largest", [(5, 8192, 2), (5, 7, 2**28), (200, 30, 2**62)]
)
def test_top_k_matches_brute_force(spark, k, shard_rows, largest):
    rng = random.Random(k)
    rows = [(n, rng.choices([-largest, -1, 0, 1, largest - 1], k=4)) for n in range(90)]
    rows += [(90, None), (93, [1, None]), (96, []), (99, [2, 2]), (102, [1] * 500)]
    rows += [(None, [9]), rows[3]]
    vectors = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    actual = top_k(
        vectors.filter("vec_id % 3 = 0"), vectors, k, 10, shard_rows, fan_in=3
    )
    assert sorted(map(tuple, actual.collect())) == brute_force(rows, k)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.001, 0.999], [1.0, math.nan], [-math.inf], [None, 1.0], None, []]
    vectors = spark.createDataFrame([(row,) for row in rows], "v array<float>")
    actual = [row[0] for row in vectors.select(quantize(F.col("v"), 64)).collect()]
    assert actual == [[32, -1, 63], None, None, None, None, []]


def test_top_k_returns_no_hits_for_empty_input_or_self_match(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1])], SCHEMA)
    for inputs in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k(*inputs, 3).count() == 0
