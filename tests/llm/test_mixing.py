import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdshort.llm.documents import key_columns, word_count
from holdshort.llm.mixing import MixtureLevel, allocate_leaf_budgets, sample_mixture
from tests.llm.corpora import make_documents, with_conflicting_columns


def levels() -> list[MixtureLevel]:
    return [
        MixtureLevel(F.col("lang"), {"en": 3, "off": 0}),
        MixtureLevel(F.col("source"), {"a": 2}),
    ]


@pytest.mark.parametrize(
    "budget, expected",
    [
        (0, [0, 0, 0, 0]),
        (80, [30, 15, 15, 20]),
        # "a" is exhausted and its siblings cover the shortfall, so the other language stays at 25%.
        (400, [50, 100, 150, 100]),
        # Budget is reallocated across languages only after all sources of one are exhausted.
        (1_000, [50, 100, 200, 650]),
        (9_999, [50, 100, 200, 900]),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, budget, expected
):
    capacities = {"en a": 50, "en b": 100, "en c": 200, "fr a": 900, "off a": 500}
    rows = [(path.split(), capacity) for path, capacity in capacities.items()]
    leaves_df = spark.createDataFrame(rows, "path array<string>, capacity long")
    allocations = sorted(allocate_leaf_budgets(leaves_df, levels(), budget).collect())
    assert [row.budget for row in allocations] == expected


def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark):
    rng = random.Random(0)
    leaves = [("en", "hot")] * 30 + [("en", "a"), (None, None)] * 3
    rows = [
        (n, "word " * rng.randint(1, 19), *rng.choice(leaves)) for n in range(2_400)
    ]
    rows += [(-1, None, "en", "a"), (-2, "", "en", "a"), (-3, "unwanted", "off", "a")]
    rows += [(None, "no id", "en", "a"), (-4, "long " * 50_000, "en", "hot")]
    docs = make_documents(spark, rows, "lang", "source")
    sampled_df = sample_mixture(
        with_conflicting_columns(docs),
        levels(),
        word_count(),
        10_000,
        max_epochs=3,
        seed=7,
    )

    seeded_hash = F.xxhash64(F.lit(7), *key_columns())
    ranks = F.array(
        *(F.shiftrightunsigned(F.xxhash64(seeded_hash, F.lit(e)), 1) for e in range(3))
    )
    ranked_rows = (
        docs.withColumns({"ranks": ranks, "n": word_count()}).filter("n > 0").collect()
    )
    expected = Counter()
    for leaf, remaining_budget in {
        ("en", "a"): 5_000,
        ("en", "hot"): 2_500,
        (None, None): 2_500,
    }.items():
        for epoch in range(3):
            for row in sorted(ranked_rows, key=lambda row: row.ranks[epoch]):
                if remaining_budget > 0 and (row.lang, row.source) == leaf:
                    expected[
                        row.doc_id, epoch, row.n, min(row.n, remaining_budget), "mine"
                    ] += 1
                    remaining_budget -= row.n
    actual = sampled_df["doc_id", "epoch", "n_tokens", "n_drawn", "leaf"].collect()
    assert Counter(map(tuple, actual)) == expected
    assert max(epoch for _, epoch, *_ in expected) == 2


def test_single_full_epoch_returns_all_rows_without_python_udfs(spark):
    rows = [(1, "a b", "en", "a"), (1, "a b", "en", "a"), (2, "c", "fr", "b")]
    sampled_df = sample_mixture(
        make_documents(spark, rows, "lang", "source"), levels(), word_count()
    )
    assert sorted(row[:4] for row in sampled_df.collect()) == rows
    assert "Python" not in sampled_df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_rows_at_cutoff_split_remaining_budget(spark):
    docs = make_documents(spark, [(1, "a b c d e", "en", "a")] * 2, "lang", "source")
    sampled_df = sample_mixture(
        docs.withColumn("rest", F.lit(0)), levels(), word_count(), 14, max_epochs=2
    )
    assert (
        sorted(sampled_df["epoch", "n_drawn", "rest"].collect())
        == [(0, 5, 0)] * 2 + [(1, 2, 0)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(
            make_documents(spark, [], "lang", "source"), levels(), word_count()
        ).count()
        == 0
    )
