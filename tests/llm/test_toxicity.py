import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdshort.llm.toxicity import (
    FtrlSettings,
    fit_toxicity,
    train_ftrl_epoch,
    compute_proximal_weights,
)
from tests.llm.corpora import make_documents, with_conflicting_columns, words

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labelled_text(rng: random.Random, is_toxic: bool) -> str:
    """Generate random text containing a synthetic toxic or non-toxic phrase.

    Toxic phrases are a unigram, a bigram or a skip-gram. The words of the bigram and
    skip-gram are not toxic on their own.
    """
    (filler,) = words(rng, 1)
    phrases = (
        ["BLORP!", "go away", f"you {filler} snark"]
        if is_toxic
        else ["away go", "snark you"]
    )
    return " ".join([*words(rng, 30, 300), rng.choice(phrases), *words(rng, 30, 300)])


def collect_scores(docs, model) -> list:
    return docs.select("doc_id", model.score(F.col("text"))).collect()


def test_learns_sparse_weights_for_unigrams_bigrams_and_skip_grams(spark):
    rng = random.Random(0)
    rows = [(n, generate_labelled_text(rng, n % 5 == 0)) for n in range(1_600)]
    labels = [(n, int(n % 5 == 0)) for n in range(1_200)] + [
        (1, None),
        (None, 1),
        (2, 7),
        (5, 1),
    ]
    long_text = " ".join(words(rng, 100_000))
    rows += [
        (-1, None),
        (-2, ""),
        (-3, long_text),
        (-5, f"{long_text} blorp"),
        (None, "harmless"),
        rows[5],
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    settings = FtrlSettings(shard_examples=600)
    model = fit_toxicity(docs, labels, settings)
    assert 3 <= len(model.weights) < 50

    scores = collect_scores(docs, model)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    for doc_id, score in scores:
        assert (score >= 0.3) == (doc_id is not None and doc_id % 5 == 0)
    refitted_model = fit_toxicity(docs.repartition(5), labels, settings)
    assert refitted_model.weights.tolist() == model.weights.tolist()


def test_ftrl_update_matches_published_algorithm():
    settings = FtrlSettings(alpha=0.5, beta=1, l1=0.2, l2=0.1)
    examples = [([0, 1], 1), ([1, 2], 0), ([0], 1), ([0, 2], 0), ([1], 1)]
    z, n = [0.0] * 4, [0.0] * 4

    def compute_weight(i: int) -> float:
        soft_thresholded = math.copysign(max(abs(z[i]) - 0.2, 0), -z[i])
        return soft_thresholded / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)

    for indexes, label in examples:
        weights = {i: compute_weight(i) for i in indexes}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for i in indexes:
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weights[i]
            )
            n[i] += gradient**2
    state = train_ftrl_epoch(np.zeros((2, 4)), examples, np.ones(4), 1, settings)
    assert compute_proximal_weights(*state, 1, settings) == pytest.approx(
        [compute_weight(i) for i in range(4)]
    )


def test_fit_respects_max_examples_and_max_features(spark):
    docs = make_documents(
        spark, [(n, "one two three four" if n < 50 else "five") for n in range(100)]
    )
    labels = spark.createDataFrame(
        [(n, int(n < 50)) for n in range(100)], LABELS_SCHEMA
    )
    assert not len(
        fit_toxicity(docs, labels, FtrlSettings(max_features=3, epochs=1)).weights
    )
    model = fit_toxicity(docs, labels.filter("toxic = 0"), FtrlSettings(max_examples=9))
    assert dict(collect_scores(docs, model))[0] == pytest.approx(0.1 / 10)


def test_model_without_labels_predicts_non_toxic_and_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    model = fit_toxicity(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_scores(empty_df, model) == []
    assert collect_scores(make_documents(spark, [(1, "anything")]), model) == [
        (1, pytest.approx(0.1))
    ]
