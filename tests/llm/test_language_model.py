import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdshort.llm.language_model import score_texts
from tests.llm.corpora import make_documents, with_conflicting_columns

END, START = b"the end", b"the start"


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def extract_ngrams(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    padded = [START, START, *tokens(text)]
    return [
        [tuple(padded[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(padded) + 1)
    ]


def count(texts) -> Counter:
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def estimates(text, counts: Counter, vocab_size: int):
    for token_ngrams in extract_ngrams(text):
        context_counts = [counts[(*ngram[:-1], None)] for ngram in token_ngrams]
        buckets = [
            (n, context_count.bit_length())
            for n, context_count in enumerate(context_counts, 1)
            if context_count
        ]
        probs = [
            counts[ngram] / max(context_count, 1)
            for ngram, context_count in zip(token_ngrams, context_counts)
        ]
        yield max(buckets, default=(0, 0)), [1 / vocab_size, *probs]


def brute_force(train_texts: list, texts: list) -> list[float]:
    """Score texts token by token using deleted interpolation, without pooling."""
    counts = count(train_texts)
    vocab_size = len({token for text in train_texts for token in tokens(text)}) + 1
    leave_one_out_probs = defaultdict(list)
    for text in train_texts:
        for bucket, probs in estimates(text, counts - count([text]), vocab_size):
            leave_one_out_probs[bucket].append(probs)

    weights = {}
    estimates_by_text = [list(estimates(text, counts, vocab_size)) for text in texts]
    for bucket in {
        bucket for text_estimates in estimates_by_text for bucket, _ in text_estimates
    }:
        prior = np.arange(4) <= bucket[0]
        weights[bucket] = prior / prior.sum()
        for _ in range(200):
            joint = np.reshape(leave_one_out_probs[bucket], (-1, 4)) * weights[bucket]
            expected_counts = prior + (joint / joint.sum(axis=1, keepdims=True)).sum(
                axis=0
            )
            weights[bucket] = expected_counts / expected_counts.sum()
    return [
        sum(math.log10(weights[bucket] @ probs) for bucket, probs in text_estimates)
        for text_estimates in estimates_by_text
    ]


def generate_text(rng: random.Random, length: int) -> str:
    """Generate synthetic text in which each word is usually determined by the previous two."""
    word_ids = [0, 0]
    for _ in range(length):
        likely_id = (3 * word_ids[-1] + word_ids[-2] + 1) % 12
        word_ids.append(
            likely_id if rng.random() < 0.7 else int(rng.paretovariate(0.7))
        )
    return " ".join(rng.choice("wW") + f"É{word_id}" for word_id in word_ids[2:])


def test_scores_match_brute_force(spark):
    rng = random.Random(0)
    rows = [(n, generate_text(rng, rng.randrange(120))) for n in range(90)]
    rows += [
        (100, None),
        (101, ""),
        (106, generate_text(rng, 20_000)),
        (111, "one\u00a0word"),
    ]
    rows += [rows[0], (None, "wÉ1")]
    train_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 5 != 1
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    result = score_texts(docs, F.col("doc_id") % 5 == 1, block_bytes=4_000).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )

    texts = dict(rows)
    counts = Counter(token for text in train_texts for token in tokens(text))
    expected = dict(zip(texts, brute_force(train_texts, list(texts.values()))))
    for row in result:
        doc_tokens = tokens(texts[row.doc_id])
        unigram_probs = [
            (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            for token in doc_tokens
        ]
        assert row.held_out == (row.doc_id is None or row.doc_id % 5 == 1)
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(map(math.log10, unigram_probs)), rel=1e-12
        )
        assert row.score == pytest.approx(expected[row.doc_id], rel=0.01, abs=0.1)
    held_out = [row for row in result if row.held_out]
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )


def test_scores_are_unchanged_by_multi_tier_sharding(spark):
    rng = random.Random(1)
    docs = make_documents(spark, [(n, generate_text(rng, 60)) for n in range(40)])
    default_scores, sharded_scores = (
        sorted(score_texts(docs, F.col("doc_id") % 5 == 1, **options).collect())
        for options in ({}, {"block_bytes": 500, "shard_tokens": 8, "fan_in": 8})
    )
    assert np.array(sharded_scores) == pytest.approx(np.array(default_scores))


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["", "", "", "", "", "a", "a", "", "a a", "", "a"]
    texts = [[]]
    for text in texts:
        texts += [[*text, word] for word in ("a", "unknown") if len(text) < 10]
    rows = [
        *((0, text) for text in train_texts),
        *((1, " ".join(text)) for text in texts),
    ]
    scored_rows = (
        score_texts(make_documents(spark, rows), F.col("doc_id") == 1)
        .filter("held_out")
        .collect()
    )
    assert 0.999 < sum(10**row.score for row in scored_rows) <= 1


def test_scores_are_zero_without_training_rows(spark):
    result = score_texts(make_documents(spark, [(1, "a b")]), F.lit(True), order=2)
    assert result.collect() == [(1, True, 3, 0, 0, 0.0, 0.0)]


def test_empty_input_returns_no_rows(spark):
    assert score_texts(make_documents(spark, []), F.lit(False)).count() == 0
