"""Score toxicity with FTRL-proximal logistic regression (McMahan et al., 2013).

Features are binary indicators for the 64-bit hashes of a text's unigrams, bigrams and skip-grams.
Online training runs on shards of the examples in parallel, and their states are averaged after each
epoch. L1 regularization makes the model sparse, and only nonzero weights are broadcast for scoring.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.llm.arrays import (
    Batches,
    WordSequences,
    combine_hashes,
    expand_runs,
    split_batches,
    mix64,
)
from holdshort.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from holdshort.llm.staging import get_shuffle_partitions, stage, transient_shuffles
from holdshort.sources.folders import scratch_scope

# Word offsets for each feature type: unigram, bigram and one-word skip-gram.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))

_WORD_BYTE_MASK = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_PRIOR_EXAMPLES = 10
_BIAS_VALUE = 3.0
_PAGE_SIZE = 2**14
_FILTER_BITS = 22


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters and training size limits.

    `alpha` and `beta` set the per-coordinate learning rates; `l1` and `l2` are per-epoch penalties.
    Training uses at most `max_examples` labelled documents, sampled by id hash, and at most
    `max_features` features, selected by document frequency in toxic examples. These two limits
    bound all data that is collected or broadcast.
    """

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.0
    epochs: int = 4
    shard_examples: int = 4_000
    max_examples: int = 200_000
    max_features: int = 2**18


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over sorted `features`: log-odds are `bias` plus the matching `weights`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the full text's toxicity probability, using only the bias if null or empty."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.features, self.weights)
        )
        bias = self.bias

        @F.arrow_udf("double")
        def probability(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            features, weights = broadcast_model.value
            lookup_features = _make_feature_lookup(features)
            for column in columns:
                weight_sums = [np.empty(0)]
                for batch in split_batches([pa.record_batch({"text": column})]):
                    row, index = lookup_features(batch["text"])
                    weight_sums.append(np.bincount(row, weights[index], len(batch)))
                yield pa.array(_sigmoid(bias + np.concatenate(weight_sums)))

        return probability(F.coalesce(text.cast("string"), F.lit("")))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Train a classifier on `docs`, using the `doc_id` and `toxic` columns of `labels`.

    Features come from the text only; other columns are ignored. Labels other than 0 or 1, or with a
    null or unknown id, are dropped. Rows are deduplicated, and conflicting labels resolve to toxic
    (1). If either class is missing, the model always predicts (toxic + 0.1) / (examples + 1).
    """
    spark = docs.sparkSession
    with scratch_scope(), transient_shuffles(spark):
        sampled_labels = F.broadcast(_sample_labels(labels, settings.max_examples))
        texts = select_keyed_texts(docs).join(sampled_labels, "doc")
        features = _select_frequent_features(
            texts.filter("toxic = 1").distinct(), settings.max_features
        )
        examples = stage(
            _encode_examples(texts, features).dropDuplicates(DOC_KEY),
            "toxicity-examples",
        )
        n_examples, n_toxic = examples.selectExpr(
            "count(*)", "count_if(toxic = 1)"
        ).collect()[0]
        if n_toxic in (0, n_examples):
            log_odds = math.log((n_toxic + 0.1) / (n_examples - n_toxic + 0.9))
            return ToxicityModel(features[:0], np.empty(0), log_odds)

        n_shards = math.ceil(n_examples / settings.shard_examples)
        examples = examples.withColumn("turn", F.xxhash64(*DOC_KEY))
        examples = examples.withColumn("shard", F.pmod("turn", F.lit(n_shards)))
        values = _compute_log_count_ratios(examples, len(features) + 1)
        state = np.zeros((2, len(values)))
        for epoch in range(1, settings.epochs + 1):
            state = (
                state
                + _compute_epoch_updates(examples, state, values, epoch, settings)
                / n_shards
            )

    *weights, bias = (
        compute_proximal_weights(*state, settings.epochs, settings) * values
    )
    nonzero_indexes = np.flatnonzero(weights)
    return ToxicityModel(
        features[nonzero_indexes], np.array(weights)[nonzero_indexes], float(bias)
    )


def compute_proximal_weights(
    z: np.ndarray, n: np.ndarray, epoch: int, settings: FtrlSettings
) -> np.ndarray:
    """Compute weights from the FTRL state. They are exactly 0 where `z` is within the L1 penalty."""
    inverse_rate = (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2 * epoch
    return -np.sign(z) * np.maximum(np.abs(z) - settings.l1 * epoch, 0) / inverse_rate


def train_ftrl_epoch(
    state: np.ndarray,
    examples: Iterable[tuple[np.ndarray, int]],
    values: np.ndarray,
    epoch: int,
    settings: FtrlSettings,
) -> np.ndarray:
    """Run one online pass over (feature indexes, label) examples and return the updated state.

    The state has two rows: `z`, the adjusted gradient sums, and `n`, the sums of squared gradients.
    """
    z, n = state = state.copy()
    for indexes, label in examples:
        x, old_n = values[indexes], n[indexes]
        weights = compute_proximal_weights(z[indexes], old_n, epoch, settings)
        gradient = (_sigmoid(weights @ x) - label) * x
        n[indexes] = new_n = old_n + gradient**2
        z[indexes] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha * weights
        )
    return state


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and case-insensitive hash of each `NGRAM_OFFSETS` n-gram occurrence."""
    words = WordSequences(pc.utf8_lower(texts.cast(pa.large_string())), _WORD_BYTE_MASK)
    hashes, (row, _) = words.hashes(), expand_runs(np.diff(words.bounds))
    rows, features = [], []
    for offsets in NGRAM_OFFSETS:
        count = max(0, len(row) - offsets[-1])
        feature = hashes[:count]
        for offset in offsets[1:]:
            feature = combine_hashes(
                feature + np.uint64(offset), hashes[offset : offset + count]
            )
        is_same_row = row[:count] == row[offsets[-1] :]
        rows.append(row[:count][is_same_row])
        features.append(feature[is_same_row])
    return np.concatenate(rows), np.concatenate(features).view(np.int64)


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy(F.col("doc_id").cast("long").alias("doc"))
    valid_labels = valid_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    # Prefilter by hash so the single task that applies the limit gets only about 2 * limit rows.
    bucket = F.pmod(F.xxhash64("doc"), F.lit(max(1, valid_labels.count())))
    return stage(
        valid_labels.filter(bucket < 2 * limit).orderBy(bucket, "doc").limit(limit),
        "toxicity-labels",
    )


def _select_frequent_features(toxic_df: DataFrame, limit: int) -> np.ndarray:
    """Return sorted features seen in at least two toxic texts, raising the cutoff to fit `limit`."""

    def extract_distinct_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row, feature = extract_hashed_features(batch["text"])
            _, first_indexes = np.unique(
                mix64(row.view(np.uint64)) + feature.view(np.uint64), True
            )
            yield pa.record_batch({"feature": feature[first_indexes]})

    by_feature = (
        toxic_df.select("text")
        .mapInArrow(extract_distinct_features, "feature long")
        .groupBy("feature")
    )
    bucketed = (
        by_feature.count()
        .filter("count > 1")
        .withColumn("grade", F.floor(8 * F.log2("count")))
    )
    bucketed = stage(bucketed, "toxicity-features")
    min_bucket = 0
    for bucket, n_features in sorted(
        bucketed.groupBy("grade").count().collect(), reverse=True
    ):
        limit -= n_features
        if limit < 0:
            min_bucket = bucket + 1
            break
    selected = bucketed.filter(F.col("grade") >= min_bucket).select("feature")
    return np.sort(selected.toArrow()["feature"].to_numpy())


def _make_feature_lookup(
    features: np.ndarray,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps texts to sorted, distinct (row, index into `features`) pairs."""
    mask = 2**_FILTER_BITS - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[features & mask] = True

    def lookup_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        row, feature = extract_hashed_features(texts)
        candidates = np.flatnonzero(prefilter[feature & mask])
        index = np.searchsorted(features[:-1], feature[candidates])
        pairs = np.sort(
            (row[candidates] << 32 | index)[features[index] == feature[candidates]]
        )
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)

    return lookup_features


def _encode_examples(texts: DataFrame, features: np.ndarray) -> DataFrame:
    broadcast_features = texts.sparkSession.sparkContext.broadcast(features)

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        lookup_features = _make_feature_lookup(broadcast_features.value)
        for batch in split_batches(batches):
            row, index = lookup_features(batch["text"])
            offsets = np.searchsorted(row, np.arange(len(batch) + 1))
            indexes = pa.ListArray.from_arrays(
                offsets.astype(np.int32), index.astype(np.int32)
            )
            yield batch.select([*DOC_KEY, "toxic"]).append_column("indexes", indexes)

    return texts.mapInArrow(encode, f"{DOC_KEY_SCHEMA}, toxic int, indexes array<int>")


def _compute_log_count_ratios(examples: DataFrame, size: int) -> np.ndarray:
    """Compute each feature's toxic-to-clean log-count ratio, used as its value when present.

    This downweights words common to both classes (Wang and Manning, 2012). The last element is the
    bias term.
    """

    def count_by_class(shard: Iterable[tuple[np.ndarray, int]]) -> np.ndarray:
        counts = np.zeros((2, size))
        for indexes, label in shard:
            counts[label, indexes] += 1
        return counts

    counts = _sum_over_shards(examples, count_by_class)
    class_sizes = counts[:, -1:]
    log_p_clean, log_p_toxic = np.log(
        counts / class_sizes + _PRIOR_EXAMPLES / class_sizes.sum()
    )
    return np.append((log_p_toxic - log_p_clean)[:-1], _BIAS_VALUE)


def _compute_epoch_updates(
    examples: DataFrame,
    state: np.ndarray,
    values: np.ndarray,
    epoch: int,
    settings: FtrlSettings,
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast((state, values))

    def compute_update(shard: Iterable[tuple[np.ndarray, int]]) -> np.ndarray:
        initial_state, values = broadcast_state.value
        return (
            train_ftrl_epoch(initial_state, shard, values, epoch, settings)
            - initial_state
        )

    updates = _sum_over_shards(examples, compute_update)
    broadcast_state.unpersist()
    return updates


def _sum_over_shards(
    examples: DataFrame, shard_fn: Callable[[Iterable], np.ndarray]
) -> np.ndarray:
    """Apply `shard_fn` to each shard and sum the two-row results page by page on the executors."""

    def compute_pages(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        indexes_with_bias = (
            np.append(row.values.to_numpy(), -1) for row in shard["indexes"]
        )
        flat = shard_fn(zip(indexes_with_bias, shard["toxic"].to_pylist())).ravel()
        pages = np.split(flat, range(_PAGE_SIZE, len(flat), _PAGE_SIZE))
        return pa.table({"page": range(len(pages)), "numbers": pages})

    def sum_page(page: pa.Table) -> pa.Table:
        totals = np.sort(np.stack(page["numbers"].to_numpy()), axis=0).sum(axis=0)
        return pa.table({"page": page["page"][:1], "numbers": [totals]})

    schema = "page long, numbers array<double>"
    shards = examples.repartition(get_shuffle_partitions(examples), "shard").groupBy(
        "shard"
    )
    sums = (
        shards.applyInArrow(compute_pages, schema)
        .groupBy("page")
        .applyInArrow(sum_page, schema)
    )
    return np.concatenate(sums.toArrow().sort_by("page")["numbers"].to_numpy()).reshape(
        2, -1
    )


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
