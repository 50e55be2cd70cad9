"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform estimate and the maximum-likelihood estimates of
each order. Weights are bucketed by the length and frequency of the longest observed context. They
are fitted by expectation-maximisation, leaving each training document out of the counts in turn.

Counts stay distributed. Texts are stored as *blocks* of tokens. Each block sends its distinct
n-grams and their local counts through the sharded aggregation tree in `tallies` and receives the
corpus totals. This bounds the entries a task processes for any one n-gram, regardless of skew.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.llm.arrays import (
    Batches,
    WordSequences,
    combine_hashes,
    split_batches,
    sizes_to_offsets,
    run_bounds,
)
from holdshort.llm.documents import text_or_empty
from holdshort.llm.staging import (
    get_shuffle_partitions,
    stage,
    staged,
    total,
    transient_shuffles,
)
from holdshort.llm.tallies import (
    REQUEST_SCHEMA,
    AggregationTier,
    plan_tiers,
    replies_to,
    unpack_totals,
)
from holdshort.session import temporary_defaults

_START, _END = np.uint64(1), np.uint64(2)
# Counts and estimates are quantized on a log scale with fewer than this many levels.
_QUANTIZATION_LEVELS = 64
_EM_ROUNDS, _EM_TOLERANCE = 200, 1e-5
# Most counts are small, which only a codec with entropy coding can exploit.
_COUNT_STORAGE_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
_BLOCK_SCHEMA = (
    "doc_id array<long>, held_out array<boolean>, n_tokens array<long>, words binary, "
    "tokens binary, size long, train_docs long, train_tokens long"
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@staged
def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    block_bytes: int = 2**21,
    shard_tokens: int = 2**20,
    fan_in: int = 2**14,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score all rows.

    Tokens are the ASCII-lowercased words followed by one end token. All out-of-vocabulary words
    share one extra vocabulary entry. Each output row has `doc_id`, `held_out`, `n_tokens`,
    `n_known`, the corpus-wide `train_tokens` count, and two log10 probabilities of the full text:
    `base_score` from unigram counts with add-half smoothing, and `score` from the model.

    A null or empty text has only the end token, and a null `held_out` is treated as true. Ids,
    including nulls, are passed through; duplicate rows are each counted and returned. Both scores
    are 0 if there are no training rows. Other columns are ignored, and empty input produces empty
    output. `block_bytes`, `shard_tokens` and `fan_in` only limit task memory, although a text
    longer than `block_bytes` is kept whole in its own block.
    """
    if not 1 <= order <= 4:
        raise ValueError("The order must be from 1 to 4")
    blocks = stage(_build_token_blocks(docs, held_out, block_bytes), "token-blocks")
    sums = blocks.agg(
        F.count("*"), *map(F.sum, ["size", "train_docs", "train_tokens"])
    ).first()
    n_blocks, total_tokens, train_docs, train_tokens = (value or 0 for value in sums)
    n_shards = max(get_shuffle_partitions(docs), math.ceil(total_tokens / shard_tokens))
    tiers = plan_tiers(n_blocks, n_shards, fan_in)

    with temporary_defaults(docs.sparkSession, _COUNT_STORAGE_CONF):
        counts = _count_corpus_ngrams(blocks, 1, tiers)
        vocab_size = total(counts, "n_counted") + 1
        for length in range(2, order + 1):
            counts = counts.union(_count_corpus_ngrams(blocks, length, tiers))

    def map_blocks(
        func: Callable[[TokenBlock, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        def process_block(block_table: pa.Table, replies: pa.Table) -> pa.Table:
            block = TokenBlock(block_table.to_pylist()[0])
            corpus_counts = []
            for length in range(1, order + 1):
                totals = unpack_totals(
                    replies.filter(pc.equal(replies["length"], length))
                )
                corpus_counts.append(
                    totals.astype(np.float64)[block.distinct(length)[1]]
                )
            return func(block, corpus_counts)

        return (
            blocks.groupBy("block")
            .cogroup(counts.groupBy("sender"))
            .applyInArrow(process_block, schema)
        )

    def build_leave_one_out_histogram(
        block: TokenBlock, corpus_counts: list[np.ndarray]
    ) -> pa.Table:
        other_counts = [
            count - block.own_counts(length)
            for length, count in enumerate(corpus_counts, 1)
        ]
        other_tokens = train_tokens - np.repeat(block.lengths, block.lengths)
        bucket, estimates = block.estimates(
            other_counts, other_tokens, train_docs - 1, vocab_size
        )
        return _build_histogram(bucket[block.training], estimates[:, block.training])

    def score_block(block: TokenBlock, corpus_counts: list[np.ndarray]) -> pa.Table:
        bucket, estimates = block.estimates(
            corpus_counts, train_tokens, train_docs, vocab_size
        )
        unigram_probs = (corpus_counts[0] + 0.5) / (train_tokens + 0.5 * vocab_size)
        interpolated_probs = np.einsum("ij,ji->i", weights[bucket], estimates)
        scores = {
            "n_known": block.per_text((corpus_counts[0] > 0).astype(np.int64)),
            "train_tokens": np.full(len(block.lengths), train_tokens),
            "base_score": block.per_text(np.log10(unigram_probs)),
            "score": block.per_text(np.log10(interpolated_probs)),
        }
        return pa.table(block.rows | scores)

    sum_cols = ["n", *(f"sum_{length}" for length in range(order + 1))]
    histogram = map_blocks(
        build_leave_one_out_histogram,
        "cell long, bucket long, " + ", ".join(f"{name} double" for name in sum_cols),
    )
    with transient_shuffles(docs.sparkSession):
        histogram = (
            histogram.groupBy("cell", "bucket").sum(*sum_cols).toArrow().sort_by("cell")
        )
    _, bucket, token_counts, *sums = (column.to_numpy() for column in histogram.columns)
    weights = fit_mixture_weights(bucket, np.array(sums) / token_counts, token_counts)
    return map_blocks(score_block, _SCORE_SCHEMA)


def fit_mixture_weights(
    bucket: np.ndarray, estimates: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit per-bucket weights that maximise held-out likelihood, using expectation-maximisation.

    Column `i` of `estimates` represents `token_counts[i]` tokens. Each estimate whose context was
    observed in a bucket gets a pseudocount of 1 to keep its weight positive; the rest get weight 0.
    """
    longest_context = (
        np.arange(len(estimates) * _QUANTIZATION_LEVELS) // _QUANTIZATION_LEVELS
    )
    prior = (np.arange(len(estimates)) <= longest_context[:, None]).astype(np.float64)
    weights = prior / prior.sum(axis=1, keepdims=True)
    for _ in range(_EM_ROUNDS):
        joint = weights[bucket].T * estimates
        expected_counts = joint * (token_counts / joint.sum(axis=0))
        bucket_counts = prior + np.stack(
            [np.bincount(bucket, row, len(prior)) for row in expected_counts], axis=1
        )
        prev_weights = weights
        weights = bucket_counts / bucket_counts.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


class TokenBlock:
    """A batch of complete texts, with tokens stored as indices into sorted distinct word hashes."""

    def __init__(self, record: dict):
        self.lengths = np.array(record["n_tokens"])
        self.rows = {
            "doc_id": pa.array(record["doc_id"], pa.int64()),
            "held_out": record["held_out"],
            "n_tokens": self.lengths,
        }
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        self.training = ~np.repeat(record["held_out"], self.lengths)
        self.words = _decompress_integers(record["words"])
        self.tokens = _decompress_integers(record["tokens"]).view(np.int64)
        self._distinct = {1: (self.words, self.tokens)}

    def grams(self, length: int) -> np.ndarray:
        """Hash the n-gram ending at each token, left-padding each text with start tokens."""
        ngram_hashes = word_hashes = self.words[self.tokens]
        for _ in range(length - 1):
            ngram_hashes = combine_hashes(
                self._previous(ngram_hashes, _START), word_hashes
            )
        return ngram_hashes

    def distinct(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams and the index of the one ending at each token."""
        if length not in self._distinct:
            self._distinct[length] = np.unique(self.grams(length), return_inverse=True)
        return self._distinct[length]

    def own_counts(self, length: int) -> np.ndarray:
        """Return the within-text count of the n-gram ending at each token.

        Sorting by n-gram and then by position makes the occurrences within a text contiguous.
        """
        sorted_keys = np.sort(
            self.distinct(length)[1] << 32 | np.arange(len(self.tokens))
        )
        positions = sorted_keys & (2**32 - 1)
        text_starts = np.repeat(self.starts, self.lengths)[positions]
        run_lengths = np.diff(run_bounds(sorted_keys - positions + text_starts))
        counts = np.empty_like(positions)
        counts[positions] = np.repeat(run_lengths, run_lengths)
        return counts

    def estimates(
        self,
        counts: list[np.ndarray],
        n_tokens: np.ndarray | int,
        n_texts: int,
        vocab_size: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and probability estimates, from uniform to the highest order.

        A context is the (n-1)-gram ending at the previous token, so its count is already available.
        """
        context_counts = [
            n_tokens,
            *(self._previous(count, n_texts) for count in counts[:-1]),
        ]
        bucket = np.zeros(len(self.tokens), np.int64)
        estimates = np.full((len(counts) + 1, len(bucket)), 1 / vocab_size)
        for length, (count, context_count) in enumerate(zip(counts, context_counts), 1):
            estimates[length] = count / np.maximum(context_count, 1)
            bucket = np.where(
                context_count > 0,
                length * _QUANTIZATION_LEVELS + np.frexp(context_count)[1],
                bucket,
            )
        return bucket, estimates

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def _previous(self, values: np.ndarray, start_value) -> np.ndarray:
        previous = np.roll(values, 1)
        previous[self.starts] = start_value
        return previous


def _build_token_blocks(
    docs: DataFrame, held_out: Column, block_bytes: int
) -> DataFrame:
    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, block_bytes):
            words = WordSequences(pc.ascii_lower(batch["text"]))
            hashes = np.insert(words.hashes(), words.bounds[1:], _END)
            vocab, tokens = np.unique(hashes, return_inverse=True)
            lengths = np.diff(words.bounds) + 1
            train_lengths = lengths[~batch["held_out"].to_numpy(zero_copy_only=False)]
            doc_columns = {name: batch[name] for name in ("doc_id", "held_out")} | {
                "n_tokens": lengths
            }
            block = {
                "words": _compress_integers(vocab),
                "tokens": _compress_integers(tokens),
                "size": len(tokens),
                "train_docs": len(train_lengths),
                "train_tokens": train_lengths.sum(),
            }
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(batch)], doc_columns[name])
                for name in doc_columns
            }
            yield pa.record_batch(
                list_columns | {name: [value] for name, value in block.items()}
            )

    held_out = F.coalesce(held_out, F.lit(True))
    texts = docs.select(F.col("doc_id").cast("long"), held_out, text_or_empty())
    blocks = texts.toDF("doc_id", "held_out", "text").mapInArrow(
        tokenize, _BLOCK_SCHEMA
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _count_corpus_ngrams(
    blocks: DataFrame, length: int, tiers: list[AggregationTier]
) -> DataFrame:
    """Return aggregation replies with the training counts of each block's distinct n-grams."""

    def build_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for record in (row for batch in batches for row in batch.to_pylist()):
            block = TokenBlock(record)
            block_id = record["block"]
            ngrams, indices = block.distinct(length)
            counts = np.bincount(indices[block.training], minlength=len(ngrams))
            yield tiers[0].requests(block_id, block_id, ngrams, counts)

    return replies_to(
        blocks.mapInArrow(build_requests, REQUEST_SCHEMA), tiers
    ).withColumn("length", F.lit(length))


def _build_histogram(bucket: np.ndarray, estimates: np.ndarray) -> pa.Table:
    """Bin tokens that share a bucket and whose estimates agree within a factor of four.

    The number of bins grows only logarithmically with corpus size, and every token is counted.
    """
    bin_ids = bucket
    for estimate in estimates[1:]:
        bin_ids = bin_ids * _QUANTIZATION_LEVELS + np.where(
            estimate > 0, (3 - np.frexp(estimate)[1]) // 2, 0
        )
    encoded = pc.dictionary_encode(bin_ids)
    bins = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    sums = {"n": np.bincount(indices).astype(np.float64)}
    for length, estimate in enumerate(estimates):
        sums[f"sum_{length}"] = np.bincount(indices, estimate).astype(np.float64)
    return pa.table(
        {"cell": bins, "bucket": bins // _QUANTIZATION_LEVELS ** (len(estimates) - 1)}
        | sums
    )


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers after grouping their bytes by significance (byte shuffle)."""
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress_integers(compressed: bytes) -> np.ndarray:
    byte_planes = pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8], "little"), "zstd"
    )
    return (
        np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
    )
