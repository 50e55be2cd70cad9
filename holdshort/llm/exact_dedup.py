"""Find exact duplicates with composable polynomial fingerprints and verify them byte for byte.

A fingerprint is the sum of (byte + 1) * HASH_BASE ** position, modulo each of two primes. A chunk
starting at `offset` contributes its own fingerprint times HASH_BASE ** offset, so the chunks of a
large document can be hashed by separate tasks and then summed.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.llm.arrays import Batches, split_batches
from holdshort.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    annotate_documents,
    decode_doc_id,
    select_keyed_texts,
    apply_dedup_decisions,
    join_texts,
)
from holdshort.llm.staging import salted_join, stage, staged

CHUNK_BYTES = 2**16
HASH_BASE = 1_000_003
HASH_PRIMES = (2**31 - 1, 2**31 - 19)

_FINGERPRINT_KEY = ["n_bytes", "fingerprint"]


def mark_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = HASH_PRIMES
) -> DataFrame:
    """Add `keep_id` (the largest id with the same text), `group_size` and `kept` to every row.

    Texts of any length are compared byte for byte, so `chunk_bytes` and `primes` do not affect the
    result. Primes must be below 2 ** 31. A null text equals an empty one, and a null id sorts
    before all others. Rows with the same id and text are all counted and get the same result;
    `drop_exact_duplicates` keeps one of them. Existing columns with the output names are
    overwritten. Empty input produces empty output.
    """
    decisions = _verdicts(select_keyed_texts(docs), chunk_bytes, primes).drop("n_rows")
    is_singleton = F.col("kept").isNull()
    return annotate_documents(docs, decisions).withColumns(
        {
            "keep_id": F.when(is_singleton, F.col("doc_id")).otherwise(
                F.col("keep_id")
            ),
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": is_singleton | F.col("kept"),
        }
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Keep exactly one row per distinct text, choosing the largest id and retaining all columns."""
    return apply_dedup_decisions(
        docs, _verdicts(select_keyed_texts(docs), chunk_bytes, HASH_PRIMES)
    )


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int, primes: Sequence[int]
) -> DataFrame:
    """Compute `n_bytes`, `fingerprint` and `n_rows` per document in `select_keyed_texts` output."""
    if not 0 < chunk_bytes <= 2**24 or max(primes) >= 2**31:
        raise ValueError("Chunks must have 1 to 2**24 bytes and primes be below 2**31")
    term_cols = [f"term_{i}" for i in range(len(primes))]

    def hash_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        power_tables = [_modular_powers(chunk_bytes, prime) for prime in primes]
        for batch in split_batches(batches):
            chunks = [
                np.frombuffer(text, np.uint8) for text in batch["text"].to_pylist()
            ]
            chunks = [chunk.astype(np.int64) + 1 for chunk in chunks]
            hashed_batch = batch.drop_columns("text")
            for name, prime, powers in zip(term_cols, primes, power_tables):
                hashes = [
                    int(chunk @ powers[: len(chunk)])
                    * pow(HASH_BASE, offset, prime)
                    % prime
                    for chunk, offset in zip(chunks, batch["offset"].to_pylist())
                ]
                hashed_batch = hashed_batch.append_column(
                    name, pa.array(hashes, pa.int64())
                )
            yield hashed_batch

    is_long = F.length("text") > chunk_bytes
    long_text_chunks = _split_into_chunks(
        texts.filter(is_long), chunk_bytes
    ).repartition(*DOC_KEY, "offset")
    schema = f"{DOC_KEY_SCHEMA}, n_bytes int, offset int, " + ", ".join(
        f"{t} long" for t in term_cols
    )
    return (
        _split_into_chunks(texts.filter(~is_long), chunk_bytes)
        .union(long_text_chunks)
        .mapInArrow(hash_chunks, schema)
        .groupBy(*DOC_KEY, "n_bytes", "offset", *term_cols)
        .agg(F.count("*").alias("n_rows"))
        .groupBy(*DOC_KEY, "n_bytes", "n_rows")
        .agg(
            F.array(*(F.sum(t) % prime for t, prime in zip(term_cols, primes))).alias(
                "fingerprint"
            )
        )
    )


@staged
def _verdicts(texts: DataFrame, chunk_bytes: int, primes: Sequence[int]) -> DataFrame:
    """Return a dedup decision for each document whose fingerprint occurs in multiple rows.

    The document with the largest key represents each fingerprint, and documents equal to it are
    resolved. Hash collisions are retried in the next iteration with a new representative.
    """
    pending = stage(compute_fingerprints(texts, chunk_bytes, primes), "fingerprints")
    resolved = []
    while not resolved or not pending.isEmpty():
        comparisons = _compare_with_leaders(texts, pending, chunk_bytes)
        resolved.append(
            comparisons.filter("equal").select(*DOC_KEY, "n_rows", "leader")
        )
        pending = comparisons.filter("NOT equal").select(*pending.columns)

    members = reduce(DataFrame.union, resolved)
    group_sizes = stage(
        members.groupBy("leader").agg(F.sum("n_rows").alias("group_size")),
        "group-sizes",
    )
    return salted_join(members, group_sizes, ["leader"], "group_size", DOC_KEY).select(
        *DOC_KEY,
        "n_rows",
        decode_doc_id("leader.doc").alias("keep_id"),
        "group_size",
        (F.struct(*DOC_KEY) == F.col("leader")).alias("kept"),
    )


@staged
def _compare_with_leaders(
    texts: DataFrame, pending: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Compare each document to its representative by chunk, so no task needs both full texts."""
    groups = pending.groupBy(*_FINGERPRINT_KEY).agg(
        F.max(F.struct(*DOC_KEY)).alias("leader"), F.sum("n_rows").alias("suspects")
    )
    groups = stage(groups.filter("suspects > 1"), "shared-fingerprints")
    candidates = stage(
        salted_join(pending, groups, _FINGERPRINT_KEY, "suspects", DOC_KEY), "suspects"
    )
    chunks = stage(
        _split_into_chunks(join_texts(candidates, texts), chunk_bytes), "suspect-chunks"
    )
    expected_chunks = (
        chunks.filter(F.struct(*DOC_KEY) == F.col("leader"))
        .select("leader", "offset", "suspects", F.col("text").alias("expected"))
        .dropDuplicates(["leader", "offset"])
    )
    return (
        salted_join(
            chunks,
            stage(expected_chunks, "leader-chunks"),
            ["leader", "offset"],
            "suspects",
            DOC_KEY,
        )
        .groupBy(*pending.columns, "leader")
        .agg(F.bool_and(F.col("text") == F.col("expected")).alias("equal"))
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per chunk with its `offset` and `text`. Empty text yields one empty chunk."""
    last_byte = F.greatest(F.col("n_bytes") - 1, F.lit(0))
    chunks = F.transform(
        F.sequence(F.lit(0), last_byte, F.lit(chunk_bytes)),
        lambda offset: F.struct(offset, F.substring("text", offset + 1, chunk_bytes)),
    )
    with_length = texts.withColumn("n_bytes", F.length("text"))
    return with_length.select(
        *with_length.drop("text").columns, F.inline(chunks).alias("offset", "text")
    )


def _modular_powers(count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(HASH_BASE, len(powers), prime) % prime]
        )
    return powers
