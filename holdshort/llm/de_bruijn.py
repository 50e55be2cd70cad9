"""Remove repeated word sequences by compacting their de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and each text is a
walk along these edges. Two edges belong to the same nonbranching path if every walk through one
also passes through the other. A passage therefore compacts to a few paths no matter how often it
is duplicated, and only those paths are looked up in the texts and compared.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.llm.arrays import (
    Batches,
    WordSequences,
    expand_runs,
    gram_hashes,
    split_batches,
    take_with_columns,
)
from holdshort.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from holdshort.llm.repeats import (
    remove_repeated_spans,
    find_repeated_windows,
    suspect_regions,
)
from holdshort.llm.staging import salted_join, stage, staged

_REGION_KEY = [*DOC_KEY, "start"]
_NO_EDGE = 0


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Windows are
    evaluated on the original input, may overlap and never span documents. Words are not normalized.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the `removed` spans of word
    positions, and `kept_text`, the remaining words joined by single spaces. Nothing is removed from
    texts shorter than a window, including null and empty ones, and long texts are not truncated.
    Identical rows do not count as earlier occurrences of each other. Extra columns are ignored,
    and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = select_keyed_texts(docs)
    return remove_repeated_spans(
        texts, _repeated_word_windows(texts, window), WordSequences, window
    ).select(
        "doc_id",
        F.col("length").alias("n_words"),
        "n_removed",
        "removed",
        F.col("kept").cast("string").alias("kept_text"),
    )


@staged
def _repeated_word_windows(texts: DataFrame, window: int) -> DataFrame:
    regions = suspect_regions(
        texts, WordSequences, window, gram=max(1, window * 2 // 5)
    )
    entries = _path_entries(walks(regions, window))
    passages = _hash_path_walks(regions.join(entries, _REGION_KEY), window)
    first_occurrences = passages.groupBy("digest").agg(
        F.min(F.struct(*DOC_KEY, "start", "stop")).alias("source")
    )
    return find_repeated_windows(regions, first_occurrences.select("source.*"))


def walks(regions: DataFrame, window: int) -> DataFrame:
    """Return one row per walk step: the region key, offset (`place`), `edge` and `next` edge."""

    def generate_steps(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = WordSequences(batch["text"])
            n_steps = np.diff(words.bounds) - window + 1
            row, offset = expand_runs(n_steps)
            edge = gram_hashes(words.hashes(), window)[words.bounds[row] + offset].view(
                np.int64
            )
            next_edge = np.where(offset + 1 < n_steps[row], np.roll(edge, -1), _NO_EDGE)
            yield take_with_columns(
                batch.select(_REGION_KEY), row, place=offset, edge=edge, next=next_edge
            )

    return regions.mapInArrow(
        generate_steps,
        f"{DOC_KEY_SCHEMA}, start long, place long, edge long, next long",
    )


@staged
def graph_edges(steps: DataFrame) -> DataFrame:
    """Return each `edge`, its traversal count (`walks`) and any unique successor (`only_exit`)."""
    unique_successor = F.when(F.min("next") == F.max("next"), F.min("next"))
    return steps.groupBy("edge").agg(
        F.count("*").alias("walks"), unique_successor.alias("only_exit")
    )


@staged
def path_heads(edges: DataFrame) -> DataFrame:
    """Compact the graph, keeping only the first `edge` of each nonbranching path.

    An edge is merged into a predecessor that always leads to it and has the same traversal count.
    """
    successors = edges.filter(F.col("only_exit") != _NO_EDGE).selectExpr(
        "only_exit AS edge", "walks"
    )
    return edges.join(successors.distinct(), ["edge", "walks"], "left_anti").select(
        "edge"
    )


@staged
def _path_entries(steps: DataFrame) -> DataFrame:
    """Collect the offsets at which each region enters a path as `entries`.

    Every edge of a heavily duplicated passage is a hot join key, not just its path head.
    """
    edges = graph_edges(steps)
    heads = path_heads(edges)
    salt_cols = [*_REGION_KEY, "place"]
    return (
        salted_join(
            steps, heads, ["edge"], "walks", salt_cols, "left_semi", counts=edges
        )
        .groupBy(*_REGION_KEY)
        .agg(F.sort_array(F.collect_set("place")).alias("entries"))
    )


def _hash_path_walks(regions: DataFrame, window: int) -> DataFrame:
    """Compute the SHA-256 digest of the words covered by each walk along a path.

    Walks match only if their digests do, so edge hash collisions cannot cause false removals.
    """

    def hash_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, starts, stops, digests = [], [], [], []
            for row, region in enumerate(batch.to_pylist()):
                words = region["text"].split()
                entries = region["entries"]
                for start, stop in zip(
                    entries, [*entries[1:], len(words) - window + 1]
                ):
                    passage = b" ".join(words[start : stop + window - 1])
                    rows.append(row)
                    starts.append(region["start"] + start)
                    stops.append(region["start"] + stop)
                    digests.append(hashlib.sha256(passage).digest())
            yield take_with_columns(
                batch.select(DOC_KEY), rows, start=starts, stop=stops, digest=digests
            )

    return regions.mapInArrow(
        hash_passages, f"{DOC_KEY_SCHEMA}, start long, stop long, digest binary"
    )
