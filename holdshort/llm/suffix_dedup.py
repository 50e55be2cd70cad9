"""Deduplicate byte substrings using a bucketed suffix array.

Suffixes are bucketed by the anchor of their first window, so suffixes with a common window-length
prefix land in the same bucket. Consecutive suffixes usually share a bucket and are shuffled together
as one short *piece* of text.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.llm.arrays import (
    Batches,
    ByteSequences,
    expand_runs,
    split_batches,
    take_with_columns,
    align_batches_to_groups,
)
from holdshort.llm.deep_shallow import sort_suffixes
from holdshort.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from holdshort.llm.repeats import (
    find_anchor_runs,
    remove_repeated_spans,
    find_repeated_windows,
    find_contiguous_ranges,
    suspect_regions,
)
from holdshort.llm.staging import salted_join, get_shuffle_partitions, stage, staged

_PIECE_BATCH_SIZE = 2**14
_SORT_BATCH_BYTES = 2**17


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, bucket_pieces: int = 1024
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `window`-byte substring that has an earlier occurrence.

    Occurrences are ordered by document id, then offset. Substrings are matched against the original
    input, may overlap and never cross document boundaries. Buckets with more than `bucket_pieces`
    pieces are split, which does not affect the result.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the `removed` spans of byte
    offsets, and `kept_bytes`, which is binary because a span may end inside a character. Nothing is
    removed from texts shorter than a window, including null and empty ones, and long texts are not
    truncated. Duplicate rows do not count as earlier occurrences of each other. Other columns are
    ignored, and empty input produces empty output.
    """
    if window < 1 or bucket_pieces < 1:
        raise ValueError(
            "A window needs at least one byte, and a bucket at least one piece"
        )
    texts = select_keyed_texts(docs)
    repeated_windows = _repeated_byte_windows(texts, window, bucket_pieces)
    deduplicated_df = remove_repeated_spans(
        texts, repeated_windows, ByteSequences, window
    )
    return deduplicated_df.withColumnsRenamed(
        {"length": "n_bytes", "kept": "kept_bytes"}
    )


@staged
def _repeated_byte_windows(
    texts: DataFrame, window: int, bucket_pieces: int
) -> DataFrame:
    gram, *longer_grams = sorted(
        {max(1, window // 3), max(1, window * 9 // 10), window}
    )
    regions = suspect_regions(texts, ByteSequences, window, gram)

    # A frequent phrase anchors many distinct pieces, causing skew. Split oversized buckets using
    # longer anchors, up to the full window, which leaves one piece per bucket.
    pieces = _pieces(regions, window, gram)
    finalized_pieces = []
    for gram in longer_grams:
        oversized_buckets = (
            pieces.groupBy("anchor").count().filter(F.col("count") > bucket_pieces)
        )
        oversized_buckets = stage(oversized_buckets, "crowded-buckets")
        if oversized_buckets.isEmpty():
            break
        pieces_with_counts = salted_join(
            pieces, oversized_buckets, ["anchor"], "count", [*DOC_KEY, "start"], "left"
        )
        finalized_pieces.append(
            pieces_with_counts.filter("count IS NULL").drop("count")
        )
        pieces = _pieces(pieces_with_counts.filter("count IS NOT NULL"), window, gram)

    first_occurrences = _find_first_suffixes(
        reduce(DataFrame.unionByName, finalized_pieces, pieces), window
    )
    return find_repeated_windows(regions, first_occurrences)


@staged
def _pieces(regions: DataFrame, window: int, gram: int) -> DataFrame:
    """Split regions into single-anchor pieces and deduplicate, keeping the earliest occurrence."""

    def split_regions(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sequences = ByteSequences(batch["text"])
            runs = find_anchor_runs(sequences, window, gram)
            offset_shift = batch["start"].to_numpy() - sequences.bounds[:-1]
            for batch_start in range(0, len(runs.row), _PIECE_BATCH_SIZE):
                row, start, stop, anchor = (
                    column[batch_start : batch_start + _PIECE_BATCH_SIZE]
                    for column in runs
                )
                text = sequences.excerpts(start, stop + window - 1)
                yield take_with_columns(
                    batch.select(DOC_KEY),
                    row,
                    start=start + offset_shift[row],
                    anchor=anchor,
                    text=text,
                )

    return (
        regions.mapInArrow(
            split_regions, f"{DOC_KEY_SCHEMA}, start long, anchor long, text binary"
        )
        .groupBy("anchor", "text")
        .agg(F.min(F.struct(*DOC_KEY, "start")).alias("earliest"))
        .select("anchor", "text", "earliest.*")
    )


def _find_first_suffixes(pieces: DataFrame, window: int) -> DataFrame:
    """Return ranges of suffixes that differ from their suffix-array predecessor within a window."""

    def find_first_occurrences(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(
            split_batches(batches, _SORT_BATCH_BYTES), "anchor"
        ):
            sequences = ByteSequences(batch["text"])
            row, offsets = expand_runs(np.diff(sequences.bounds) - window + 1)
            bucket = batch["anchor"].to_numpy()[row]
            suffix_order, differs_from_previous = sort_suffixes(
                sequences.data, sequences.bounds[row] + offsets, bucket, window
            )
            is_first = np.empty(len(row), bool)
            is_first[suffix_order] = differs_from_previous
            first, last = find_contiguous_ranges(is_first, row)
            offsets += batch["start"].to_numpy()[row]
            yield take_with_columns(
                batch.select(DOC_KEY),
                row[first],
                start=offsets[first],
                stop=offsets[last] + 1,
            )

    return (
        pieces.repartition(get_shuffle_partitions(pieces), "anchor")
        .sortWithinPartitions("anchor", *DOC_KEY, "start")
        .mapInArrow(find_first_occurrences, f"{DOC_KEY_SCHEMA}, start long, stop long")
    )
