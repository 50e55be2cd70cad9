"""Candidate detection and span removal, shared by word-level and byte-level window deduplication.

Shuffling every window would move many times the corpus size. Instead, each window is assigned an
*anchor*: the minimum hash of the shorter n-grams it contains (winnowing; Schleimer et al., 2003).
Adjacent windows usually share an anchor and identical windows always do, so a run of windows with a
globally unique anchor contains no duplicates. The remaining windows are duplicate candidates and
form the *suspect regions*.

Between these two steps, each deduplication method identifies the *first occurrences* among the
candidates. There is only one per group, so nothing is joined back to the many duplicates of a
frequently repeated passage.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.llm.arrays import (
    Batches,
    ByteSequences,
    gram_hashes,
    split_batches,
    take_with_columns,
)
from holdshort.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, decode_doc_id
from holdshort.llm.staging import stage, staged

# Number of windows hashed per batch, chosen so that the arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2**14
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an `anchor`. `start` and `stop` index flattened symbols."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(texts: ByteSequences, window: int, gram: int) -> AnchorRuns:
    """Split the windows of each text into anchor runs. All windows within a run are distinct.

    This holds because a run ends when the leftmost minimum-hash n-gram changes, so each window in
    the run contains that n-gram at a different offset.
    """
    bounds = texts.bounds
    n_windows = bounds[-1] - window + 1
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        offset = max(batch_start - 1, 0)
        hashes = gram_hashes(
            texts.hashes(offset, batch_start + _WINDOW_BATCH_SIZE + window - 1), gram
        )
        min_hashes = _sliding_min(hashes, window - gram + 1)
        anchor_changed = (min_hashes[1:] != min_hashes[:-1]) | (
            hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        )
        is_run_start = np.concatenate([[False], anchor_changed])
        is_run_start[
            bounds[
                slice(*np.searchsorted(bounds, [batch_start, offset + len(min_hashes)]))
            ]
            - offset
        ] = True
        starts.append(offset + np.flatnonzero(is_run_start))
        anchors.append(min_hashes[is_run_start])

    start = np.concatenate(starts)
    anchor = np.concatenate(anchors).view(np.int64)
    row = np.searchsorted(bounds, start, "right") - 1
    stop = np.minimum(np.append(start[1:], n_windows), bounds[row + 1] - window + 1)
    return AnchorRuns(*(column[start < stop] for column in (row, start, stop, anchor)))


def find_contiguous_ranges(
    mask: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values in `mask` within a single row."""
    is_continuation = np.concatenate(
        [[False], mask[1:] & mask[:-1] & (row[1:] == row[:-1]), [False]]
    )
    return np.flatnonzero(mask & ~is_continuation[:-1]), np.flatnonzero(
        mask & ~is_continuation[1:]
    )


@staged
def suspect_regions(
    texts: DataFrame, symbols: type[ByteSequences], window: int, gram: int
) -> DataFrame:
    """Return candidate window ranges as `start`, `stop` and `text`. All other windows are unique."""

    def extract_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            runs = find_anchor_runs(symbols(batch["text"]), window, gram)
            run_index = np.arange(len(runs.row)) - np.searchsorted(runs.row, runs.row)
            yield take_with_columns(
                batch.select(DOC_KEY), runs.row, run=run_index, anchor=runs.anchor
            )

    def extract_regions(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sequences = symbols(batch["text"])
            runs = find_anchor_runs(sequences, window, gram)
            first, last = find_contiguous_ranges(
                ~_is_set_in_bitmap(runs.row, batch["unique"]), runs.row
            )
            row = runs.row[first]
            start = runs.start[first]
            stop = runs.stop[last]
            yield take_with_columns(
                batch.select(DOC_KEY),
                row,
                start=start - sequences.bounds[row],
                stop=stop - sequences.bounds[row],
                text=pa.array(
                    sequences.excerpts(start, stop + window - 1), pa.binary()
                ),
            )

    unique_runs = (
        texts.mapInArrow(extract_anchors, f"{DOC_KEY_SCHEMA}, run long, anchor long")
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            *(F.min(name).alias(name) for name in [*DOC_KEY, "run"]),
        )
        .filter("n = 1")
        .groupBy(*DOC_KEY, F.shiftright("run", 6).alias("page"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(run % 64))")).alias("bits"))
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(F.struct("page", "bits")).alias("unique"))
    )
    texts_with_bitmaps = texts.join(stage(unique_runs, "unique-runs"), DOC_KEY, "left")
    return texts_with_bitmaps.mapInArrow(
        extract_regions, f"{DOC_KEY_SCHEMA}, start long, stop long, text binary"
    )


def find_repeated_windows(
    regions: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Subtract `first_occurrences` from `regions`; return each document's remaining `borders`."""

    def to_boundary_deltas(ranges: DataFrame, sign: int) -> DataFrame:
        return ranges.selectExpr(
            *DOC_KEY, f"stack(2, start, {sign}, stop, {-sign}) AS (border, step)"
        )

    return (
        to_boundary_deltas(regions.select(*DOC_KEY, "start", "stop").distinct(), 1)
        .union(to_boundary_deltas(first_occurrences, -1))
        .groupBy(*DOC_KEY, "border")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list("border")).alias("borders"))
    )


def remove_repeated_spans(
    texts: DataFrame,
    repeated_windows: DataFrame,
    symbols: type[ByteSequences],
    window: int,
) -> DataFrame:
    """Remove every symbol covered by a window from `find_repeated_windows`.

    Returns one row per row of `texts`: `doc_id`, its `length` in symbols, `n_removed`, the maximal
    `removed` spans as zero-based (start, stop) pairs, and the remaining bytes in `kept`.
    """

    def remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lengths, removed_spans, kept_texts = [], [], []
            for text, boundaries in zip(
                batch["text"].to_pylist(), batch["borders"].to_pylist()
            ):
                tokens = symbols.split(text)
                spans = _merge_covered_spans(boundaries or [], window)
                kept_bounds = [
                    0,
                    *(bound for span in spans for bound in span),
                    len(tokens),
                ]
                lengths.append(len(tokens))
                removed_spans.append(spans)
                kept_texts.append(
                    symbols.join(
                        tokens[start:stop]
                        for start, stop in zip(kept_bounds[::2], kept_bounds[1::2])
                    )
                )
            columns = {
                "length": lengths,
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "kept": kept_texts,
            }
            yield pa.record_batch({"doc": batch["doc"]} | columns)

    schema = "doc long, length long, removed array<struct<start: long, stop: long>>, kept binary"
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return (
        texts.join(repeated_windows, DOC_KEY, "left")
        .mapInArrow(remove_spans, schema)
        .select(decode_doc_id("doc"), "length", n_removed, "removed", "kept")
        .toDF("doc_id", "length", "n_removed", "removed", "kept")
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _is_set_in_bitmap(run_rows: np.ndarray, bitmaps: pa.ListArray) -> np.ndarray:
    """Return whether each run is set in its row's bitmap, which is stored in 64-bit pages."""
    pages = bitmaps.flatten()
    page_rows = np.repeat(
        np.arange(len(bitmaps)), bitmaps.value_lengths().fill_null(0).to_numpy()
    )
    first_run = (
        np.searchsorted(run_rows, page_rows) + 64 * pages.field("page").to_numpy()
    )
    bits = np.unpackbits(
        pages.field("bits").to_numpy().view(np.uint8), bitorder="little"
    )
    page, bit = np.divmod(np.flatnonzero(bits), 64)
    is_set = np.zeros(len(run_rows), bool)
    is_set[first_run[page] + bit] = True
    return is_set


def _merge_covered_spans(boundaries: list[int], window: int) -> list[tuple[int, int]]:
    """Convert window ranges to symbol spans, merging overlapping and adjacent spans."""
    spans: list[tuple[int, int]] = []
    for start, stop in zip(boundaries[::2], boundaries[1::2]):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop + window - 1))
    return spans
