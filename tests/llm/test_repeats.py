"""Test word- and byte-level substring deduplication against a brute-force set of seen windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdshort.llm import de_bruijn
from holdshort.llm.arrays import (
    ByteSequences,
    WordSequences,
    gram_hashes,
    align_batches_to_groups,
)
from holdshort.llm.de_bruijn import (
    graph_edges,
    path_heads,
    remove_repeated_words,
    walks,
)
from holdshort.llm.deep_shallow import sort_suffixes
from holdshort.llm.documents import select_keyed_texts
from holdshort.llm.repeats import find_anchor_runs
from holdshort.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    make_documents,
    sort_by_id,
    make_repetitive_rows,
    with_conflicting_columns,
    words,
)

BYTE_FRAGMENTS = st.sampled_from([b"a" * 30, b"b", b"\xff", b"\0"])


def brute_force(rows, tokenize, window: int) -> dict:
    """Map each document ID to its tokens and the positions covered by a repeated window."""
    seen, results = set(), {}
    for doc_id, text in sort_by_id(rows):
        tokens = tuple(tokenize((text or "").encode()))
        removed_positions = set()
        for start in range(len(tokens) - window + 1):
            if tokens[start : start + window] in seen:
                removed_positions.update(range(start, start + window))
            seen.add(tokens[start : start + window])
        results[doc_id] = tokens, removed_positions
    return results


def assert_repeats_removed(result, expected: dict, detokenize) -> None:
    result = result.collect()
    assert len(result) == len(expected)
    for doc_id, length, n_removed, spans, deduped_text in result:
        tokens, removed_positions = expected[doc_id]
        assert (length, n_removed) == (len(tokens), len(removed_positions))
        assert [position for span in spans for position in range(*span)] == sorted(
            removed_positions
        )
        assert len(spans) == sum(
            position - 1 not in removed_positions for position in removed_positions
        )
        assert deduped_text == detokenize(
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        )


def join_words(kept) -> str:
    return b" ".join(kept).decode()


@pytest.mark.parametrize("window", [20, 3])
def test_repeated_words_match_brute_force(spark, window):
    rows = make_repetitive_rows(window)
    result = remove_repeated_words(
        with_conflicting_columns(make_documents(spark, rows)), window
    )
    assert_repeats_removed(result, brute_force(rows, bytes.split, window), join_words)


@pytest.mark.parametrize("window, bucket_pieces", [(100, 1024), (100, 2), (7, 50)])
def test_repeated_bytes_match_brute_force(spark, window, bucket_pieces):
    rows = make_repetitive_rows(bucket_pieces)
    docs = with_conflicting_columns(make_documents(spark, rows))
    result = remove_repeated_bytes(docs, window, bucket_pieces)
    assert_repeats_removed(result, brute_force(rows, bytes, window), bytes)


def test_passage_shared_by_all_documents_matches_brute_force(spark):
    rng = random.Random(2)
    passage = words(rng, 30)
    rows = [
        (n, " ".join([*words(rng, 25), *passage, *words(rng, 25)])) for n in range(600)
    ]
    docs = make_documents(spark, rows)
    assert_repeats_removed(
        remove_repeated_words(docs), brute_force(rows, bytes.split, 20), join_words
    )
    assert_repeats_removed(
        remove_repeated_bytes(docs, 100, 64), brute_force(rows, bytes, 100), bytes
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_identical_rows_are_not_repeats_of_each_other(spark, remove):
    rng = random.Random(1)
    text, other_text = (" ".join(words(rng, 50)) for _ in range(2))
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, f"{other_text} a"),
        (3, f"{other_text} b"),
    ]
    result = sorted(
        remove(make_documents(spark, rows)).collect(), key=lambda r: (r[0], r.n_removed)
    )
    remaining_lengths = [
        row[1] - row.n_removed if row.n_removed else "all" for row in result
    ]
    assert remaining_lengths == ["all", "all", 0, "all", 1]


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents(spark, [])).count() == 0


def test_shared_passage_compacts_into_one_path(spark):
    rows = [(n, f"start{n} a b c d e f g h end{n}") for n in range(5)]
    regions_df = select_keyed_texts(make_documents(spark, rows)).withColumn(
        "start", F.lit(0).cast("long")
    )
    assert path_heads(graph_edges(walks(regions_df, 3))).count() == 5 + 1 + 5


def test_edge_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        de_bruijn, "gram_hashes", lambda *args: gram_hashes(*args) % np.uint64(5)
    )
    rows = [row for row in make_repetitive_rows(0) if len(row[1] or "") < 10_000]
    result = remove_repeated_words(make_documents(spark, rows))
    assert_repeats_removed(result, brute_force(rows, bytes.split, 20), join_words)


@settings(max_examples=150, deadline=None)
@given(st.lists(BYTE_FRAGMENTS, max_size=30), st.integers(1, 70))
def test_deep_shallow_sort_returns_suffix_array(fragments, depth):
    text = b"".join(fragments) + b"a" * depth
    starts = np.arange(len(text) - depth + 1)
    keys = [(start // 200, text[start : start + depth]) for start in starts]
    order, is_new_key = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts // 200, depth
    )
    assert order.tolist() == sorted(starts, key=keys.__getitem__)
    assert is_new_key.tolist() == [
        True,
        *(keys[a] != keys[b] for a, b in zip(order, order[1:])),
    ]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=5), st.integers(1, 6))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, ngram_size
):
    sequences = ByteSequences(pa.array(texts))
    anchors = {}
    n_windows = 0
    for _, start, stop, anchor in zip(*find_anchor_runs(sequences, 6, ngram_size)):
        windows = sequences.excerpts(np.arange(start, stop), np.arange(start, stop) + 6)
        assert len(set(windows)) == len(windows)
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        n_windows += len(windows)
    assert n_windows == sum(max(0, len(text) - 5) for text in texts)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("a\0é \n\x1c", max_size=40), min_size=2, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [word for text in texts[1:] for word in text.encode().split()]
    hashes = WordSequences(pa.array(texts).slice(1)).hashes().tolist()
    assert len(hashes) == len(expected)
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_batch_alignment_preserves_rows_without_splitting_groups():
    keys = [[1, 1], [1], [2, 2], [], [2, 3, 4], [4], [5]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    aligned_keys = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert aligned_keys == [[1, 1, 1], [2, 2, 2, 3], [4, 4], [5]]
