import random
from collections import Counter

import pytest

from holdshort.llm.documents import select_keyed_texts
from holdshort.llm.exact_dedup import (
    HASH_BASE,
    HASH_PRIMES,
    drop_exact_duplicates,
    compute_fingerprints,
    mark_exact_duplicates,
)
from tests.llm.corpora import make_documents, with_conflicting_columns

LONG_TEXT = "é" * 300_000
EDGE_CASE_ROWS = [
    (1, "a"),
    (2, "a"),
    (2, "a"),
    (2, "A"),
    (3, "a "),
    (4, None),
    (5, ""),
    (None, "a"),
    (None, "alone"),
    (6, LONG_TEXT + "x"),
    (7, LONG_TEXT + "y"),
    (8, LONG_TEXT + "x"),
]


def brute_force(rows) -> Counter:
    expected = Counter()
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected[doc_id, text, keep_id, len(group_ids), doc_id == keep_id] += 1
    return expected


def collect_dedup_results(marked_df) -> Counter:
    return Counter(
        map(
            tuple,
            marked_df["doc_id", "text", "keep_id", "group_size", "kept"].collect(),
        )
    )


def test_edge_cases_and_hot_key_match_brute_force(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + n, "hot" if n % 2 else f"cold {n}") for n in range(800)
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    marked_df = mark_exact_duplicates(docs)
    assert collect_dedup_results(marked_df) == brute_force(rows)
    assert sorted(marked_df.columns) == sorted([*docs.columns, "keep_id", "group_size"])
    assert marked_df.select("doc", "salt").distinct().collect() == [("mine", "mine")]


def test_chunk_comparison_resolves_fingerprint_collisions(spark):
    rng = random.Random(0)
    rows = [(n, "same start" + rng.choice(["ab", "ba", "cb", "aa"])) for n in range(20)]
    assert collect_dedup_results(
        mark_exact_duplicates(make_documents(spark, rows), 4, primes=[2])
    ) == brute_force(rows)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    text = "Größere Texte werden in Stücken gelesen."
    (row,) = compute_fingerprints(
        select_keyed_texts(make_documents(spark, [(1, text)])), chunk_bytes, HASH_PRIMES
    ).collect()
    full_hash = sum(
        (byte + 1) * HASH_BASE**position for position, byte in enumerate(text.encode())
    )
    assert row.fingerprint == [full_hash % prime for prime in HASH_PRIMES]


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, 2, 3, 5, None, 7, 8]
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).count() == 0
