"""Test that links in a large near-duplicate cluster are counted without pairwise comparison."""

import random
from collections import Counter

import pytest

from holdshort.llm.neighbourhoods import core_nodes, exact_links
from tests.llm.corpora import words

MEMBERS_SCHEMA = "node long, component long, size long, copies long, doc long, variant long, text binary"
N_OUTLIERS = 3
N_MEMBERS = 120
BLOCK_SHINGLES = 4_096


@pytest.fixture(scope="module")
def texts() -> list[list[str]]:
    """Generate near duplicates of a template (not included). The first few have more edits."""
    rng = random.Random(3)
    template, near_duplicates = words(rng, 400), []
    for node in range(N_MEMBERS):
        edit_positions = rng.sample(range(400), 7 if node < N_OUTLIERS else 3)
        near_duplicates.append(
            [
                f"edit{node}" if n in edit_positions else word
                for n, word in enumerate(template)
            ]
        )
    return near_duplicates


@pytest.fixture(scope="module")
def members(spark, texts):
    rows = [
        (n, 0, len(text) - 4, 1, n, 0, " ".join(text).encode())
        for n, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, MEMBERS_SCHEMA)


@pytest.mark.parametrize("count_links", [True, False])
def test_core_contains_all_lightly_edited_duplicates(members, count_links):
    core_df = core_nodes(members, 5, 0.8, BLOCK_SHINGLES, count_links)
    assert {row.node for row in core_df.collect()} >= set(range(N_OUTLIERS, N_MEMBERS))


def test_total_link_counts_match_brute_force(members, texts):
    shingle_sets = [
        {tuple(text[n : n + 5]) for n in range(len(text) - 4)} for text in texts
    ]
    expected = [
        sum(len(a & b) / len(a | b) >= 0.8 for b in shingle_sets) - 1
        for a in shingle_sets
    ]
    actual = Counter()
    for node, n_links, _ in exact_links(
        members, 5, 0.8, BLOCK_SHINGLES, True
    ).collect():
        actual[node] += n_links
    assert [actual[node] for node in range(N_MEMBERS)] == expected
    assert 0 < min(expected) < N_MEMBERS - 1
