import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdshort.llm.chosen_path import ChosenPathSettings
from holdshort.llm.components import connected_components
from holdshort.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from holdshort.llm.shingles import build_shingle_sets, compute_minhash_signatures
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(1, len(tokens) - 4))
        if tokens
    }


def find_reachable_nodes(start: int, neighbours) -> set:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - visited
    return visited


def brute_force(rows) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    neighbours = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 5 * len(a & b) >= 4 * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    expected = Counter()
    for row_index, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[node][0] for node in find_reachable_nodes(row_index, neighbours)
        ]
        class_id = None if None in member_ids else min(member_ids)
        expected[
            doc_id,
            class_id,
            len(member_ids),
            len(neighbours[row_index]),
            doc_id == class_id,
        ] += 1
    return expected


def make_similar_rows() -> list:
    """Generate near-duplicate test rows.

    Covers a large cluster, a chain of edits, pairs at the similarity threshold, a shared passage
    and edge cases.
    """
    rng = random.Random(0)
    base = words(rng, 150)
    passage = words(rng, 30)
    long_text = words(rng, 6_000)
    chain = [words(rng, 100)]
    while len(chain) < 15:
        chain.append(apply_random_edits(rng, chain[-1], 2))
    threshold_texts = [words(rng, 54) for _ in range(20)]
    texts = [
        base,
        *(apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(170)),
        *chain,
        *(
            text[:length]
            for text in threshold_texts
            for length in (54, rng.choice([43, 44]))
        ),
        *(passage + words(rng, 25) for _ in range(60)),
        long_text,
        apply_random_edits(rng, long_text, 30),
        long_text[:3_000] + words(rng, 3_000),
    ]
    rows = list(enumerate(" ".join(text) for text in texts))
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, " "),
        (-4, "too short"),
        (-5, "too\tshort"),
        (-6, "short"),
    ]
    return [*rows, *edge_case_rows, rows[-1], (None, rows[171][1])]


@pytest.mark.parametrize("bucket_limit, block_shingles", [(128, 2**18), (8, 2**14)])
def test_clusters_and_link_counts_match_brute_force(
    spark, bucket_limit, block_shingles
):
    rows = make_similar_rows()
    docs = with_conflicting_columns(make_documents(spark, rows))
    actual = cluster_near_duplicates(
        docs, 5, ChosenPathSettings(bucket_limit=bucket_limit), block_shingles
    )
    actual = actual.select(
        "doc_id", "class_id", "class_size", "n_links", "kept"
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows)


def test_dedup_keeps_one_row_per_cluster(spark):
    rng = random.Random(1)
    base = words(rng, 200)
    base_text = " ".join(base)
    near_duplicates = [apply_random_edits(rng, base, 3) for _ in range(12)]
    rows = [(1, base_text), (1, base_text), (3, "another text"), (4, None), (5, "")]
    rows += [
        (n, " ".join(text))
        for n, text in enumerate(
            [*near_duplicates, apply_random_edits(rng, near_duplicates[0], 4)], 10
        )
    ]
    deduped_rows = drop_near_duplicates(
        make_documents(spark, rows), block_shingles=2048
    ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [1, 3, 4, 5]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).count() == 0


def test_minhash_agreement_approximates_jaccard_similarity():
    rng = random.Random(2)
    full_texts = [words(rng, 104) for _ in range(300)]
    texts = [" ".join(text[:n]) for text in full_texts for n in (104, 84)]
    signatures = [
        np.frombuffer(s, np.uint32)
        for s in compute_minhash_signatures(build_shingle_sets(pa.array(texts), 5))
    ]
    agreement = (np.array(signatures[::2]) == np.array(signatures[1::2])).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.min() >= ChosenPathSettings().least_agreement


def test_connected_components_of_chain_and_high_degree_star(spark):
    edges = [
        *((n, n + 1) for n in range(20)),
        *((1000, n) for n in range(100, 500)),
        (7000, 7000),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(8)
    component_ids = dict(connected_components(edges_df, links_per_task=4).collect())
    assert set(component_ids) == {*range(21), *range(100, 500), 1000}
    assert all(
        component_ids[node] == component_ids[0 if node < 100 else 1000]
        for node in component_ids
    )
    assert component_ids[0] != component_ids[1000]
