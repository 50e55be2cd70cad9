import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdshort.llm.documents import word_count
from holdshort.llm.packing import pack_best_fit, pack_documents, assemble_packed_texts
from tests.llm.corpora import make_documents, with_conflicting_columns, words

BITS = st.sampled_from([0, 1, 2, 4])


def brute_force(chunks, capacity: int, max_per_source: int):
    """Compute a best-fit packing by checking every bin for each chunk."""
    bins = []
    for length, source, cluster in chunks:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if (used := sum(chunk[0] for chunk in bin_chunks)) + length <= capacity
            if not source
            or sum(chunk[1] == source for chunk in bin_chunks) < max_per_source
            if not cluster or all(chunk[2] != cluster for chunk in bin_chunks)
        ]
        used, bin_id = min(candidates, default=(0, len(bins)))
        if not candidates:
            bins.append([])
        bins[bin_id].append((length, source, cluster))
        yield bin_id, -used


def packed(docs, **options):
    return pack_documents(docs, word_count(), F.col("source"), F.col("text"), **options)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 12), BITS, BITS), max_size=40), st.integers(1, 3)
)
def test_best_fit_packing_matches_brute_force(chunks, max_per_source):
    assert list(pack_best_fit(chunks, 12, max_per_source)) == list(
        brute_force(chunks, 12, max_per_source)
    )


def test_packs_each_word_once_and_respects_bin_constraints(spark):
    rng = random.Random(0)
    sources = ["hot", "hot", "a", "b", "c", None]
    rows = [
        (n, " ".join(words(rng, rng.randint(1, 90))), rng.choice(sources))
        for n in range(600)
    ]
    rows += [(600 + n, "one of many copies", "a") for n in range(30)] + [rows[0]] * 3
    rows += [
        (-1, None, "a"),
        (-2, " ", None),
        (None, "no id", "b"),
        (-3, "long " * 3_001, "c"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows, "source"))
    options = {"capacity": 64, "per_source": 2, "shard_pieces": 300}
    placements_df = packed(docs, **options)
    chunks = placements_df.collect()
    assert Counter(chunks) == Counter(packed(docs.repartition(7), **options).collect())

    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset or 0):
        bins[chunk.bin_id].append(chunk)
    assert sorted(chunk.doc_id for chunk in bins.pop(None)) == [-2, -1]
    for bin_chunks in bins.values():
        end_offsets = [chunk.bin_offset + chunk.n_tokens for chunk in bin_chunks]
        assert [chunk.bin_offset for chunk in bin_chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 64
        assert len({chunk.cluster for chunk in bin_chunks}) == len(bin_chunks)
        assert all(
            n <= 2 for n in Counter(c.source for c in bin_chunks if c.source).values()
        )
    assert sum(chunk.n_tokens for chunk in chunks) > 0.97 * 64 * len(bins)

    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_packed_texts(placements_df, docs).collect():
        for chunk, text in zip(
            bins[sequence.bin_id], sequence.text.split("\n\n"), strict=True
        ):
            chunks_by_doc[chunk.doc_id, chunk["copy"]][chunk.doc_offset] = text
    reassembled_texts = Counter(
        (key[0], " ".join(doc_chunks[offset] for offset in sorted(doc_chunks)))
        for key, doc_chunks in chunks_by_doc.items()
    )
    assert reassembled_texts == Counter(
        (doc_id, text.strip()) for doc_id, text, _ in rows if text and text.strip()
    )


def test_empty_input_returns_no_rows(spark):
    assert packed(make_documents(spark, [], "source")).count() == 0
