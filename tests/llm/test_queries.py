"""Test the jobs and pipeline on the supplied datasets, and each pipeline stage on edge cases."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdshort.definitions import build_definition_sql
from holdshort.llm import queries
from tests.llm.corpora import make_documents, with_conflicting_columns
from tests.support import assert_same_rows, read_rows


def make_corpus(spark, rows):
    docs = make_documents(spark, rows, "lang", "source")
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@pytest.mark.parametrize(
    "job",
    [
        queries.repeated_word_removal,
        queries.nearest_embeddings,
        queries.exact_copy_groups,
    ],
)
def test_job_matches_sql_definition(spark, small_data, job):
    with duckdb.connect() as conn:
        for table in queries.TABLES:
            conn.register(table, pq.read_table(Path(small_data, f"{table}.parquet")))
        expected = conn.sql(build_definition_sql(job.__name__)).to_arrow_table()
    assert_same_rows(job(spark, small_data), expected)


def test_detects_toxicity_in_held_out_documents(spark, medium_data):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(medium_data, "labels")}
    scored_rows = (
        queries.toxicity_scores(spark, medium_data).filter("held_out").collect()
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored_rows
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_pipeline_packs_complete_deduplicated_and_filtered_documents(
    spark, medium_data
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_data, "documents")}
    token_counts = Counter()
    for chunk in corpus_pipeline.run(spark, medium_data).collect():
        token_counts[chunk.doc_id, chunk["copy"]] += chunk.n_tokens
    assert all(
        n == len(texts[doc_id].encode().split())
        for (doc_id, _), n in token_counts.items()
    )
    assert {copy for _, copy in token_counts} == set(range(queries.MAX_EPOCHS))

    retained_ids = {doc_id for doc_id, _ in token_counts}
    toxic_ids = {
        row["doc_id"] for row in read_rows(medium_data, "labels") if row["toxic"]
    }
    assert (
        len({texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > len(texts) / 2
    )
    assert len(retained_ids & toxic_ids) < len(toxic_ids) / 5


def test_each_stage_handles_edge_case_rows(spark, medium_data):
    long_text = " ".join(f"word{word_id}" for word_id in range(5_000))
    rows = [
        (-1, long_text, "en", "src0"),
        (-2, f"{long_text} more", "en", "src0"),
        (-3, "a copy", None, None),
        (-3, "a copy", None, None),
        (-4, "a copy", "de", "src1"),
        (-5, None, "en", "src0"),
        (-6, "", None, "src0"),
        (None, "no id", "fr", None),
    ]
    docs, id_counts_by_stage = make_corpus(spark, rows), []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        docs = stage_fn(spark, with_conflicting_columns(docs), medium_data)
        docs = spark.createDataFrame(docs.toArrow())
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    assert id_counts_by_stage == [
        Counter(row[0] for row in rows),
        Counter([-1, -2, -3, -5, None]),
        Counter([-2, -3, -5, None]),
        Counter({-2: 1, -3: 2, None: 2}),
        Counter({-2: 3, -3: 2, None: 2}),
    ]


@pytest.mark.parametrize("function", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, small_data, function):
    assert function(spark, make_corpus(spark, []), small_data).collect() == []
