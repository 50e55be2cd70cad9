"""Self-join documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets collapse into one node. Chosen-path trees group candidate
nodes into *neighbourhoods*, where exact similarities are computed in bounded-size tiles. Links are
counted and merged locally, so pairs are never materialized as rows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.llm.arrays import Batches, split_batches, take_with_columns
from holdshort.llm.chosen_path import ChosenPathSettings, candidate_links
from holdshort.llm.components import connected_components
from holdshort.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    annotate_documents,
    decode_doc_id,
    select_keyed_texts,
    apply_dedup_decisions,
    join_texts,
)
from holdshort.llm.neighbourhoods import exact_links
from holdshort.llm.shingles import (
    fingerprint_sets,
    build_shingle_sets,
    compute_minhash_signatures,
)
from holdshort.llm.staging import salted_join, stage, staged


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    settings: ChosenPathSettings = ChosenPathSettings(),
    block_shingles: int = 2**18,
) -> DataFrame:
    """Cluster near-duplicates, adding `class_id`, `class_size`, `n_links` and `kept` to every row.

    Two rows are linked if the Jaccard similarity of their `width`-word shingle sets, over the full
    texts, is at least the threshold. There are no false positives, and `settings` bounds the false
    negative probability. Each cluster is a connected component, identified by its smallest id. The
    document with that id is kept.

    A text shorter than `width` words is a single shingle. A null text or one without words has no
    links. Repeated rows are linked like any other duplicates and all get the same result. Existing
    columns with the output names are overwritten, and empty input produces empty output.
    `block_shingles` only limits task memory.
    """
    clusters = _classes(
        select_keyed_texts(docs), width, settings, block_shingles, count_links=True
    )
    is_singleton = F.col("kept").isNull()
    return annotate_documents(docs, clusters.drop("n_rows")).withColumns(
        {
            "class_id": F.when(is_singleton, F.col("doc_id")).otherwise(
                F.col("class_id")
            ),
            "class_size": F.coalesce("class_size", F.lit(1)),
            "n_links": F.coalesce("n_links", F.lit(0)),
            "kept": is_singleton | F.col("kept"),
        }
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    settings: ChosenPathSettings = ChosenPathSettings(),
    block_shingles: int = 2**18,
) -> DataFrame:
    """Keep exactly one full row per `cluster_near_duplicates` cluster, choosing the smallest id."""
    clusters = _classes(
        select_keyed_texts(docs), width, settings, block_shingles, count_links=False
    )
    return apply_dedup_decisions(docs, clusters)


@staged
def _classes(
    texts: DataFrame,
    width: int,
    settings: ChosenPathSettings,
    block_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return the cluster assignment of each document with at least one link."""
    sketches = stage(_compute_sketches(texts, width), "sketches")
    shingle_sets = sketches.groupBy("fingerprint", "size", "signature").agg(
        F.count("*").alias("copies"), F.min(F.struct(*DOC_KEY)).alias("earliest")
    )
    shingle_sets = stage(
        shingle_sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )

    candidates = shingle_sets.join(
        connected_components(candidate_links(shingle_sets, settings)), "node"
    )
    candidates = stage(
        candidates.select("node", "component", "size", "copies", "earliest.*"),
        "members",
    )
    candidates = stage(join_texts(candidates, texts).distinct(), "member-texts")
    verified_links = exact_links(
        candidates, width, settings.threshold, block_shingles, count_links
    )

    components = connected_components(
        verified_links.selectExpr("node AS a", "partner AS b")
    )
    nodes = (
        shingle_sets.join(
            verified_links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
        .filter("n_links > 0")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    nodes = stage(nodes.drop("signature"), "linked-sets")
    clusters = nodes.groupBy("component").agg(
        F.min("earliest").alias("head"), F.sum("copies").alias("class_size")
    )
    nodes = salted_join(
        nodes, stage(clusters, "classes"), ["component"], "class_size", ["node"]
    )
    documents = sketches.groupBy(*DOC_KEY, "fingerprint").agg(
        F.count("*").alias("n_rows")
    )
    nodes = stage(nodes, "classed-sets")
    return salted_join(documents, nodes, ["fingerprint"], "copies", DOC_KEY).select(
        *DOC_KEY,
        "n_rows",
        decode_doc_id("head.doc").alias("class_id"),
        "class_size",
        "n_links",
        (F.struct(*DOC_KEY) == F.col("head")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, width: int) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], width)
            if nonempty_indices := [
                i for i, shingles in enumerate(shingle_sets) if len(shingles)
            ]:
                shingle_sets = [shingle_sets[i] for i in nonempty_indices]
                yield take_with_columns(
                    batch.select(DOC_KEY),
                    nonempty_indices,
                    fingerprint=fingerprint_sets(shingle_sets),
                    size=[len(shingles) for shingles in shingle_sets],
                    signature=compute_minhash_signatures(shingle_sets),
                )

    schema = f"{DOC_KEY_SCHEMA}, fingerprint binary, size long, signature binary"
    return texts.mapInArrow(sketch_batches, schema)
