"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last return the `documents` schema and drop extra columns. See each stage's operator for
how it handles nulls, empty and long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from holdshort.llm import queries
from holdshort.llm.exact_dedup import drop_exact_duplicates
from holdshort.llm.jaccard_join import drop_near_duplicates
from holdshort.llm.staging import staged

COLUMNS = queries.TABLES["documents"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored below the toxicity threshold by a model trained on `labels`."""
    docs = docs.select(COLUMNS)
    return docs.filter(
        queries.toxicity_score(spark, docs, sf_dir) < queries.TOXICITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs.select(COLUMNS))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the target mixture: one row per document and sampled epoch, excluding empty texts."""
    return queries.mix_to_targets(docs.select(COLUMNS)).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all chunks into sequences, keeping epochs of the same document in separate sequences."""
    return queries.pack_by_words(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


@staged
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the `STAGES` to `documents`, writing each result to shared storage as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage_fn in STAGES[:-1]:
        docs = staged(stage_fn)(spark, docs, sf_dir)
    return STAGES[-1][1](spark, docs, sf_dir)
