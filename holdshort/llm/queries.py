"""Jobs that run each text operator on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.llm.de_bruijn import remove_repeated_words
from holdshort.llm.documents import text_or_empty, word_count
from holdshort.llm.exact_dedup import mark_exact_duplicates
from holdshort.llm.jaccard_join import cluster_near_duplicates
from holdshort.llm.language_model import score_texts
from holdshort.llm.mixing import MixtureLevel, sample_mixture
from holdshort.llm.packing import pack_documents
from holdshort.llm.suffix_dedup import remove_repeated_bytes
from holdshort.llm.surrogates import replace_entities
from holdshort.llm.top_k import quantize, top_k
from holdshort.llm.toxicity import fit_toxicity
from holdshort.sources.readers import open_source, resolve_table_source

TABLES = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "toxic"],
    "embeddings": ["vec_id", "embedding"],
}

SECRET_SETTING = "spark.holdshort.surrogate.secret"
TOXICITY_THRESHOLD = 0.3

# Target mixture. Sources have equal weight within a domain and language; unlisted ones are "web".
DOMAIN_SOURCES = {
    "curated": ["src1", "src2", "src3", "src4", "src5"],
    "forums": ["src6", "src7", "src8", "src9"],
}
DOMAIN_WEIGHTS = {"curated": 0.3, "forums": 0.15, "web": 0.55}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.02
MAX_EPOCHS = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return open_source(spark, resolve_table_source(data_dir, table_name)).select(
        TABLES[table_name]
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and credentials in every document with consistent surrogates.

    Set `spark.holdshort.surrogate.secret`: with the default, anyone can verify a guess of an
    original value.
    """
    secret = spark.conf.get(SECRET_SETTING, "not secret").encode()
    return replace_entities(read_corpus_table(spark, data_dir), secret)


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences, and summarize each document."""
    return remove_repeated_words(read_corpus_table(spark, data_dir), window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, with a quarter of the labels held out."""
    docs = read_corpus_table(spark, data_dir)
    score = toxicity_score(spark, docs, data_dir)
    scored_df = docs.select(
        "doc_id", _in_fold(4, 2).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target mixture at the same word count, per document and epoch."""
    return mix_to_targets(read_corpus_table(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-word training sequences and return each piece's placement."""
    return pack_by_words(read_corpus_table(spark, data_dir))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates and count links at a Jaccard threshold of 0.8 on five-word shingles."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir))
    return clusters.select("doc_id", "class_id", "n_links", "class_size", "kept")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte windows, keeping first occurrences, and summarize each document."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir), window=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in the group as kept."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model with a 20% holdout."""
    return score_texts(
        read_corpus_table(spark, data_dir), held_out=_in_fold(5, 1), order=3
    )


def toxicity_score(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Fit a toxicity model on the `docs` with training labels and return a column scoring `text`."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(4, 2))
    return fit_toxicity(docs, train_labels).score(F.col("text"))


def mix_to_targets(docs: DataFrame) -> DataFrame:
    domain_cases = (
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    levels = [
        MixtureLevel(F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel(F.col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel(F.col("source")),
    ]
    return sample_mixture(docs, levels, word_count(), max_epochs=MAX_EPOCHS)


def pack_by_words(docs: DataFrame) -> DataFrame:
    return pack_documents(
        docs, word_count(), F.col("source"), cluster=F.xxhash64(text_or_empty())
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row's id hashes to `fold`. Rows with a null id belong to every fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )
