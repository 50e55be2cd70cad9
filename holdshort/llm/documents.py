"""Document keys and word tokenization shared by the operators.

A document table has an integer `doc_id` and a `text`. All operators handle edge cases the same way:

- A null text is treated as empty, and a null id sorts before every other id.
- Rows with the same id but different texts are distinct documents, ordered by text hash.
- Rows with the same id and text are duplicates of one document, and all get the same result.
- Other columns may have any name. If passed through, they are overwritten by result columns of
  the same name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.llm.staging import unique_column_name

# Non-null composite key that identifies and orders documents.
DOC_KEY = ["doc", "variant"]
DOC_KEY_SCHEMA = "doc long, variant long"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID = -(2**63)
_BLOOM_FILTER_WORDS = 2**19


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def key_columns() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)),
        F.xxhash64(text_or_empty()),
    ]


def decode_doc_id(encoded_id: Column | str) -> Column:
    """Recover the nullable `doc_id` from the first column of a document key."""
    return F.nullif(encoded_id, F.lit(_NULL_ID))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `DOC_KEY` and its `text` as UTF-8 bytes."""
    return docs.select(*key_columns(), text_or_empty().cast("binary")).toDF(
        *DOC_KEY, "text"
    )


def annotate_documents(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `annotations`, which must be unique by `DOC_KEY`, to `docs`."""
    join_keys = [unique_column_name(docs, name) for name in DOC_KEY]
    keyed_docs = docs.withColumns(dict(zip(join_keys, key_columns()))).drop(
        *annotations.drop(*DOC_KEY).columns
    )
    return keyed_docs.join(
        annotations.withColumnsRenamed(dict(zip(DOC_KEY, join_keys))), join_keys, how
    ).drop(*join_keys)


def join_texts(selected_docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join documents to `select_keyed_texts` output, prefiltering it to reduce the shuffle."""
    return _split_by_bloom_filter(texts, DOC_KEY, selected_docs)[0].join(
        selected_docs, DOC_KEY
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents that `decisions` marks as not `kept`, and keep one row of each of the rest."""
    affected_keys = decisions.filter("n_rows > 1 OR NOT kept").select(*DOC_KEY)
    candidates, unaffected = _split_by_bloom_filter(docs, key_columns(), affected_keys)
    unique_rows = unaffected.union(
        annotate_documents(candidates, affected_keys, "left_anti")
    )
    repeated = decisions.filter("n_rows > 1 AND kept")
    if repeated.isEmpty():
        return unique_rows
    key_col = unique_column_name(docs, "key")
    duplicate_rows = annotate_documents(
        docs, repeated.select(*DOC_KEY, F.struct(*DOC_KEY).alias(key_col)), "inner"
    )
    return unique_rows.union(duplicate_rows.dropDuplicates([key_col]).drop(key_col))


def _split_by_bloom_filter(
    df: DataFrame, key: Sequence[Column | str], lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may match a `DOC_KEY` in `lookup_df` and rows that cannot.

    Only a bitmap of at most `_BLOOM_FILTER_WORDS` longs is broadcast. Beyond tens of millions of
    keys the filter saturates, and every row becomes a possible match.
    """
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")

    def locate_bit(key: Sequence[Column | str]) -> tuple[Column, Column]:
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(*key), F.lit(64))
        )
        return F.pmod(F.xxhash64(*key), F.lit(_BLOOM_FILTER_WORDS)), bit_mask

    word_index, bit_mask = locate_bit(DOC_KEY)
    bitmap = lookup_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    word_index, bit_mask = locate_bit(key)
    df = df.join(F.broadcast(bitmap), word_index == F.col(word_col), "left")
    might_match = F.coalesce(F.col(bits_col).bitwiseAND(bit_mask) != 0, F.lit(False))
    return df.filter(might_match).drop(word_col, bits_col), df.filter(
        ~might_match
    ).drop(word_col, bits_col)
