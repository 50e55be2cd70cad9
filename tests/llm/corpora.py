"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc variant salt salts kept leaf lot cut tokens shard node count key score".split()
)


def make_documents(spark, rows, *extra_columns: str) -> DataFrame:
    """Create a three-partition DataFrame with doc_id, text and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(["text", *extra_columns], pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    return [
        f"w{word_id}" + "é" * (word_id % 7)
        for word_id in rng.choices(range(vocab_size), k=count)
    ]


def apply_random_edits(
    rng: random.Random, tokens: list[str], n_edits: int
) -> list[str]:
    tokens = list(tokens)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(10**9)}"
    return tokens


def make_repetitive_rows(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate exact and near duplicates, shared passages, and periodic, long and empty texts."""
    rng = random.Random(seed)
    passage = words(rng, 60)
    line = words(rng, 10)
    base = words(rng, 150)
    long_text = words(rng, 40_000)
    texts = [
        *(base for _ in range(4)),
        *(apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(12)),
        *(
            words(rng, 5 * n) + passage + words(rng, rng.randrange(40))
            for n in range(9)
        ),
        *(words(rng, 12, 3) + line + words(rng, 12, 3) for _ in range(40)),
        *(words(rng, 300, 2) for _ in range(3)),
        *(passage[:length] for length in (19, 20, 21)),
        ["a"] * 200,
        words(rng, 7) * 12,
        long_text + passage + long_text[16_300:16_500],
    ]
    texts = [" ".join(text) for text in texts]
    texts += [
        "\t".join(passage) + " \r\n",
        " ".join(passage),
        "x" * 400,
        "x" * 99,
        "",
        " \n",
        None,
    ]
    ids = rng.sample(range(-50, 10**6), len(texts) - 1) + [2**62]
    rng.shuffle(ids)
    return [*zip(ids, texts), (None, " ".join(base[100:]))]


def sort_by_id(rows) -> list:
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
