"""Build training sequences with best-fit bin packing, keeping related documents apart.

Each sequence is a *bin*. A bin holds at most one piece per duplicate cluster, since duplicates would
only teach a model to copy, and a limited number of pieces per source.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    decode_doc_id,
    key_columns,
    select_keyed_texts,
)
from holdshort.llm.staging import stage, total

_COPY_BATCH_SIZE = 2**16


def pack_documents(
    docs: DataFrame,
    n_tokens: Column,
    source: Column,
    cluster: Column,
    capacity: int = 2048,
    per_source: int = 4,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign every token of every row to a bin of `capacity` tokens.

    Only documents longer than `capacity` are split, into full-size pieces and a remainder. Pieces
    are hash-partitioned into shards of about `shard_pieces`, without grouping by source or cluster.
    Each shard is packed most constrained piece first: by descending cluster size within the shard,
    then descending length, then id. A bin holds at most `per_source` pieces per source and one piece
    per cluster; a null source or cluster imposes no constraint.

    Returns one row per piece: `bin_id`, `bin_offset`, `doc_id`, `variant`, `copy`, `doc_offset`,
    `n_tokens`, `source` and `cluster`. Duplicate rows are each packed once, as copies 0, 1, ....
    Rows with a zero or null token count are returned with a null bin. Other columns are ignored,
    and empty input produces empty output.
    """
    if min(capacity, per_source, shard_pieces) < 1:
        raise ValueError("capacity, per_source and shard_pieces must be positive")
    length = F.greatest(n_tokens.cast("long"), F.lit(0))
    items = docs.select(*key_columns(), source, cluster, length)
    items = items.toDF(*DOC_KEY, "source", "cluster", "length")
    items = stage(
        items.groupBy(*items.columns).agg(F.count("*").alias("copies")), "packing-items"
    )
    n_pieces = F.col("copies") * F.greatest(
        F.ceil(F.col("length") / capacity), F.lit(1)
    )
    n_shards = max(1, math.ceil(total(items, n_pieces) / shard_pieces))

    def explode_range(start: Column, stop: Column, step: int = 1) -> Column:
        return F.explode(F.sequence(start, F.greatest(stop - 1, start), F.lit(step)))

    copy_index = F.col("copy")
    n_copies = F.col("copies")
    pieces = (
        items.withColumn("copy", explode_range(F.lit(0), n_copies, _COPY_BATCH_SIZE))
        .withColumn(
            "copy",
            explode_range(copy_index, F.least(copy_index + _COPY_BATCH_SIZE, n_copies)),
        )
        .withColumn("doc_offset", explode_range(F.lit(0), F.col("length"), capacity))
        .withColumn(
            "n_tokens", F.least(F.col("length") - F.col("doc_offset"), F.lit(capacity))
        )
        .select(*DOC_KEY, "copy", "doc_offset", "n_tokens", "source", "cluster")
    )
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in pieces.columns),
    ]
    pieces = pieces.withColumn(
        "shard", F.pmod(F.xxhash64(*pieces.columns), F.lit(n_shards))
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(sort_keys)
        cluster_masks = list(_assign_bitmasks(shard["cluster"]))
        cluster_sizes = Counter(filter(None, cluster_masks))
        shard = shard.take(
            sorted(
                range(len(shard)),
                key=lambda row: -cluster_sizes.get(cluster_masks[row], 1),
            )
        )
        piece_specs = zip(
            shard["n_tokens"].to_pylist(),
            _assign_bitmasks(shard["source"]),
            _assign_bitmasks(shard["cluster"]),
        )
        bin_ids, bin_offsets = zip(*pack_best_fit(piece_specs, capacity, per_source))
        shard_id = shard["shard"][0].as_py()
        bin_ids = [
            None if local_id is None else shard_id + local_id * n_shards
            for local_id in bin_ids
        ]
        shard = shard.append_column("bin_id", pa.array(bin_ids, pa.int64()))
        return shard.append_column("bin_offset", pa.array(bin_offsets, pa.int64()))

    null_long = F.lit(None).cast("long")
    schema = pieces.withColumns({"bin_id": null_long, "bin_offset": null_long}).schema
    placements = pieces.groupBy("shard").applyInArrow(pack_shard, schema)
    piece_columns = pieces.drop("doc", "shard").columns
    return placements.select(
        "bin_id", "bin_offset", decode_doc_id("doc").alias("doc_id"), *piece_columns
    )


def assemble_packed_texts(
    placements: DataFrame, docs: DataFrame, separator: str = "\n\n"
) -> DataFrame:
    """Return each bin's `text`, `n_tokens` and `doc_ids`, for documents packed by `word_count`."""
    texts = select_keyed_texts(docs).dropDuplicates(DOC_KEY)
    words = F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD_PATTERN), 0)
    piece = F.struct("bin_id", "bin_offset", "doc_id", "doc_offset", "n_tokens")
    assigned_pieces = placements.dropna(subset="bin_id").withColumn(
        "doc", key_columns()[0]
    )

    def with_text(piece: Column) -> Column:
        start = (piece.doc_offset + 1).cast("int")
        length = piece.n_tokens.cast("int")
        return piece.withField(
            "text", F.array_join(F.slice("words", start, length), " ")
        )

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", "text"))
    )
    return (
        assigned_pieces.groupBy(*DOC_KEY, "copy")
        .agg(F.collect_list(piece).alias("pieces"))
        .join(texts, DOC_KEY)
        .select("pieces", words.alias("words"))
        .select(F.inline(F.transform("pieces", with_text)))
        .groupBy("bin_id")
        .agg(
            F.array_join(sorted_pieces["text"], separator).alias("text"),
            F.sum("n_tokens").alias("n_tokens"),
            sorted_pieces["doc_id"].alias("doc_ids"),
        )
    )


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int, per_source: int
) -> Iterator[tuple[int, int] | tuple[None, None]]:
    """Yield the bin id and offset for each (length, source mask, cluster mask), in input order.

    Open bins are sorted by remaining capacity. The search starts at the first bin with enough free
    space and scans forward to the first whose source and cluster bitmaps allow the piece.
    """
    open_bins: list[tuple[int, int]] = []
    cluster_bitmaps: list[int] = []
    # Bitmap `n` of a bin marks the sources that have more than `n` pieces in that bin.
    source_bitmaps: list[list[int]] = []
    for length, source_mask, cluster_mask in pieces:
        if not length:
            yield None, None
            continue
        for index in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            free_space, bin_id = open_bins[index]
            if not (
                cluster_bitmaps[bin_id] & cluster_mask
                or source_bitmaps[bin_id][-1] & source_mask
            ):
                del open_bins[index]
                break
        else:
            free_space = capacity
            bin_id = len(cluster_bitmaps)
            cluster_bitmaps.append(0)
            source_bitmaps.append([0] * per_source)

        cluster_bitmaps[bin_id] |= cluster_mask
        for level, bitmap in enumerate(source_bitmaps[bin_id]):
            source_bitmaps[bin_id][level], source_mask = (
                bitmap | source_mask,
                bitmap & source_mask,
            )
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
        yield bin_id, capacity - free_space


def _assign_bitmasks(values: pa.ChunkedArray) -> Iterator[int]:
    """Map each distinct value in a shard to a unique single-bit mask, and null to 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return (0 if code is None else 1 << code for code in codes)
