"""Mix a corpus to target weights that are given level by level, with built-in functions only.

Documents hang in a tree, for instance of domain, language and source. A token budget flows down it
by the weights. Each leaf then reads its documents in one seeded random order after another, an
*epoch* each, until its budget is spent.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdshort.llm.documents import key_columns
from holdshort.llm.staging import salted_join, stage, staged, total, unique_column_name

_RANK_BITS, _DIGIT_BITS = 63, 7


@dataclass(frozen=True)
class MixtureLevel:
    """A level of the tree: each document's `value` there, and the weights of siblings by value."""

    value: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= w < math.inf for w in [*self.weights.values(), self.default_weight]
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight(self, value: Column) -> Column:
        pairs = [
            F.lit(part) for name, w in self.weights.items() for part in (name, float(w))
        ]
        listed = F.try_element_at(
            F.create_map(*pairs).cast("map<string, double>"), value
        )
        return F.coalesce(listed, F.lit(float(self.default_weight)))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    n_tokens: Column,
    budget: int | None = None,
    max_epochs: float = 1,
    seed: int = 0,
) -> DataFrame:
    """Draw `budget` tokens, by default as many as `docs` has, in the proportions of `levels`.

    No leaf is read more than `max_epochs` times. What it cannot supply goes to its siblings, and
    to its parent's siblings only once all of those are exhausted too.

    Returns each chosen row whole, however long, once per `epoch` (from 0) that it is read in. Of
    its `n_tokens` the first `n_drawn` lie within the leaf's budget: all of them, except in the
    leaf's last document. These three replace columns of the same name.

    A null value is a branch of its own, with the default weight. Rows without tokens, or under a
    weight of 0, are never chosen. Rows of a leaf that share id and text are chosen together, and
    if they come last they share the rest equally, rounded up. The result does not depend on
    partitioning; no rows give no rows.
    """
    if not levels or max_epochs <= 0 or (budget or 0) < 0:
        raise ValueError(
            "Mixing needs a level, positive epochs and a budget that is not negative"
        )
    path = F.array(*(level.value.cast("string") for level in levels))
    place = F.struct(
        F.to_json(path).alias("leaf"),
        F.xxhash64(F.lit(seed), *key_columns()).alias("lot"),
        n_tokens.cast("long").alias("n_tokens"),
    )
    cuts = _prefix_cuts(
        docs.select(F.inline(F.array(place))), levels, budget, max_epochs
    )

    # As a generator's output the token count is computed once, not again for the filter on it.
    names = {
        name: unique_column_name(docs, name)
        for name in [*cuts.columns, "lot", "tokens"]
    }
    leaf = names["leaf"]
    lot = names["lot"]
    tokens = names["tokens"]
    rows = docs.select("*", F.inline(F.array(place)).alias(leaf, lot, tokens))
    cuts = cuts.withColumnsRenamed(names)
    rows = salted_join(
        rows.filter(F.col(tokens) > 0), cuts, [leaf], names["n_docs"], [lot]
    )
    last_epoch = F.col(names["last_epoch"])
    last_rank = _epoch_rank(F.col(lot), last_epoch)
    cut = F.col(names["cut"])
    missed_last = last_rank > cut
    is_last = (last_rank == cut) & (F.col("epoch") == last_epoch)
    epochs = F.sequence(F.lit(0), last_epoch - missed_last.cast("int"))
    return (
        rows.filter(~missed_last | (last_epoch > 0))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("n_tokens", F.col(tokens))
        .withColumn(
            "n_drawn", F.least(F.when(is_last, F.col(names["rest"])), F.col(tokens))
        )
        .drop(*names.values())
    )


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[MixtureLevel], budget: int
) -> DataFrame:
    """Divide `budget` among leaves with a `path` of values and a `capacity`; adds `budget`."""

    def node(depth: int) -> Column:
        return F.slice("path", 1, depth)

    for depth, level in enumerate(levels):
        leaves = leaves.filter(level.weight(F.col("path")[depth]) > 0)

    shares = None
    for depth, level in enumerate(levels):
        children = (
            leaves.groupBy(node(depth + 1).alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumns(
                {"parent": node(depth), "weight": level.weight(F.col("path")[depth])}
            )
        )
        if shares is None:
            children = children.withColumn("budget", F.lit(budget).cast("long"))
        else:
            children = children.join(
                shares.withColumnRenamed("path", "parent"), "parent"
            )
        shares = _allocate_sibling_budgets(children)
    return leaves.join(shares, "path")


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Fill all children of a parent in proportion to their weights; the full ones drop out.

    Rounding the running total instead of each share makes whole tokens add up exactly.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    budget = F.col("budget")
    siblings = Window.partitionBy("parent")
    in_order = siblings.orderBy(capacity / weight, "path")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    weight_after = F.sum(weight).over(siblings) - F.sum(weight).over(so_far)
    spent_when_full = F.sum(capacity).over(so_far) + capacity / weight * weight_after
    full = F.col("full")
    rest = budget - F.sum(F.when(full, capacity).otherwise(0)).over(siblings)
    reached = F.round(
        rest * F.try_divide("open_weight", F.max("open_weight").over(siblings))
    )
    share = F.col("reached") - F.lag("reached", default=0).over(in_order)
    return (
        children.withColumn("full", spent_when_full <= budget)
        .withColumn(
            "open_weight", F.sum(F.when(full, 0).otherwise(weight)).over(so_far)
        )
        .withColumn("reached", reached.cast("long"))
        .select(
            "path",
            F.when(full, capacity).otherwise(F.least(share, capacity)).alias("budget"),
        )
    )


@staged
def _prefix_cuts(
    items: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None,
    max_epochs: float,
) -> DataFrame:
    """Per leaf, its `last_epoch`, the rank at which that is `cut`, and the `rest` drawn there.

    The rank is found a digit at a time from token totals, so no leaf is ever sorted.
    """
    items = stage(items, "mixing-items").filter("n_tokens > 0")
    tokens = F.col("n_tokens")
    totals = F.count("*").alias("n_docs"), F.sum(tokens).alias("n_tokens")
    leaves = stage(items.groupBy("leaf").agg(*totals), "leaves").withColumns(
        {
            "path": F.from_json("leaf", "array<string>"),
            "capacity": F.floor(tokens * max_epochs),
        }
    )
    largest = leaves.agg(F.max("n_docs")).collect()[0][0] or 1
    funded = allocate_leaf_budgets(
        leaves, levels, total(leaves, tokens) if budget is None else budget
    )
    cuts = funded.filter("budget > 0").selectExpr(
        "leaf",
        "n_docs",
        "int((budget - 1) div n_tokens) AS last_epoch",
        "(budget - 1) % n_tokens + 1 AS wanted",
        "0L AS cut",
    )

    n_digits = largest.bit_length() // _DIGIT_BITS
    open_bits = [_RANK_BITS - _DIGIT_BITS * digits for digits in range(n_digits + 1)]
    rank = _epoch_rank(F.col("lot"), F.col("last_epoch"))
    wanted, before = F.col("wanted"), F.col("before")
    in_order = Window.partitionBy("leaf").orderBy("cut")
    state = cuts.columns
    for bits, fewer_bits in zip(open_bits, [*open_bits[1:], 0]):
        cuts = (
            salted_join(
                items, stage(cuts.select(state), "cuts"), ["leaf"], "n_docs", ["lot"]
            )
            .filter(F.shiftright(rank, bits) == F.col("cut"))
            .withColumn("cut", F.shiftright(rank, fewer_bits))
            .groupBy(state)
            .agg(F.sum(tokens).alias("n_tokens"), F.count("*").alias("n_rows"))
            .withColumn("before", F.sum(tokens).over(in_order) - tokens)
            .filter((before < wanted) & (wanted <= before + tokens))
            .withColumn("wanted", wanted - before)
        )
    return cuts.selectExpr(*state, "(wanted + n_rows - 1) div n_rows AS rest").drop(
        "wanted"
    )


def _epoch_rank(lot: Column, epoch: Column) -> Column:
    """A document's place in the random order of an epoch."""
    return F.shiftrightunsigned(F.xxhash64(lot, epoch), 64 - _RANK_BITS)
