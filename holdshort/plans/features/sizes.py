"""Classify small airlines, small airports and hubs by traffic quantiles."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.operators.quantiles import running_size_quantiles, size_quantiles
from holdshort.operators.reshaping import stack_columns
from holdshort.plans.features.rowwise import ENTITIES

# Flight-weighted traffic percentiles: small is below `small_cut`, and a hub is above `hub_cut`.
THRESHOLD_PERCENTILES = {"small_cut": 25, "hub_cut": 90}


class SizeBasis(StrEnum):
    """How entity size is measured: total flights, prior flights, or disabled (all flags are 0)."""

    TOTAL = "total"
    SO_FAR = "so_far"
    NONE = "none"

    @property
    def size_columns(self) -> dict[str, str]:
        """Mapping from each entity kind to the context feature that holds its size."""
        suffix = {SizeBasis.TOTAL: "size", SizeBasis.SO_FAR: "lagged_size"}.get(self)
        return {entity: f"{entity}_{suffix}" for entity in ENTITIES if suffix}


def explode_by_entity(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each flight into three rows, one per `entity_kind`, with the corresponding `code`."""
    return stack_columns(
        flights, ENTITIES, "string", keep, names=("entity_kind", "code")
    )


def count_by_entity(flights: DataFrame) -> DataFrame:
    """Compute `flight_count` per `entity_kind` and `code`."""
    return (
        explode_by_entity(flights)
        .groupBy("entity_kind", "code")
        .agg(F.count("*").alias("flight_count"))
    )


def compute_size_thresholds(
    counts: DataFrame, basis: SizeBasis
) -> dict[str, dict[str, float]]:
    """Compute the `THRESHOLD_PERCENTILES` per entity kind from the output of `count_by_entity`."""
    quantile_fn = (
        running_size_quantiles if basis is SizeBasis.SO_FAR else size_quantiles
    )
    rows = quantile_fn(
        counts, "entity_kind", "flight_count", THRESHOLD_PERCENTILES
    ).collect()
    return {
        name: {row.entity_kind: row[name] for row in rows}
        for name in THRESHOLD_PERCENTILES
    }


def size_flags(flights: DataFrame, basis: SizeBasis) -> dict[str, Column]:
    """Return 0/1 flags over `basis.size_columns`, using thresholds computed from `flights`."""
    is_small = dict.fromkeys(ENTITIES, F.lit(False))
    is_hub = F.lit(False)
    if sizes := {entity: F.col(name) for entity, name in basis.size_columns.items()}:
        thresholds = compute_size_thresholds(count_by_entity(flights), basis)
        is_small = {
            entity: size < thresholds["small_cut"].get(entity)
            for entity, size in sizes.items()
        }
        is_hub = sizes["origin"] > thresholds["hub_cut"].get("origin")
    conditions = {
        "is_small_airline": is_small["carrier"],
        "is_small_origin_airport": is_small["origin"],
        "is_small_dest_airport": is_small["dest"],
        "is_hub_airport": is_hub,
        "small_airport_route": is_small["origin"] & is_small["dest"],
        "carrier_small_airport_interaction": is_small["carrier"]
        & (is_small["origin"] | is_small["dest"]),
    }
    return {
        name: F.when(condition, 1).otherwise(0)
        for name, condition in conditions.items()
    }


def small_airline_impact() -> dict[str, Column]:
    """Return the prior delay rate for small carriers, else 0. Null on any carrier's first flight."""
    return {
        "small_airline_delay_impact": F.col("is_small_airline")
        * F.col("carrier_delay_rate")
    }
