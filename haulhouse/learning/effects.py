"""Effect estimation for crossed factors of any cardinality, such as driver and route."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns, record
from haulhouse.functions.clock import elapsed_hours
from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.operators.combine import with_shuffle_hint
from haulhouse.operators.keys import with_dense_key
from haulhouse.session import bounded_memory
from haulhouse.sources.buckets import BucketSpec
from haulhouse.sources.extract import with_distinct_links
from haulhouse.sources.scratch import IterationStore, materialize, releasing_scratch

_ENTRIES_PER_BUCKET = 10_000_000
# To avoid skew, levels that co-occur with many others (such as a vehicle type) are salted across buckets.
_CELLS_PER_PIECE = 20_000
_NODE_BITS = 40


def estimate_driver_pace(source: Tables, prior_trips: float = 10.0) -> DataFrame:
    """Return each main driver's ``trips`` and ``time_factor`` versus plan, controlling for route and vehicle type.

    A factor above 1 is slower than average. A simple mean would confound driver pace with poor route planning. Only
    single-route trips with planned hours are used, and each effect is shrunk with a pseudo-count of ``prior_trips``.
    """
    source = with_distinct_links(source)
    observations = (
        views.trips(source["shipments"])
        .join(views.sole_routes(source), "shipment_id")
        .join(views.main_driver_links(source), "shipment_id")
        .join(
            source["routes"]
            .filter(F.col("planned_hours") > 0)
            .select("route_id", "planned_hours"),
            "route_id",
        )
        .join(source["vehicles"].select("plate", "vehicle_type"), "plate", "left")
        .select(
            "worker_id",
            "route_id",
            F.coalesce("vehicle_type", F.lit("")).alias("vehicle_type"),
            F.log(
                elapsed_hours("departed_at", "arrived_at") / F.col("planned_hours")
            ).alias("pace"),
        )
    )
    with bounded_memory(observations.sparkSession):
        trips = materialize(observations)
    centered = trips.withColumn(
        "pace", F.col("pace") - (trips.agg(F.avg("pace")).first()[0] or 0.0)
    )
    effects = fit_ridge_effects(
        centered, ["worker_id", "route_id", "vehicle_type"], "pace", prior_trips
    )
    driver_effects = effects.filter(F.col("factor") == "worker_id")
    return driver_effects.select(
        *alias_columns(
            worker_id="level", trips="observations", time_factor=F.exp("effect")
        )
    )


def fit_ridge_effects(
    rows: DataFrame,
    factors: Sequence[str],
    target_column: str,
    penalty: float,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Fit a ridge regression and return the ``effect`` and ``observations`` for each ``factor`` and ``level``.

    Factors must be non-null string columns. ``target_column`` is modelled as the sum of a row's level effects, with
    L2 regularisation of strength ``penalty``. Each effect is accurate to within ``tolerance``. The sparse normal
    equations are solved by preconditioned conjugate gradients, so the driver collects only a few sums per iteration.
    The matrix is written once as a bucketed table; iterations shuffle only search directions and matrix-vector products.
    """
    store = IterationStore(rows.sparkSession)
    cells = store.save(
        "cells",
        rows.groupBy(*factors).agg(
            *alias_columns(_n=F.count("*"), _total=F.sum(target_column))
        ),
    )
    with releasing_scratch():
        levels = store.save("levels", _levels(cells, factors))
    max_entries = cells.count() * len(factors) * (len(factors) - 1)
    num_buckets = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(max_entries / _ENTRIES_PER_BUCKET),
    )
    with bounded_memory(cells.sparkSession):
        matrix = store.save(
            "matrix",
            _build_off_diagonal_entries(cells, levels, factors),
            BucketSpec("slot", num_buckets),
        )

    diagonal = F.col("observations") + penalty
    residual = F.col("residual")
    direction = F.col("direction")
    state = levels.select(
        "node",
        "pieces",
        "observations",
        *alias_columns(effect=F.lit(0.0), residual="total"),
    )
    state = state.withColumn("direction", residual / diagonal)
    while True:
        salted_state = state.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        )
        directions = salted_state.select(
            _encode_slot(F.col("node"), F.col("piece")).alias("slot"), "direction"
        )
        terms = matrix.join(directions.hint("shuffle_hash"), "slot")
        off_diagonal_sums = terms.groupBy("node").agg(
            F.sum(F.col("n") * direction).alias("pull")
        )
        with_matvec = state.join(off_diagonal_sums.hint("shuffle_hash"), "node", "left")
        with_matvec = with_matvec.withColumn(
            "pull", F.coalesce("pull", F.lit(0.0)) + diagonal * direction
        )
        state = store.save("state", with_matvec, BucketSpec("node", num_buckets))
        matvec = F.col("pull")
        products = [
            residual**2,
            residual**2 / diagonal,
            direction * matvec,
            residual * matvec / diagonal,
            matvec**2 / diagonal,
        ]
        residual_norm_sq, rho, curvature, cross_term, matvec_norm_sq = state.agg(
            *map(F.sum, products)
        ).first()
        # All eigenvalues are at least the penalty, so each effect's error is bounded by residual norm / penalty.
        if (residual_norm_sq or 0) <= (tolerance * penalty) ** 2:
            solution = with_shuffle_hint(levels).join(
                state.select("node", "effect"), "node"
            )
            return store.finish(
                solution.select("factor", "level", "observations", "effect")
            )
        alpha = rho / curvature
        beta = (rho - 2 * alpha * cross_term + alpha**2 * matvec_norm_sq) / rho
        updated = state.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        state = updated.withColumn(
            "direction", residual / diagonal + beta * direction
        ).drop("pull")


def _levels(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return each factor level with its numeric key (``node``), totals and number of salt values (``pieces``)."""
    factor_levels = F.inline(
        F.array(*(record(factor=F.lit(factor), level=factor) for factor in factors))
    )
    aggregates = alias_columns(
        observations=F.sum("_n"),
        total=F.sum("_total"),
        pieces=F.ceil(F.count("*") / _CELLS_PER_PIECE),
    )
    levels = (
        cells.select(factor_levels, "_n", "_total")
        .groupBy("factor", "level")
        .agg(*aggregates)
    )
    return with_dense_key(levels, ["factor", "level"], "node")


def _build_off_diagonal_entries(
    cells: DataFrame, levels: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Return co-occurrence counts ``n`` by ``node`` and the other node's salted join key, ``slot``."""
    for factor in factors:
        factor_levels = levels.filter(F.col("factor") == factor)
        node_lookup = factor_levels.select(
            F.col("level").alias(factor), F.struct("node", "pieces").alias("_number")
        )
        cells = (
            cells.join(node_lookup, factor)
            .drop(factor)
            .withColumnRenamed("_number", factor)
        )
    pairs = (
        record(
            node=left["node"],
            slot=_encode_slot(
                right["node"], F.pmod(F.xxhash64(left["node"]), right["pieces"])
            ),
        )
        for left, right in permutations(map(F.col, factors), 2)
    )
    entries = cells.select(
        F.inline(F.array(*pairs).cast("array<struct<node:bigint,slot:bigint>>")), "_n"
    )
    return entries.groupBy("slot", "node").agg(F.sum("_n").alias("n"))


def _encode_slot(node: Column, salt: Column) -> Column:
    return F.shiftleft(salt, _NODE_BITS) + node
