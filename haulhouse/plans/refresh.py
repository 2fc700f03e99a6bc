"""Full refresh of the star schema from the source tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from haulhouse.audits.constraints import check_integrity
from haulhouse.defaults import EXTRACT_DAY
from haulhouse.model import star as model
from haulhouse.model.source import SHIPMENTS
from haulhouse.model.table import Table, Tables
from haulhouse.operators.combine import run_in_parallel
from haulhouse.operators.keys import with_sparse_key
from haulhouse.plans.options import STRICT, LoadOptions
from haulhouse.session import bounded_memory
from haulhouse.sources.extract import Extract
from haulhouse.sources.scratch import materialize, releasing_scratch
from haulhouse.sources.store import Store, create_scratch_store
from haulhouse.warehouse import dimensions, facts
from haulhouse.warehouse.calendar import Calendar, date_dimension

STAGES = {
    "calendar": (model.DIM_DATE,),
    "simple_dimensions": (model.DIM_VEHICLE, model.DIM_CARGO_TYPE, model.DIM_ROLE),
    "composite_dimensions": (model.DIM_WORKER, model.DIM_CUSTOMER, model.DIM_ROUTE),
    "fact": (model.FACT_SHIPMENT,),
    "bridges": model.BRIDGES,
}
_DEPENDENCY_LEVELS = (model.DIMENSIONS, (model.FACT_SHIPMENT,), model.BRIDGES)


def refresh(
    spark: SparkSession,
    source: Tables,
    root: str,
    calendar: Calendar,
    options: LoadOptions = STRICT,
    stop_after: str | None = None,
) -> Store:
    """Rebuild all ten tables of the warehouse under ``root``, or the stages up to and including ``stop_after``.

    Finished stages are committed as drafts, from which :func:`resume` can continue. Readers keep seeing the
    previous version until the new one is complete and its constraints have been checked.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"The stages are {', '.join(STAGES)}, not {stop_after}.")
    star = Store(spark, root, drafts=True)
    if SHIPMENTS.name in star:
        raise ValueError(
            f"{root} holds source tables, which a refresh would drop. Give the star a store of its own."
        )
    star.clear()
    settings = {
        "calendar": calendar.to_note(),
        "options": asdict(options),
        "source_version": _get_source_version(source),
    }
    star.commit(draft=True, finished_stages=[], **settings)
    return _run_stages(source, star, stop_after)


def resume(spark: SparkSession, source: Tables, root: str) -> Store:
    """Resume the latest refresh under ``root`` with its original settings, skipping committed stages.

    ``source`` must be unchanged since the refresh started. This is only verified if it is a store.
    """
    star = Store(spark, root, drafts=True)
    if "finished_stages" not in star.notes:
        raise ValueError(f"No refresh has begun under {root}.")
    if star.notes["source_version"] != _get_source_version(source):
        raise ValueError(
            "The source has changed since the refresh began. Start a new refresh."
        )
    return _run_stages(source, star)


def build_partial_star(
    spark: SparkSession, source: Tables, calendar: Calendar, *tables: Table
) -> Store:
    """Build a temporary warehouse with only ``tables`` and their dependencies, for ad hoc queries."""
    required_tables = set(tables)
    for table in reversed(model.STAR_TABLES):
        if table in required_tables:
            required_tables.update(field.parent for field in table.references)
    star = create_scratch_store(spark)
    for level in _DEPENDENCY_LEVELS:
        _load_tables(
            source, star, calendar, required_tables.intersection(level), LoadOptions()
        )
    star.commit(calendar=calendar.to_note())
    return star


def build_star_from_extract(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Store:
    """Run :func:`build_partial_star` on an extract, as of the extract date."""
    return build_partial_star(
        spark, Extract(spark, data_dir), Calendar(EXTRACT_DAY), *tables
    )


def _get_source_version(source: Tables) -> int | None:
    return source.version if isinstance(source, Store) else None


def _run_stages(source: Tables, star: Store, stop_after: str | None = None) -> Store:
    calendar = Calendar.from_note(star.notes["calendar"])
    options = LoadOptions(**star.notes["options"])
    requested_stages = list(STAGES)[
        : list(STAGES).index(stop_after) + 1 if stop_after else None
    ]
    pending_stages = [
        stage
        for stage in requested_stages
        if stage not in star.notes["finished_stages"]
    ]
    for level in _DEPENDENCY_LEVELS:
        # The three dimension stages are independent, so they run in parallel.
        if stages := [stage for stage in pending_stages if STAGES[stage][0] in level]:
            _load_tables(
                source,
                star,
                calendar,
                [table for stage in stages for table in STAGES[stage]],
                options,
            )
            star.commit(
                draft=True, finished_stages=[*star.notes["finished_stages"], *stages]
            )
    if stop_after:
        return star
    check_integrity(star, model.STAR_TABLES, strict=options.strict)
    star.commit()
    return star


def _load_tables(
    source: Tables,
    star: Store,
    calendar: Calendar,
    tables: Iterable[Table],
    options: LoadOptions,
) -> None:
    """Build and write ``tables`` in parallel. Every table they reference must already be in ``star``."""
    builders = {
        model.DIM_DATE: lambda: date_dimension(calendar.dates(star.spark)),
        model.DIM_ROLE: lambda: dimensions.role_dimension(star.spark),
        model.DIM_VEHICLE: lambda: dimensions.vehicle_dimension(source),
        model.DIM_CARGO_TYPE: lambda: dimensions.cargo_type_dimension(source),
        model.DIM_WORKER: lambda: dimensions.worker_dimension(source),
        model.DIM_CUSTOMER: lambda: dimensions.customer_dimension(source),
        model.DIM_ROUTE: lambda: dimensions.route_dimension(source),
        model.FACT_SHIPMENT: lambda: _assign_fact_keys(
            facts.fact_rows(source, star, calendar), options
        ),
        model.BRIDGE_CREW: lambda: facts.crew_bridge(source, star),
        model.BRIDGE_CARGO: lambda: facts.cargo_bridge(source, star),
    }
    with bounded_memory(star.spark), releasing_scratch():
        run_in_parallel(
            star.spark,
            lambda t: star.replace(
                t.name, builders[t](), buckets=options.buckets_of(t)
            ),
            tables,
        )


def _assign_fact_keys(df: DataFrame, options: LoadOptions) -> DataFrame:
    """Add sparse surrogate keys. Consecutive keys would need a global sort and a second write of the largest table."""
    keyed_df = with_sparse_key(df, "shipment_key")
    # Bucketing shuffles by the key, so materialize it first: a retried task may assign different keys.
    return materialize(keyed_df) if options.buckets else keyed_df
