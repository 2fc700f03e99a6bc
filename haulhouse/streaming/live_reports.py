"""Reports that are maintained incrementally as shipments are inserted, updated and deleted.

A streaming aggregation can only accumulate, but an update must also retract the shipment's previous
contribution. Each report therefore keeps a ledger of per-shipment contributions. A batch replaces the entries of
changed shipments, applies the delta to the running totals, and recomputes only the affected part of the report.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.changes.feed import extract_table_rows
from haulhouse.changes.merge import log_latest_changes
from haulhouse.functions import clock
from haulhouse.functions.amounts import zero_if_null
from haulhouse.functions.text import label
from haulhouse.model import views
from haulhouse.model.source import SHIPMENT_ROUTES, SHIPMENTS
from haulhouse.model.table import Tables
from haulhouse.operators.conform import any_of
from haulhouse.operators.ranking import top_with_ties
from haulhouse.reports.shared import TOP_ROUTE_RANKS, UNDERUSED_THRESHOLD_DAYS
from haulhouse.sources.scratch import materialize
from haulhouse.sources.store import Store
from haulhouse.streaming.inbox import Inbox

LEDGER_TABLE = "ledger"
TOTALS_TABLE = "totals"
REPORT_TABLE = "report"

_FEED_COLUMNS = "feed_id changed_at op shipment_id customer_id plate departed_at toll_cost route_ids".split()


@dataclass(frozen=True)
class LiveReport:
    """An incrementally maintained report built from additive measures.

    ``contributions`` maps the source tables to rows of ``shipment_id``, the grouping columns in ``cell`` and the
    long-typed measures in ``amounts``. ``draw`` builds report rows from the group totals and master data.
    ``section`` is the recomputation key: groups that differ in it must not affect each other's report rows.
    """

    cell: tuple[str, ...]
    section: tuple[str, ...]
    amounts: tuple[str, ...]
    contributions: Callable[[Tables], DataFrame]
    draw: Callable[[DataFrame, Tables], DataFrame]

    def follow(self, source: Tables, inbox: Inbox, store: Store) -> None:
        """Update the stored report with new records from the inbox.

        The first run bootstraps from the shipments in ``source``; later runs read only its master data.
        """
        if REPORT_TABLE not in store:
            with store.transaction():
                ledger = store.replace(LEDGER_TABLE, self.contributions(source))
                totals = store.replace(TOTALS_TABLE, self._net(ledger, *self.cell))
                store.replace(REPORT_TABLE, self.draw(totals, source))
        inbox.drain(
            inbox.records().select(*_FEED_COLUMNS),
            store,
            lambda batch: self._post(batch, source, store),
        )

    def _post(self, batch: DataFrame, master_data: Tables, store: Store) -> None:
        latest_changes = log_latest_changes(store, batch)
        changed = {
            table.name: extract_table_rows(latest_changes, table)
            for table in (SHIPMENTS, SHIPMENT_ROUTES)
        }
        additions = materialize(self.contributions(ChainMap(changed, master_data)))
        ids = latest_changes.select("shipment_id")
        retractions = store.matching(LEDGER_TABLE, ids).withColumns(
            {amount: -F.col(amount) for amount in self.amounts}
        )
        deltas = materialize(self._net(additions.unionByName(retractions), *self.cell))
        store.upsert(LEDGER_TABLE, additions, ids)

        group_keys = deltas.select(*self.cell)
        store.upsert(
            TOTALS_TABLE,
            self._net(
                store.matching(TOTALS_TABLE, group_keys).unionByName(deltas), *self.cell
            ),
            group_keys,
        )

        section_keys = deltas.select(*self.section).distinct()
        store.upsert(
            REPORT_TABLE,
            self.draw(store.matching(TOTALS_TABLE, section_keys), master_data),
            section_keys,
        )

    def _net(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Sum the measures by ``group_cols``, dropping groups whose sums are all zero."""
        sums = df.groupBy(*group_cols).agg(
            *(F.sum(amount).alias(amount) for amount in self.amounts)
        )
        return sums.filter(any_of(F.col(amount) != 0 for amount in self.amounts))


def _monthly_departures(source: Tables) -> DataFrame:
    return views.departures(source["shipments"]).withColumn(
        "year_month", clock.year_month("departed_at")
    )


def monthly_tolls() -> LiveReport:
    """Define the report of tolls by departure month and destination type, matching the one on the normalised tables."""

    def compute_contributions(source: Tables) -> DataFrame:
        copies = F.col("copies")
        return (
            _monthly_departures(source)
            .join(source["shipment_routes"], "shipment_id")
            .join(views.route_destination_types(source), "route_id")
            .select(
                "shipment_id",
                "year_month",
                "destination_type",
                copies.alias("legs"),
                zero_if_null(F.when(F.isnotnull("toll_cost"), copies)).alias(
                    "legs_with_toll"
                ),
                zero_if_null(F.col("toll_cost") * copies).alias("tolls"),
            )
        )

    def build_report(totals: DataFrame, _: Tables) -> DataFrame:
        total_tolls = F.when(F.col("legs_with_toll") > 0, F.col("tolls"))
        return totals.select(
            "year_month", "destination_type", total_tolls.alias("total_tolls")
        )

    group_cols = ("year_month", "destination_type")
    return LiveReport(
        group_cols,
        group_cols,
        ("legs", "legs_with_toll", "tolls"),
        compute_contributions,
        build_report,
    )


def top_routes(ranks: int = TOP_ROUTE_RANKS) -> LiveReport:
    """Define the report of each month's top route IDs by shipment count, including ties."""

    def compute_contributions(source: Tables) -> DataFrame:
        legs = _monthly_departures(source).join(
            source["shipment_routes"], "shipment_id"
        )
        return legs.select(
            "shipment_id",
            "year_month",
            "route_id",
            F.lit(1).cast("long").alias("shipments"),
        )

    def build_report(totals: DataFrame, _: Tables) -> DataFrame:
        ranked_routes = top_with_ties(
            totals, ["year_month"], "shipments", ranks, "route_rank"
        )
        return ranked_routes.select("year_month", "route_id", "route_rank", "shipments")

    return LiveReport(
        ("year_month", "route_id"),
        ("year_month",),
        ("shipments",),
        compute_contributions,
        build_report,
    )


def underused_vehicles(below_days: int = UNDERUSED_THRESHOLD_DAYS) -> LiveReport:
    """Define the report of known vehicles with at least one but fewer than ``below_days`` departure days in a month."""

    def compute_contributions(source: Tables) -> DataFrame:
        day = F.dayofmonth("departed_at").alias("day")
        departure_count = F.lit(1).cast("long").alias("departures")
        return _monthly_departures(source).select(
            "shipment_id", "plate", "year_month", day, departure_count
        )

    def build_report(totals: DataFrame, master_data: Tables) -> DataFrame:
        return (
            totals.groupBy("plate", "year_month")
            .agg(F.count("*").alias("active_days"))
            .filter(F.col("active_days") < below_days)
            .join(master_data["vehicles"], "plate")
            .select("plate", "year_month", label("vehicle_type"), "active_days")
        )

    return LiveReport(
        ("plate", "year_month", "day"),
        ("plate", "year_month"),
        ("departures",),
        compute_contributions,
        build_report,
    )
