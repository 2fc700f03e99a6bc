"""Tests that jobs limit memory use and shuffle volume under Spark's default broadcast threshold."""

import re
from base64 import b64encode
from datetime import date
from zlib import crc32

import numpy as np
import pytest

from haulhouse.analytics import queries as analytics
from haulhouse.changes import queries as changes
from haulhouse.learning import effects
from haulhouse.model.star import STAR_TABLES
from haulhouse.plans import queries as jobs
from haulhouse.plans.refresh import build_star_from_extract
from haulhouse.reports import source as source_reports
from haulhouse.reports.shared import ReportOptions
from haulhouse.session import bounded_memory, create_child_session
from haulhouse.sources.extract import Extract, with_distinct_links
from haulhouse.warehouse import facts
from haulhouse.warehouse.calendar import Calendar
from tests.support.extracts import (
    MASTER_DATA,
    make_feed_record,
    with_link_tables,
    shipment,
    write_extract,
)
from tests.support.plans import find_broadcast_columns, get_executed_plan, written_plans

SHIPMENT_COUNT = 60_000


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write many shipments with synthetic IDs to files under 1 MB, plus a change feed that reroutes each one."""
    ids = [
        b64encode(crc32(i.to_bytes(4)).to_bytes(4)).decode()[:6]
        for i in range(SHIPMENT_COUNT)
    ]
    update = {
        "departed_at": "2025-01-10 08:00",
        "route_ids": ["T2"],
        "cargo_type_ids": ["G1"],
        "worker_ids": ["W1"],
    }
    feed = [
        make_feed_record(i, "U", shipment_id, **update)
        for i, shipment_id in enumerate(ids)
    ]
    tables = MASTER_DATA | with_link_tables(*map(shipment, ids))
    return write_extract(tmp_path_factory.mktemp("bulky"), **tables, shipment_feed=feed)


def test_name_matching_does_not_broadcast_names_or_variants(spark, tmp_path):
    # The customer names are synthetic.
    customers = [
        ("K1", "north", "Acme"),
        ("K2", "north", "acme "),
        ("K3", "south", "Acmes"),
        ("K4", "south", "Bolt"),
    ]
    with written_plans() as plans:
        matches = analytics.customer_name_matches(
            spark, write_extract(tmp_path, freight_customers=customers)
        )
    assert find_broadcast_columns(*plans, get_executed_plan(matches)) == set()
    assert sorted(matches.collect()) == [
        ("K1", "K2", 0, True),
        ("K1", "K3", 1, False),
        ("K2", "K3", 1, False),
    ]


def test_source_reports_do_not_broadcast_shipments_or_links(spark, bulky_dir):
    with written_plans() as plans:
        jobs.src_reports_publish(spark, bulky_dir)
    reports = source_reports.all_reports(ReportOptions()).values()
    broadcast = find_broadcast_columns(
        *plans,
        *(get_executed_plan(report(Extract(spark, bulky_dir))) for report in reports),
    )
    assert "cargo_name" in broadcast
    assert "shipment_id" not in broadcast


@pytest.mark.parametrize(
    ("given", "within"),
    [(None, "256k"), ("10MB", "256k"), ("4096", "4096"), ("-1", "-1")],
)
def test_bounded_memory_only_lowers_limits_and_restores_config_on_exit(
    spark, given, within
):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    session = create_child_session(spark, {config_key: given} if given else {})
    original_settings = session.conf.getAll
    with pytest.raises(OSError, match="made-up outage"), bounded_memory(session):
        assert session.conf.get(config_key) == within
        raise OSError("made-up outage")
    assert session.conf.getAll == original_settings


def test_full_run_does_not_broadcast_shipments_links_or_facts(spark, bulky_dir):
    with written_plans() as plans:
        counts = jobs.load_refresh_report_run(spark, bulky_dir)
    assert not {"shipment_id", "shipment_key"} & find_broadcast_columns(*plans)
    assert ("star", "bridge_cargo", SHIPMENT_COUNT) in counts.collect()


@pytest.mark.parametrize("factors", [["worker"], ["worker", "route", "kind"]])
def test_ridge_solver_does_not_reshuffle_normal_equations(
    cluster_like, monkeypatch, factors
):
    monkeypatch.setattr(effects, "_CELLS_PER_PIECE", 4, raising=False)
    trips = [(f"w{n % 5}", f"r{n * n % 7}", f"k{n % 2}", n % 11 / 5) for n in range(60)]
    trips_df = cluster_like.createDataFrame(
        trips, "worker string, route string, kind string, pace double"
    )
    with written_plans() as plans:
        actual = dict(
            effects.fit_ridge_effects(trips_df, factors, "pace", 10.0)
            .select("level", "effect")
            .collect()
        )

    solver_plans = [plan for plan in plans if "partial_sum((cast(n#" in plan]
    assert solver_plans
    assert all(
        re.search(r"FileScan parquet \S*\bn#\S* Batched: true, Bucketed: true", plan)
        for plan in solver_plans
    )
    levels = sorted({level for trip in trips for level in trip[: len(factors)]})
    design = np.array([[level in trip for level in levels] for trip in trips], float)
    paces = [t[3] for t in trips]
    solution = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)), design.T @ paces
    )
    assert actual == pytest.approx(dict(zip(levels, solution)), abs=5e-4)


def count_key_check_partitions(*plans: str) -> int:
    """Return the number of shuffle partitions used by the primary key check."""
    return int(
        re.search(r"Exchange hashpartitioning\(table#[^)]*, (\d+)\)", "".join(plans))[1]
    )


def test_merged_links_are_read_without_broadcast_or_sort(spark, bulky_dir):
    links = changes.shipment_links_merge(spark, bulky_dir)
    assert not re.search("Broadcast|Sort", get_executed_plan(links))
    assert dict(links.groupBy("linked_id").count().collect()) == dict.fromkeys(
        ["T2", "G1", "W1"], SHIPMENT_COUNT
    )


def test_star_load_does_not_shuffle_timestamps_and_deduplicates_links_by_shipment(
    cluster_like, tmp_path
):
    tables = (
        MASTER_DATA
        | with_link_tables(shipment("S1", toll_cost=5), shipment("S2"))
        | {"shipment_crew": []}
    )
    folder = write_extract(tmp_path, **tables)
    star = build_star_from_extract(cluster_like, folder, *STAR_TABLES)
    fact_plan = get_executed_plan(
        facts.fact_rows(
            Extract(cluster_like, folder), star, Calendar(date(2025, 6, 30))
        )
    )
    assert not re.search(
        r"Exchange hashpartitioning.*\n.*(departed|arrived)_at", fact_plan
    )
    bridge_plan = get_executed_plan(
        facts.cargo_bridge(with_distinct_links(Extract(cluster_like, folder)), star)
    )
    assert not re.search(
        r"Exchange hashpartitioning\(shipment_id#\d+, cargo_type_id#", bridge_plan
    )
    assert facts.monthly_control_totals(star).collect() == [("2025-01", 2, 2, 5, 0, 2)]
