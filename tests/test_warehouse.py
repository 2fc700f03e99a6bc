from datetime import date

import pytest
from haulhouse.changes.feed import get_latest_changes
from haulhouse.model.star import (
    BRIDGE_CREW,
    DIM_CUSTOMER,
    DIM_VEHICLE,
    FACT_SHIPMENT,
    STAR_TABLES,
)
from haulhouse.plans.options import LoadOptions
from haulhouse.plans.refresh import build_partial_star, refresh, resume
from haulhouse.plans.sql import STAR_MONTHLY_TOTALS
from haulhouse.sources.extract import Extract
from haulhouse.sources.store import Store
from haulhouse.warehouse import facts, queries, sql
from haulhouse.warehouse.calendar import Calendar, date_dimension
from tests.support.compare import (
    assert_same_result,
    assert_same_rows,
    rows,
    spark_result,
    sql_result,
    sql_rows,
)
from tests.support.extracts import with_link_tables, shipment
from tests.support.failures import losing_executors, stop_after_writing

JUNE_CALENDAR = Calendar(date(2025, 6, 30))


@pytest.mark.parametrize(
    ("query", "stated", "unique"),
    [
        pytest.param(queries.fact_shipment, sql.FACT_ROWS, ["shipment_key"], id="fact"),
        pytest.param(
            queries.bridge_crew,
            sql.CREW_BRIDGE_ROWS,
            ["shipment_key", "worker_id"],
            id="crew",
        ),
        pytest.param(
            queries.bridge_cargo,
            sql.CARGO_BRIDGE_ROWS,
            ["shipment_key", "cargo_type_id"],
            id="cargo",
        ),
    ],
)
def test_fact_and_bridge_tables_match_reference_sql(
    spark, data_dir, query, stated, unique
):
    result_df = query(spark, data_dir)
    assert_same_result(
        spark_result(result_df.drop("shipment_key")), sql_result(data_dir, stated)
    )
    keys = rows(result_df, *unique)
    assert len(set(keys)) == len(keys)
    assert all(key[0] is not None for key in keys)


def test_date_dimension_spans_five_years_ending_on_load_date(spark):
    date_rows = rows(date_dimension(JUNE_CALENDAR.dates(spark)))
    assert len(date_rows) == 1825
    assert date_rows[0] == (20200702, date(2020, 7, 2), 2020, 7, "Julio", 3, "Jueves")
    assert date_rows[-1] == (20250630, date(2025, 6, 30), 2025, 6, "Junio", 2, "Lunes")
    assert Calendar().as_of == date.today()
    with pytest.raises(ValueError):
        Calendar(days=0)


def test_measure_overflow_fails_load_only_for_rows_included_in_fact_table(
    spark, extract
):
    overflow_fields = {"fuel_cost": 10**10}
    source = extract(
        **with_link_tables(
            shipment("first", "2020-07-02 00:00"),
            shipment("last", "2025-06-30 23:59:59"),
            shipment("early", "2020-07-01 23:59:59", **overflow_fields),
            shipment("late", "2025-07-01 00:00", **overflow_fields),
            shipment("never", None, **overflow_fields),
            shipment("ghost", plate="P9", **overflow_fields),
        )
    )
    fact_df = build_partial_star(spark, source, JUNE_CALENDAR, FACT_SHIPMENT)[
        "fact_shipment"
    ]
    assert_same_rows(fact_df.select("shipment_id"), [("first",), ("last",)])
    with pytest.raises(Exception, match="fuel_cost does not fit"):
        facts.leg_measures(source).collect()


def test_interrupted_refresh_stays_unpublished_and_resume_skips_completed_stages(
    spark, extract, store
):
    refresh(
        spark, extract(**with_link_tables(shipment("old"))), store.root, JUNE_CALENDAR
    )
    source = extract(**with_link_tables(shipment("S1"), shipment("S2")))

    with stop_after_writing("dim_route"):
        refresh(spark, source, store.root, JUNE_CALENDAR)
    with stop_after_writing("bridge_crew"):
        resume(spark, source, store.root)
    assert rows(Store(spark, store.root)["fact_shipment"], "shipment_id") == [("old",)]

    draft_store = Store(spark, store.root, drafts=True)
    committed_folders = {name: draft_store.folders(name) for name in draft_store}
    assert (
        "fact_shipment" in committed_folders and "bridge_crew" not in committed_folders
    )

    resume(spark, source, store.root)
    star = Store(spark, store.root)
    assert {name: star.folders(name) for name in committed_folders} == committed_folders
    assert {name: star[name].schema for name in star} == {
        table.name: table.schema for table in STAR_TABLES
    }
    assert rows(facts.monthly_control_totals(star)) == [("2025-01", 2, 2, 0, 2, 2)]


@pytest.mark.parametrize("buckets", [None, 4])
def test_key_uniqueness_and_referential_integrity_survive_executor_loss(
    cluster_like, awkward_dir, store, buckets
):
    with losing_executors(cluster_like):
        star = refresh(
            cluster_like,
            Extract(cluster_like, awkward_dir),
            store.root,
            JUNE_CALENDAR,
            LoadOptions(buckets=buckets),
        )
    assert_same_rows(
        facts.monthly_control_totals(star).drop("shipments"),
        sql_rows(awkward_dir, STAR_MONTHLY_TOTALS),
    )


def test_resume_fails_when_no_refresh_has_started(spark, extract, store):
    with pytest.raises(ValueError, match="No refresh has begun"):
        resume(spark, extract(), store.root)


def test_refresh_rejects_overwriting_source_and_resuming_after_source_change(
    spark, extract, store, tmp_path
):
    store.save_copies(extract(), ["shipments"])
    with pytest.raises(ValueError, match="holds source tables"):
        refresh(spark, store, store.root, JUNE_CALENDAR)

    refresh(spark, store, f"{tmp_path}/star", JUNE_CALENDAR, stop_after="calendar")
    store.save_copies(extract(shipments=[shipment("S1")]), ["shipments"])
    with pytest.raises(ValueError, match="source has changed"):
        resume(spark, store, f"{tmp_path}/star")
