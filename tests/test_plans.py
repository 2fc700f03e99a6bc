"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from haulhouse.model.star import STAR_TABLES
from haulhouse.operators.combine import lookup_join
from haulhouse.operators.graph.shortest_paths import advance_frontier
from haulhouse.operators.scan import before, with_window_aggregates
from haulhouse.plans.options import LoadOptions
from haulhouse.plans.refresh import build_star_from_extract, refresh
from haulhouse.plans.source_reload import reload_source
from haulhouse.reports import source as source_reports
from haulhouse.reports import sql as reports_sql
from haulhouse.reports import star as star_reports
from haulhouse.reports.shared import ReportOptions
from haulhouse.session import create_child_session
from haulhouse.sources.extract import Extract
from haulhouse.sources.scratch import materialize
from haulhouse.sources.store import Store
from haulhouse.warehouse import facts
from haulhouse.warehouse.calendar import Calendar
from tests.support.compare import assert_same_rows, sql_rows

JUNE_CALENDAR = Calendar(date(2025, 6, 30))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def find_table_scan(table: str, df: DataFrame) -> str:
    (line,) = (
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and re.search(rf"/{table}[./]", line)
    )
    return line


@pytest.fixture(scope="module")
def session(cluster_like) -> SparkSession:
    """Create a session with a 1 KB skewed-partition threshold and untruncated scan metadata in its plans."""
    settings = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    return create_child_session(cluster_like, settings)


@pytest.fixture(scope="module")
def source(session, sample_dir) -> Extract:
    return Extract(session, sample_dir)


@pytest.fixture(scope="module")
def star(spark, session, sample_dir) -> Store:
    return Store(session, build_star_from_extract(spark, sample_dir, *STAR_TABLES).root)


def test_reports_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    source, star
):
    reports = source_reports.all_reports(ReportOptions()) | star_reports.all_reports(
        ReportOptions()
    )
    for report in reports.values():
        assert not re.search(
            "Python|Cartesian|NestedLoop|SinglePartition",
            get_physical_plan(report({**source, **star})),
        )


def test_scans_prune_unused_columns(source):
    scan = find_table_scan("shipments", source_reports.cargo_volume(source))
    assert scan.endswith(
        "ReadSchema: struct<shipment_id:string,weight_tons:decimal(10,2)>"
    )


def test_filters_are_pushed_down_to_scans(source, star):
    assert "EqualTo(crew_role,Conductor Principal)" in find_table_scan(
        "workers", source_reports.driver_performance(source)
    )
    assert "GreaterThan(toll_cost,0.00)" in find_table_scan(
        "fact_shipment", star_reports.monthly_tolls(star)
    )
    assert "LessThan(departed_at,2025-07-01T00:00)" in find_table_scan(
        "shipments", facts.fact_rows(source, star, JUNE_CALENDAR)
    )


def test_top_routes_applies_window_group_limit_before_shuffle(source):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_physical_plan(source_reports.top_routes(source)),
    )


def test_fact_load_forces_broadcast_of_calendar_only(source, star):
    assert (
        get_physical_plan(facts.fact_rows(source, star, JUNE_CALENDAR)).count(
            "BroadcastExchange"
        )
        == 1
    )


def test_only_frontier_nodes_are_joined_to_edges(session):
    best_expr = "named_struct('distance', id, 'source', 'a', 'legs', 0, 'is_new', id = 3) AS best"
    reached = materialize(session.range(9).selectExpr("id AS node", best_expr))
    edges = materialize(
        session.range(9).selectExpr(
            "id AS src", "id + 1 AS dst", "1L AS length", "1 AS legs"
        )
    )
    frontier_plan = get_physical_plan(advance_frontier(reached, edges, 1)).split(
        "Exchange hashpartitioning(coalesce(_looked_up_src"
    )[1]
    assert re.search(r"Filter .*\.is_new", frontier_plan.partition("FileScan")[0])


def test_window_aggregates_carry_over_only_partition_boundary_groups(session):
    input_df = session.range(100).selectExpr("id", "id % 50 AS team")
    assert re.search(
        r"= _first#\d+\) OR",
        get_physical_plan(
            with_window_aggregates(
                input_df, ["team"], ["id"], total=before(F.sum, "id")
            )
        ),
    )


def test_lookup_join_splits_skewed_key_when_plain_join_does_not(session):
    skewed_df = session.range(30_000, numPartitions=8).withColumn(
        "team", F.expr("if(id % 3 = 0, 0, id % 1000)")
    )
    counts_df = skewed_df.groupBy("team").count()
    assert "skew=true" not in get_final_plan(skewed_df.join(counts_df, "team"))
    assert "skew=true" in get_final_plan(lookup_join(skewed_df, counts_df, ["team"]))


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("shipments", "customer_id"),
        ("shipments", "plate"),
        ("shipment_routes", "route_id"),
        ("shipment_crew", "worker_id"),
    ],
)
def test_star_load_splits_skewed_join_keys(source, star, table, column):
    skewed_key = F.when(
        F.expr("xxhash64(shipment_id) % 3 = 0"), source[table].first()[column]
    ).otherwise(F.col(column))
    skewed = {
        **source,
        table: source[table].withColumn(column, skewed_key).repartition(8),
    }
    df = (
        facts.crew_bridge(skewed, star)
        if column == "worker_id"
        else facts.fact_rows(skewed, star, JUNE_CALENDAR)
    )
    assert re.search(rf"Join\(skew=true\) \[[^]]*{column}", get_final_plan(df))


def test_bucketed_shipments_join_links_without_shuffle(
    spark, session, awkward_dir, store
):
    reload_source(Extract(spark, awkward_dir), store, LoadOptions(buckets=4))
    report = source_reports.cost_per_ton(Store(session, store.root))
    assert "hashpartitioning(shipment_id" not in get_physical_plan(report)
    unbucketed = {name: spark.read.parquet(*store.folders(name)) for name in store}
    assert_same_rows(report, source_reports.cost_per_ton(unbucketed))


def test_bucketed_fact_joins_bridges_without_shuffle_after_load_and_compaction(
    spark, session, awkward_dir, store
):
    star = refresh(
        spark,
        Extract(spark, awkward_dir),
        store.root,
        JUNE_CALENDAR,
        LoadOptions(buckets=4),
    )
    expected = sql_rows(awkward_dir, reports_sql.STAR_CARGO_VOLUME)
    assert "hashpartitioning(shipment_key" not in get_physical_plan(
        star_reports.cargo_volume(Store(session, store.root))
    )

    updates_df = star["fact_shipment"].filter("toll_cost > 0")
    star.upsert("fact_shipment", updates_df, updates_df.select("shipment_key"))
    assert_same_rows(star_reports.cargo_volume(star), expected)

    with star.transaction():
        star.compact("fact_shipment")
    report = star_reports.cargo_volume(Store(session, store.root))
    assert "hashpartitioning(shipment_key" not in get_physical_plan(report)
    assert_same_rows(report, expected)
