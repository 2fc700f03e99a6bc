"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from haulhouse.changes.feed import CHANGED_TABLES
from haulhouse.cli import main
from haulhouse.sources.store import Store, UnfinishedJobError
from tests.support.compare import assert_same_rows, rows, sql_rows
from tests.support.extracts import (
    MASTER_DATA,
    make_feed_record,
    with_link_tables,
    shipment,
    write_extract,
)
from tests.support.failures import stop_after_writing

pytestmark = pytest.mark.usefixtures("spark")


def haulhouse(command_line: str) -> None:
    main(command_line.split())


def write_small_extract(folder: Path, fuel_cost: int = 10) -> str:
    return write_extract(
        folder,
        **MASTER_DATA,
        shipments=[
            shipment("S1", weight_tons="2", fuel_cost=fuel_cost),
            shipment("S2", weight_tons="5", notes="x" * 501),
        ],
        shipment_routes=[("S1", "T1"), ("S1", "T2"), ("S2", "T1")],
        shipment_cargo=[("S1", "G1"), ("S2", "G1")],
        shipment_feed=[
            make_feed_record(
                1,
                "I",
                "S3",
                departed_at="2025-07-01 08:00",
                weight_tons=7,
                route_ids=["T1"],
                cargo_type_ids=["G2"],
            )
        ],
    )


def read_published_report(spark, root: str, report: str) -> list[tuple]:
    """Read a report's Parquet files in filename order, as a non-Spark consumer would."""
    (folder,) = Store(spark, root).folders(report)
    files = sorted(Path(folder).glob("*.parquet"))
    return [
        tuple(row.values())
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def test_full_run_followed_by_incremental_update(spark, tmp_path, capsys):
    input_dir = write_small_extract(tmp_path / "in")
    output_dir = tmp_path / "out"
    haulhouse(
        f"run --input {input_dir} --output {output_dir} --as-of 2025-06-30 --days 400"
    )
    assert "star_top_routes" in capsys.readouterr().out
    assert read_published_report(
        spark, f"{output_dir}/reports", "src_cargo_volume"
    ) == [("Norte", "Fruit", 2), ("Sur", "Fruit", 2)]

    batch_args = (
        f"--batch {input_dir}/shipment_feed.parquet --source {output_dir}/source"
    )
    haulhouse(f"merge {batch_args}")
    haulhouse(
        f"roll-forward {batch_args} --warehouse {output_dir}/star --as-of 2025-07-01 --days 400"
    )
    haulhouse(f"compact {output_dir}/star")
    haulhouse(
        f"publish-star --warehouse {output_dir}/star --output {output_dir}/reports --below-days 1"
    )
    volume = read_published_report(spark, f"{output_dir}/reports", "star_cargo_volume")
    assert volume == [("Norte", "Fruit", 2), ("Sur", "Timber", 7), ("Sur", "Fruit", 2)]
    assert (
        read_published_report(spark, f"{output_dir}/reports", "star_underused_vehicles")
        == []
    )

    haulhouse(f"folders {output_dir}/reports")
    assert capsys.readouterr().out.count("(superseded)") == 6


def test_pipeline_stages_run_as_separate_commands(spark, tmp_path):
    input_dir = write_small_extract(tmp_path / "in")
    source_arg = f"--source {tmp_path}/source"
    warehouse_arg = f"--warehouse {tmp_path}/star"
    haulhouse(f"load-source --input {input_dir} {source_arg}")
    haulhouse(f"bulk-load --batch {input_dir}/shipment_feed.parquet {source_arg}")
    haulhouse(
        f"refresh {source_arg} {warehouse_arg} --as-of 2025-07-01 --stop-after fact"
    )
    haulhouse(f"resume {source_arg} {warehouse_arg}")
    haulhouse(f"add-customers {source_arg} {warehouse_arg}")
    haulhouse(f"publish-source {source_arg} --output {tmp_path}/reports --ranks 1")

    warehouse = Store(spark, f"{tmp_path}/star")
    assert_same_rows(
        warehouse["fact_shipment"].select("shipment_id"), [("S1",), ("S1",), ("S3",)]
    )
    assert rows(warehouse["dim_customer"], "customer_id", "is_placeholder") == [
        ("K1", False)
    ]
    top_routes = read_published_report(spark, f"{tmp_path}/reports", "src_top_routes")
    assert [row[0] for row in top_routes] == ["2025-01", "2025-01", "2025-07"]


def test_unfinished_refresh_blocks_other_warehouse_writes_until_resumed(
    spark, tmp_path
):
    old_dir = write_extract(
        tmp_path / "old", **MASTER_DATA, **with_link_tables(shipment("old"))
    )
    new_dir = write_extract(
        tmp_path / "new",
        **MASTER_DATA,
        **with_link_tables(shipment("S1"), shipment("S2")),
    )
    warehouse_arg = f"--warehouse {tmp_path}/star"
    haulhouse(f"refresh --source {old_dir} {warehouse_arg} --as-of 2025-06-30")
    haulhouse(
        f"refresh --source {new_dir} {warehouse_arg} --as-of 2025-06-30 --stop-after fact"
    )
    for command in (
        f"compact {tmp_path}/star",
        f"roll-forward --source {new_dir} {warehouse_arg} --batch {new_dir}/shipment_feed.parquet",
        f"add-customers --source {new_dir} {warehouse_arg}",
    ):
        with pytest.raises(UnfinishedJobError):
            haulhouse(command)

    haulhouse(f"resume --source {new_dir} {warehouse_arg}")
    haulhouse(f"compact {tmp_path}/star")
    assert_same_rows(
        Store(spark, f"{tmp_path}/star")["fact_shipment"].select("shipment_id"),
        [("S1",), ("S2",)],
    )


def test_archive_and_restore_preserve_data_even_after_interruption(
    spark, extract, store
):
    shipments = [
        shipment("S1", "2020-01-05 08:00", status=""),
        shipment("S2", "2020-08-05 08:00"),
        shipment("S3", None),
    ]
    source = extract(
        **with_link_tables(*shipments)
        | {"shipment_crew": [("S1", ""), ("S1", "W9"), ("unknown", "W1")]}
    )
    tables = [table.name for table in CHANGED_TABLES]
    store.save_copies(source, tables)

    with stop_after_writing("shipment_cargo"):
        haulhouse(f"archive --source {store.root} --as-of 2025-06-30")
    for as_of, retained_ids in {
        "2025-06-30": [("S2",), ("S3",)],
        "2025-12-31": [("S3",)],
    }.items():
        haulhouse(f"archive --source {store.root} --as-of {as_of}")
        assert_same_rows(
            Store(spark, store.root)["shipment_routes"].select("shipment_id"),
            retained_ids,
        )
    for month in ("2020-01", "2020-08", "2020-01"):
        haulhouse(f"restore --source {store.root} --month {month}")
    restored = Store(spark, store.root)
    assert restored["archived_shipments"].isEmpty()
    for name in tables:
        assert_same_rows(restored[name], source[name])


def test_shipments_round_trip_through_csv(spark, tmp_path, capsys):
    haulhouse(
        f"export-csv --source {write_small_extract(tmp_path / 'in')} --output {tmp_path}/out"
    )
    haulhouse(f"import-csv --input {capsys.readouterr().out} --output {tmp_path}/back")
    assert_same_rows(
        Store(spark, f"{tmp_path}/back")["shipments"].select("shipment_id"),
        [("S1",), ("S2",)],
    )


def test_trained_model_scores_undelivered_shipments(spark, awkward_dir, tmp_path):
    haulhouse(f"train --source {awkward_dir} --model {tmp_path}/model")
    haulhouse(
        f"score --source {awkward_dir} --model {tmp_path}/model --output {tmp_path}/out"
    )
    expected_sql = "SELECT shipment_id FROM shipments WHERE arrived_at IS NULL AND planned_arrival > planned_departure"
    scored = Store(spark, f"{tmp_path}/out")["trip_predictions"].dropna()
    assert_same_rows(scored.select("shipment_id"), sql_rows(awkward_dir, expected_sql))


def test_failed_stage_stops_downstream_stages(spark, tmp_path):
    input_dir = write_small_extract(tmp_path / "in", fuel_cost=10**12)
    output_dir = tmp_path / "out"
    with pytest.raises(Exception, match="fuel_cost does not fit"):
        haulhouse(f"run --input {input_dir} --output {output_dir} --as-of 2025-06-30")
    assert [
        bool(Store(spark, f"{output_dir}/{layer}"))
        for layer in ("source", "star", "reports")
    ] == [True, False, False]


def test_predefined_query_result_can_be_saved(spark, tmp_path):
    haulhouse(
        f"query route_speeds --input {write_small_extract(tmp_path / 'in')} --save-to {tmp_path}/out"
    )
    assert_same_rows(
        Store(spark, f"{tmp_path}/out")["route_speeds"],
        [("T1", 100, 50.0), ("T2", 100, 100 / 3)],
    )


def test_stored_tables_can_be_queried_in_sql(extract, store, capsys):
    store.save_copies(extract(), ["routes", "locations"])
    main(
        [
            "sql",
            store.root,
            "SELECT max(city) FROM routes JOIN locations ON location_id = origin_id",
        ]
    )
    assert "Brisa" in capsys.readouterr().out


def test_stream_ingests_inbox_files(spark, tmp_path):
    input_dir = write_small_extract(tmp_path / "in")
    spark.read.parquet(f"{input_dir}/shipment_feed.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    haulhouse(
        f"stream top-routes --inbox {tmp_path}/inbox --output {tmp_path}/out --with-source {input_dir}"
    )
    assert ("2025-07", "T1", 1, 1) in rows(Store(spark, f"{tmp_path}/out")["report"])


def test_advance_clock_and_close_feed_flush_pending_sessions(spark, tmp_path):
    feed = [
        make_feed_record(1, "I", "S1", "2025-07-01 08:00"),
        make_feed_record(2, "I", "S2", "2025-07-02 08:00"),
    ]
    input_dir = write_extract(tmp_path / "in", shipment_feed=feed)
    inbox_arg = f"--inbox {tmp_path}/inbox"
    haulhouse(f"deliver --batch {input_dir}/shipment_feed.parquet {inbox_arg}")
    for command, expected_count in {
        "advance-clock --until 2025-07-04T00:00": 1,
        "close-feed": 2,
    }.items():
        haulhouse(f"{command} {inbox_arg}")
        haulhouse(
            f"stream booking-sessions {inbox_arg} --output {tmp_path}/out --state-partitions 2"
        )
        assert (
            Store(spark, f"{tmp_path}/out")["booking_sessions"].count()
            == expected_count
        )
