from datetime import date

import pytest

from haulhouse.changes import feed, history, merge, sql
from haulhouse.sources.extract import Extract
from haulhouse.sources.store import MAX_FOLDERS
from haulhouse.warehouse.calendar import Calendar
from tests.support.compare import assert_same_rows, rows, sql_rows
from tests.support.extracts import at, make_feed_record, shipment
from tests.support.failures import stop_after_writing


def test_merge_handles_out_of_order_duplicate_and_retried_batches(
    spark, awkward_dir, store
):
    source = Extract(spark, awkward_dir)
    store.save("shipments", source["shipments"])
    early_batch, late_batch = feed.split_by_receipt(source["shipment_feed"], 2)

    with stop_after_writing(merge.APPLIED_CHANGES_TABLE):
        merge.merge_batch(store, late_batch)
    for batch in (late_batch, early_batch, late_batch):
        merge.merge_batch(store, batch)
    assert_same_rows(store["shipments"], sql_rows(awkward_dir, sql.MERGED_SHIPMENTS))
    invalid_records = feed.get_invalid_records(source["shipment_feed"])
    assert_same_rows(
        store[merge.QUARANTINE_TABLE].select("feed_id"),
        invalid_records.select("feed_id"),
    )


def test_merge_writes_only_changed_shipments(spark, extract, store):
    source = extract(
        shipments=[shipment(f"S{n}") for n in range(100)],
        shipment_feed=[make_feed_record(1, "U", "S7")],
    )
    store.save("shipments", source["shipments"])
    merge.merge_batch(store, source["shipment_feed"])
    _, delta_folder = store.folders("shipments")
    assert set(rows(spark.read.parquet(delta_folder), "shipment_id")) == {("S7",)}


def test_many_small_batches_keep_folder_count_bounded_and_one_log_row_per_shipment(
    spark, extract, store
):
    records = [
        make_feed_record(n, "U", f"S{n % 4}", f"2025-07-{n + 1:02} 08:00", toll_cost=n)
        for n in range(30)
    ]
    records[27]["op"] = "D"
    source = extract(shipments=[shipment("S0"), shipment("S9")], shipment_feed=records)
    store.save("shipments", source["shipments"])
    for feed_id in range(30):
        batch = source["shipment_feed"].filter(
            f"feed_id IN ({feed_id}, {feed_id // 2})"
        )
        if feed_id == MAX_FOLDERS:
            with stop_after_writing("shipments"):
                merge.merge_batch(store, batch)
        merge.merge_batch(store, batch)
        assert max(len(store.folders(name)) for name in store) <= MAX_FOLDERS

    expected = [("S0", 28), ("S1", 29), ("S2", 26), ("S9", None)]
    assert_same_rows(store["shipments"].select("shipment_id", "toll_cost"), expected)
    store.compact(merge.APPLIED_CHANGES_TABLE)
    change_log = spark.read.parquet(*store.folders(merge.APPLIED_CHANGES_TABLE))
    assert_same_rows(
        change_log.drop("changed_at"), [("S0", 28), ("S1", 29), ("S2", 26), ("S3", 27)]
    )


def test_merge_raises_when_shipments_table_is_missing(extract, store):
    with pytest.raises(ValueError, match="holds no table"):
        merge.merge_batch(store, extract()["shipment_feed"])


def test_invalid_records_report_first_failed_validation(extract):
    records = [
        make_feed_record(1, None, None),
        make_feed_record(2, "u", "S1"),
        make_feed_record(3, "D", ""),
        make_feed_record(4, "D", "S1", customer_id=None, plate=None),
        make_feed_record(5, "I", "S1", customer_id="", plate=None),
        make_feed_record(6, "U", "S1", plate=""),
        make_feed_record(7, "U", " ", customer_id=" ", plate=" "),
    ]
    assert_same_rows(
        feed.get_invalid_records(
            extract(shipment_feed=records * 2)["shipment_feed"]
        ).select("feed_id", "reason"),
        [
            (1, "unknown_op"),
            (2, "unknown_op"),
            (3, "no_shipment_id"),
            (5, "no_customer_id"),
            (6, "no_plate"),
        ],
    )


def test_status_history_and_backlog_track_updates_deletes_and_reinserts(extract):
    records = extract(
        shipment_feed=[
            make_feed_record(9, "I", "S1", "2025-06-20 10:00", status="Agendado"),
            make_feed_record(8, "U", "S1", "2025-07-01 10:00", status="Agendado"),
            make_feed_record(
                1, "U", "S1", "2025-07-02 00:00", status="overruled by the greater id"
            ),
            make_feed_record(
                2,
                "U",
                "S1",
                "2025-07-02 00:00",
                status="En Camino",
                weight_tons="2.500",
            ),
            make_feed_record(3, "D", "S1", "2025-07-04 10:00", status="En Camino"),
            make_feed_record(4, "I", "S1", "2025-07-09 10:00", status=""),
            make_feed_record(5, "U", "S1", "2025-07-10 10:00", status=None),
        ]
    )["shipment_feed"]
    assert_same_rows(
        history.build_status_history(records),
        [
            ("S1", 1, "Agendado", at("2025-06-20 10:00"), at("2025-07-02 00:00")),
            ("S1", 2, "En Camino", at("2025-07-02 00:00"), at("2025-07-04 10:00")),
            ("S1", 3, None, at("2025-07-09 10:00"), None),
        ],
    )
    backlog = history.compute_daily_backlog(records, Calendar(date(2025, 7, 4), days=4))
    assert [row[1:] for row in sorted(rows(backlog))] == [
        (1, 0, 0),
        (0, 1, 2.5),
        (0, 1, 2.5),
        (0, 0, 0),
    ]


def test_status_history_is_correct_when_hot_key_is_split_across_tasks(
    cluster_like, awkward_dir
):
    versions = history.build_status_history(
        Extract(cluster_like, awkward_dir)["shipment_feed"]
    )
    assert_same_rows(versions, sql_rows(awkward_dir, sql.STATUS_HISTORY))
