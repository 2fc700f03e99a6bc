import json
from decimal import Decimal
from haulhouse.changes.feed import CHANGED_TABLES
from haulhouse.plans import bulk_load, source_reload
from tests.support.compare import assert_same_rows, rows
from tests.support.extracts import at, make_feed_record, shipment
from tests.support.failures import stop_after_writing


def test_bulk_load_is_idempotent_across_retries(extract, store):
    payload = {
        "departed_at": "2025-07-01 09:00",
        "weight_tons": "1.005",
        "notes": "",
        "route_ids": ["T1", "T1", "T2"],
    }
    valid_record = make_feed_record(7, "I", "S2", **payload)
    source = extract(
        shipments=[shipment("S1")],
        shipment_feed=[
            make_feed_record(1, "I", "", departed_at="soon"),
            make_feed_record(2, "I", "S2", departed_at="soon", fuel_used=100_000),
            make_feed_record(3, "I", "S2", fuel_used=-100_000, plate="P9"),
            make_feed_record(4, "I", "S1", worker_ids=["W1", None]),
            make_feed_record(5, "I", "S1"),
            make_feed_record(6, "U", "S2"),
            valid_record,
            valid_record,
            make_feed_record(8, "I", "S2", route_ids=["T1"]),
        ],
    )
    store.save_copies(source, [table.name for table in CHANGED_TABLES])
    with stop_after_writing("shipment_routes"):
        bulk_load.append_new_shipments(store, source["shipment_feed"], source)

    rejected_rows = [
        (1, "missing"),
        (2, "bad_time"),
        (3, "limit"),
        (4, "orphan"),
        (5, "exists"),
        (8, "repeated"),
    ]
    for _ in range(2):
        status_df = bulk_load.append_new_shipments(
            store, source["shipment_feed"], source
        )
        assert_same_rows(
            status_df.drop("shipment_id"),
            [(7, "loaded", 2), *((*row, 0) for row in rejected_rows)],
        )
    assert_same_rows(
        store[bulk_load.QUARANTINE_TABLE].select("feed_id", "verdict"), rejected_rows
    )
    assert_same_rows(store["shipment_routes"], [("S2", "T1"), ("S2", "T2")])
    assert_same_rows(
        store["shipments"].select("shipment_id", "departed_at", "weight_tons", "notes"),
        [
            ("S1", at("2025-01-10 08:00"), None, None),
            ("S2", at("2025-07-01 09:00"), Decimal("1.01"), None),
        ],
    )
