from pathlib import Path

from haulhouse.model.source import SHIPMENTS
from haulhouse.sources.csv_exchange import (
    QUARANTINE_TABLE,
    get_latest_export_path,
    export_monthly,
    import_csv,
)
from tests.support.compare import assert_same_rows, rows
from tests.support.extracts import shipment

# Synthetic strings that exercise CSV parser edge cases.
QUOTES = ['"', '""', '","', ' "a" ', "\\", '\\"', "a\\", "\\n"]
EDGE_CASE_NOTES = [
    *QUOTES,
    "\r",
    "\r\n",
    "a\n\nb\n",
    "\t",
    "\0x",
    "\N{BYTE ORDER MARK}x",
    "null",
    "\\N",
]


def export_shipments(store, source) -> str:
    return export_monthly(store, source["shipments"], SHIPMENTS, "departed_at")


def test_round_trip_preserves_arbitrary_text(extract, store):
    shipments = [
        shipment(f"{note}{n}", notes=note, status=note)
        for n, note in enumerate([*EDGE_CASE_NOTES, "#", " "])
    ]
    shipments += [
        shipment("old", "0001-01-01 00:00", notes="x" * 100_000),
        shipment("gap", "2024-09-08 00:30"),
    ]
    source = extract(shipments=shipments)
    assert_same_rows(
        import_csv(store, export_shipments(store, source), SHIPMENTS),
        source["shipments"],
    )
    assert store[QUARANTINE_TABLE].isEmpty()


def test_export_partitions_by_month_and_writes_headers(extract, store):
    source = extract(
        shipments=[shipment("S1", "2025-01-31 23:59:59"), shipment("S2", None)]
    )
    lines_by_partition = {
        file.parent.name: file.read_text().splitlines()
        for file in Path(export_shipments(store, source)).glob("*/*.csv")
    }
    header = ",".join(SHIPMENTS.columns)
    assert lines_by_partition == {
        "month=2025-01": [header, "S1,K1,P1,,,2025-01-31 23:59,,,,,,,,"],
        "month=none": [header, "S2,K1,P1,,,,,,,,,,,"],
    }


def test_new_export_replaces_previous_export(extract, store):
    export_shipments(store, extract(shipments=[shipment("old", "2024-01-01 10:00")]))
    export_shipments(store, extract(shipments=[shipment("new")]))
    assert rows(
        import_csv(store, get_latest_export_path(store, SHIPMENTS), SHIPMENTS),
        "shipment_id",
    ) == [("new",)]


def test_malformed_records_are_quarantined(store, tmp_path):
    # Deliberately malformed: a non-numeric weight, an invalid date, and too few fields.
    malformed_lines = [
        "S2,K1,P1,,,,,heavy,,,,,,",
        "S3,K1,P1,2025-02-30 10:00,,,,,,,,,,",
        "S4,K1",
    ]
    (tmp_path / "in").mkdir()
    lines = [
        ",".join(SHIPMENTS.columns),
        "S1,K1,P1,,,,,1.50,,,,,,",
        *malformed_lines,
        "",
    ]
    (tmp_path / "in" / "sent.csv").write_text("\n".join(lines))

    assert rows(import_csv(store, str(tmp_path / "in"), SHIPMENTS), "shipment_id") == [
        ("S1",)
    ]
    quarantined = rows(store[QUARANTINE_TABLE])
    assert sorted(record.strip() for _, record in quarantined) == malformed_lines
    assert all(file.endswith("sent.csv") for file, _ in quarantined)
