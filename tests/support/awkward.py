"""Generate a small random extract of edge cases that satisfies only the declared key constraints.

Keys are skewed: a third of the rows share one hot key. Timestamps include ties, boundary values, fractional
seconds and daylight-saving gaps. All data, including names and malformed text, is synthetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.extracts import at

# Dates near calendar range limits, month and year boundaries, and DST transitions in the test time zone.
_EDGE_CASE_DAYS = "2020-07-01 2021-01-01 2022-02-28 2023-09-03 2024-04-07 2024-09-08 2024-12-31 2025-06-30 2025-12-31"
_FEED_DAYS = (
    "2025-06-30 2025-07-03 2025-08-31 2025-09-04 2025-09-07 2025-09-11 2025-12-31"
)

_INVALID_TIMESTAMPS = [
    "",
    " 2025-07-01 10:00",
    "2025-07-01 10:00 ",
    "2025-07-01 10:00\n",
    "2025-07-01 10:00:00",
    "2025-07-01T10:00",
    "2025-7-1 10:00",
    "2025-09-31 10:00",
    "2025-02-29 10:00",
    "2025-07-01 24:00",
    "2025-07-01 10:60",
    "0000-01-01 00:00",
    "２０２５-07-01 10:00",
    "01/07/2025 10:00",
]

_NOTES = [
    None,
    "",
    " ",
    ' say "hi", twice ',
    "back\\slash\\",
    '\\"',
    '""',
    "a\nb",
    "a\r\nb\r",
    "\n",
    "#1 🚚",
    "ñ" * 251,
]
_NAMES = [
    "Peña",
    "PEÑA",
    " peña ",
    "Pena",
    "Peñas",
    "Pea",
    "ePña",
    "Peñaa",
    "P🚚ña",
    "a",
    "b",
    " ",
    "",
    None,
]
_STATUSES = [
    "Agendado",
    "En Camino",
    "En Camino",
    "Entregado",
    "Anulado",
    "EN CAMINO",
    "Agendado ",
    "",
    None,
]
_MISSPELT_ROLES = ["Acompan\N{COMBINING TILDE}ante", "conductor principal", "", None]
_ROLES = ["Conductor Principal"] * 4 + ["Acompañante"] * 2 + _MISSPELT_ROLES


def make_edge_case_tables(seed: int) -> dict[str, list]:
    return _EdgeCaseBuilder(seed).tables()


class _EdgeCaseBuilder:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        id_counts = {
            "L": 14,
            "H": 8,
            "G": 5,
            "K": 24,
            "P": 6,
            "W": 10,
            "T": 45,
            "S": 400,
        }
        # The appended IDs sort differently by code point than by UTF-16 code unit, or differ only in case or whitespace.
        self.ids = {
            prefix: [f"{prefix}{n}" for n in range(count)]
            + [f"{prefix}～", f"{prefix}🚚", f"{prefix.lower()}0", f"{prefix}0 ", ""]
            for prefix, count in id_counts.items()
        }

    def tables(self) -> dict[str, list]:
        ids = self.ids
        pick = self.pick
        pick_foreign_key = self.refer
        pick_label = self.label
        return {
            "locations": [
                (
                    i,
                    pick_label("Calle"),
                    pick_label("Ñuble"),
                    pick_label("Norte", "Sur", "Ñuble"),
                    pick_label("Rural"),
                )
                for i in ids["L"]
            ],
            "centers": [
                (i, pick_foreign_key("L"), pick_label("Patio", "Bodega", "Muelle"))
                for i in ids["H"]
            ],
            "cargo_types": [(i, pick_label("Fruta", "Áridos")) for i in ids["G"]],
            "freight_customers": [self.customer(i) for i in ids["K"]],
            "vehicles": [self.vehicle(i) for i in ids["P"]],
            "workers": [
                (
                    i,
                    pick_label("Ana"),
                    pick_label("Soto"),
                    pick_label("A2"),
                    None,
                    None,
                    pick(_ROLES),
                )
                for i in ids["W"]
            ],
            "routes": [self.route(i) for i in ids["T"]],
            "shipments": [self.shipment(i) for i in ids["S"]],
            "shipment_routes": self.links("T", 520),
            "shipment_cargo": self.links("G", 800),
            "shipment_crew": self.links("W", 600),
            "shipment_feed": self.feed(600),
        }

    def refer(self, prefix: str, hot_key_fraction: float = 1 / 3) -> str:
        """Return a random foreign key: the hot key, any valid ID, or occasionally an unknown or overlong ID."""
        if self.random.random() < hot_key_fraction:
            return self.ids[prefix][0]
        return (
            self.pick(self.ids[prefix])
            if self.random.random() < 0.96
            else self.pick([f"{prefix}?", prefix * 10])
        )

    def label(self, *words: str) -> str | None:
        word = self.pick(words)
        return self.pick(
            [word] * 20 + [None, None, "", "", word.upper(), f"{word} ", "ñ" * 26]
        )

    def time(self, dates: str) -> datetime:
        offset = timedelta(hours=2 * self.random.randint(-18, 18))
        jitter = self.pick([0] * 8 + [18, 60, 1800, 0.000001, -0.000001, 59.5])
        return at(self.pick(dates.split())) + offset + timedelta(seconds=jitter)

    def maybe(self, value: object) -> object:
        return value if self.random.random() < 0.9 else None

    def customer(self, customer_id: str) -> tuple:
        name = self.pick(_NAMES)
        tax_id = self.pick([None, "", "7", "x1", "X1", *(f"n{n}" for n in range(20))])
        phone = self.pick([None, None, 0, 7, -(10**15), 10**15 - 1, *range(100, 125)])
        return (
            customer_id,
            self.refer("L", 0.1),
            name,
            tax_id,
            phone,
            self.label("Taller", "Minera"),
        )

    def vehicle(self, plate: str) -> tuple:
        capacity = self.pick(
            [None, "0.00", "-1.00", "10.00", "10.00", "20.00", "30.00", "999.99"]
        )
        fuel_rate = self.pick([None, 0.0, -1.0, float("nan"), float("inf"), 3.5, 8.0])
        return (
            plate,
            self.label("Camión", "Furgón"),
            self.label("M1"),
            capacity,
            fuel_rate,
        )

    def route(self, route_id: str) -> tuple:
        measures = (
            self.pick(
                [None, 0, -5, 1, 2, 3, 10, 10, 50, 50, 100, 100, 99_999, 1_000_000]
            )
            for _ in range(3)
        )
        return (
            route_id,
            self.refer("L"),
            self.refer("L", 0.1),
            self.label("Costa", "Valle", "Cumbre"),
            *measures,
        )

    def amounts(self) -> dict:
        return {
            "status": self.pick(_STATUSES),
            "notes": self.pick(_NOTES),
            "fuel_used": self.pick([None, 0, -1, 100_000, *range(10, 40)]),
            "fuel_cost": self.pick([None, 0, -7, 1, 1000, 2500, 4000, 9_000_000_000]),
            "toll_cost": self.pick(
                [
                    None,
                    None,
                    0,
                    0,
                    -100,
                    100,
                    100,
                    1500,
                    1500,
                    9_999_999,
                    -9_999_999,
                    10_000_000,
                ]
            ),
            "other_cost": self.pick([None, 0, -3000, 1, 50]),
        }

    def shipment(self, shipment_id: str) -> dict:
        departed_at = self.time(_EDGE_CASE_DAYS)
        durations_hours = [
            0,
            -1,
            0.005,
            -0.005,
            0.25,
            2,
            2,
            2,
            4,
            4,
            6,
            22,
            24,
            48,
            24 * 45,
            24 * 500,
        ]
        return self.amounts() | {
            "shipment_id": shipment_id,
            "customer_id": self.refer("K"),
            "plate": self.refer("P"),
            "planned_departure": self.maybe(departed_at),
            "planned_arrival": self.maybe(
                departed_at + timedelta(hours=self.pick([0, 2, 4]))
            ),
            "departed_at": self.maybe(departed_at),
            "arrived_at": self.maybe(
                departed_at + timedelta(hours=self.pick(durations_hours))
            ),
            "weight_tons": self.pick(
                [
                    None,
                    "0.00",
                    "-2.50",
                    "-0.05",
                    "0.50",
                    "7.77",
                    "10.00",
                    "20.00",
                    "100.10",
                ]
            ),
        }

    def links(self, prefix: str, count: int) -> list[tuple]:
        return list(
            dict.fromkeys(
                (self.refer("S", 0.01), self.refer(prefix)) for _ in range(count)
            )
        )

    def feed(self, count: int) -> list[dict]:
        records = [
            self.record(feed_id)
            for feed_id in self.random.sample(range(-50, 10 * count), count)
        ]
        return self.random.sample(records + records[: count // 10], count + count // 10)

    def record(self, feed_id: int) -> dict:
        def make_timestamp_string(dates: str) -> str | None:
            valid_timestamp = f"{self.time(dates):%Y-%m-%d %H:%M}"
            return self.maybe(
                valid_timestamp
                if self.random.random() < 0.93
                else self.pick(_INVALID_TIMESTAMPS)
            )

        def make_id_list(prefix: str) -> list | None:
            ids = [self.refer(prefix) for _ in range(self.random.randint(0, 3))]
            return self.maybe(ids + [None] * (self.random.random() < 0.03))

        changed_at = self.time(_FEED_DAYS)
        lag = timedelta(
            hours=self.pick([0, 0, 0, 2, 2, 46, 48, 48, 500, -2]),
            microseconds=self.pick([0] * 9 + [1]),
        )
        new_id = f"N{self.random.randint(0, 70)}"
        return self.amounts() | {
            "feed_id": feed_id,
            "changed_at": changed_at,
            "received_at": changed_at + lag,
            "op": self.pick(["I"] * 8 + ["U"] * 8 + ["D", "D", "u", "", None]),
            "shipment_id": self.pick(
                ["S0"] * 6 + [new_id] * 8 + [self.refer("S", 0)] * 3 + [None]
            ),
            "customer_id": self.pick([self.refer("K")] * 19 + [None]),
            "plate": self.pick([self.refer("P")] * 19 + [None]),
            "planned_departure": make_timestamp_string(_FEED_DAYS),
            "planned_arrival": make_timestamp_string(_FEED_DAYS),
            "departed_at": make_timestamp_string(f"{_FEED_DAYS} {_EDGE_CASE_DAYS}"),
            "arrived_at": make_timestamp_string(_FEED_DAYS),
            "weight_tons": self.maybe(
                Decimal(
                    self.pick(["1.005", "-1.005", "2.004", "10.000", "9999999.999"])
                )
            ),
            "route_ids": make_id_list("T"),
            "cargo_type_ids": make_id_list("G"),
            "worker_ids": make_id_list("W"),
        }
