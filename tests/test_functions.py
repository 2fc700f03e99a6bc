from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from haulhouse.functions import amounts, clock, text
from haulhouse.session import create_child_session
from tests.support.compare import rows
from tests.support.extracts import at


def evaluate(spark, schema: str, expression, *inputs) -> list:
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    return [value for (value,) in rows(df.select(expression))]


def test_label_converts_only_empty_strings_to_null(spark):
    assert evaluate(spark, "t string", text.label("t"), "", " ", "a ", None) == [
        None,
        " ",
        "a ",
        None,
    ]


def test_full_name_keeps_separator_when_name_part_is_null(spark):
    names = [("Ana", "Soto"), ("Ana", None), (None, "Soto"), (None, None)]
    full_names = evaluate(
        spark, "first_name string, last_name string", text.full_name(), *names
    )
    assert full_names == ["Ana Soto", "Ana ", " Soto", " "]


def test_format_plain_number_strips_only_redundant_zeros(spark):
    cases = {
        "1500.00": "1500",
        "0.50": ".5",
        "-0.05": "-.05",
        "0.00": "0",
        "100.10": "100.1",
        "-20.00": "-20",
    }
    assert evaluate(
        spark, "n decimal(10,2)", text.format_plain_number("n"), *map(Decimal, cases)
    ) == list(cases.values())
    assert evaluate(spark, "n long", text.format_plain_number("n"), 1500, 0, None) == [
        "1500",
        "0",
        None,
    ]


def test_parse_minute_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = [
        "2024-02-29 23:59",
        "0001-01-01 00:00",
        "1582-10-10 12:00",
        "2024-09-08 00:30",
    ]
    invalid = [
        "2025-02-29 10:00",
        "2025-07-01 24:00",
        "0000-01-01 00:00",
        "2025-07-01 10:00\n",
        "2025-7-01 10:00",
        "",
    ]
    assert evaluate(spark, "t string", clock.parse_minute("t"), *valid, *invalid) == [
        *map(at, valid),
        *[None] * len(invalid),
    ]


def test_elapsed_hours_uses_wall_clock_time_across_dst_transitions(spark):
    intervals = [
        ("2024-09-08 00:30", "2024-09-08 04:00"),
        ("2024-04-07 03:00", "2024-04-06 22:00"),
    ]
    timestamps = [(at(start), at(end)) for start, end in intervals]
    hours = evaluate(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        clock.elapsed_hours("a", "b"),
        *timestamps,
    )
    assert hours == [3.5, -5.0]


def test_event_time_round_trip_preserves_wall_clock_time(spark):
    timestamps = [
        at("2024-09-08 00:30:00.000001"),
        at("1969-12-31 23:59:59.5"),
        at("9999-01-01 00:00"),
    ]
    assert (
        evaluate(
            spark,
            "t timestamp_ntz",
            clock.from_event_time(clock.to_event_time("t")),
            *timestamps,
        )
        == timestamps
    )


def test_calendar_names_are_spanish_and_unpadded(spark):
    names = F.concat_ws(
        "|", clock.weekday_name("d"), clock.month_name("d"), clock.year_month("d")
    )
    assert evaluate(spark, "d date", names, date(2025, 9, 3), date(2025, 5, 4)) == [
        "Miércoles|Septiembre|2025-09",
        "Domingo|Mayo|2025-05",
    ]


def test_total_cost_counts_nulls_as_zero_and_does_not_overflow(spark):
    max_long = 2**63 - 1
    costs = [(None, None, None), (-5, None, 2), (1, max_long, max_long)]
    totals = evaluate(
        spark,
        "toll_cost int, fuel_cost long, other_cost long",
        amounts.total_cost(),
        *costs,
    )
    assert totals == [0, -3, 2 * max_long + 1]


@pytest.mark.parametrize(
    ("cost", "tons", "ratio"),
    [
        ("812200", "83.40", "9738.61"),
        ("1", "200", "0.01"),
        ("-1", "200", "-0.01"),
        ("49999999999", "10000000000000", "0.00"),
        ("5", "0", "0"),
        ("5", "-2", "0"),
        ("5", None, "0"),
    ],
)
def test_safe_divide_rounds_once_half_away_from_zero(spark, cost, tons, ratio):
    result = amounts.safe_divide(
        F.lit(cost).cast(amounts.MONEY_TYPE), F.lit(tons).cast(amounts.TONS_TYPE)
    )
    assert rows(spark.range(1, numPartitions=1).select(result)) == [(Decimal(ratio),)]


def test_safe_divide_matches_exact_fractions_across_magnitudes(spark):
    rng = Random(1)
    unscaled = [
        [rng.randint(1, 10 ** rng.randint(0, digits)) for digits in (25, 19)]
        for _ in range(500)
    ]
    inputs = [
        (Decimal(cost).scaleb(-2), Decimal(tons).scaleb(-2)) for cost, tons in unscaled
    ]
    schema = f"cost {amounts.MONEY_TYPE}, tons {amounts.TONS_TYPE}"
    ratios = evaluate(spark, schema, amounts.safe_divide("cost", "tons"), *inputs)
    assert ratios == [
        Fraction(int(Fraction(100 * cost, tons) + Fraction(1, 2)), 100)
        for cost, tons in unscaled
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_raises_on_overflow(spark, ansi):
    session = create_child_session(spark, {"spark.sql.ansi.enabled": ansi})
    cast_expr = amounts.strict_cast("n", DecimalType(4, 2), "price")
    assert evaluate(session, "n long", cast_expr, 99, None) == [99, None]
    with pytest.raises(PySparkException, match="price does not fit"):
        evaluate(session, "n long", cast_expr, 100)
