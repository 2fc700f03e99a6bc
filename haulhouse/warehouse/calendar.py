"""The warehouse's date range and date dimension."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions import ColumnOrName, as_column, clock

FIVE_YEARS_IN_DAYS = 1825

# Limits the size of the date dimension, which is broadcast in joins.
MAX_DAYS = 73_000


@dataclass(frozen=True)
class Calendar:
    """A range of ``days`` days ending on ``as_of``, inclusive.

    Shipments that depart outside this range are excluded from the star schema.
    """

    as_of: date = field(default_factory=date.today)
    days: int = FIVE_YEARS_IN_DAYS

    def __post_init__(self) -> None:
        if not 1 <= self.days <= MAX_DAYS:
            raise ValueError(f"A calendar has 1 to {MAX_DAYS} days, not {self.days}.")

    @classmethod
    def between(cls, first_day: date, last_day: date) -> Calendar:
        return cls(last_day, (last_day - first_day).days + 1)

    @classmethod
    def from_note(cls, metadata: dict) -> Calendar:
        return cls(date.fromisoformat(metadata["as_of"]), metadata["days"])

    def to_note(self) -> dict:
        """Serialize the calendar for the store's metadata."""
        return {"as_of": self.as_of.isoformat(), "days": self.days}

    @property
    def first_day(self) -> date:
        return self.as_of - timedelta(self.days - 1)

    @property
    def start(self) -> Column:
        """The start timestamp of the range (inclusive)."""
        return clock.start_of_day(self.first_day)

    @property
    def end(self) -> Column:
        """The end timestamp of the range (exclusive)."""
        return clock.start_of_day(self.as_of + timedelta(1))

    def covers(self, timestamp: ColumnOrName) -> Column:
        """Return a range predicate that Parquet scans can use to skip row groups."""
        timestamp = as_column(timestamp)
        return (timestamp >= self.start) & (timestamp < self.end)

    def dates(self, spark: SparkSession, column_name: str = "date") -> DataFrame:
        """Return one row per day in the range."""
        day = F.date_add(clock.date_literal(self.first_day), F.col("id").cast("int"))
        return spark.range(self.days, numPartitions=1).select(day.alias(column_name))


def date_key(day: ColumnOrName) -> Column:
    """Return the date as a numeric ``yyyyMMdd`` key, which stays stable when the calendar range changes."""
    return (F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")


def date_dimension(dates: DataFrame) -> DataFrame:
    """Build the date dimension with each ``date``'s year, month, quarter, and Spanish month and weekday names."""
    return dates.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        clock.month_name("date").alias("month_name"),
        F.quarter("date").alias("quarter"),
        clock.weekday_name("date").alias("weekday_name"),
    )
