"""Table metadata: columns, data types, size limits, primary keys and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Field:
    """A column definition. Its constraints are enforced by loads and audits, not by Parquet."""

    name: str
    data_type: DataType
    required: bool = False
    max_bytes: int | None = None
    max_chars: int | None = None
    max_digits: int | None = None
    parent: Table | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    @property
    def is_time(self) -> bool:
        return isinstance(self.data_type, TimestampNTZType)


@dataclass(frozen=True)
class Table:
    """A table definition. The primary key columns in ``key`` are implicitly required."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def required(self) -> list[Field]:
        return [
            field for field in self.fields if field.required or field.name in self.key
        ]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


def text(name: str, **constraints) -> Field:
    return Field(name, StringType(), **constraints)


def integer(name: str, max_digits: int, **constraints) -> Field:
    """Define an integer column of at most ``max_digits`` digits, as ``int`` if it fits and ``long`` otherwise."""
    return Field(
        name,
        IntegerType() if max_digits <= 9 else LongType(),
        max_digits=max_digits,
        **constraints,
    )


def decimal(name: str, precision: int, scale: int = 2) -> Field:
    return Field(name, DecimalType(precision, scale))


def moment(name: str, **constraints) -> Field:
    """Define a wall-clock timestamp column, with no time zone or daylight saving adjustment."""
    return Field(name, TimestampNTZType(), **constraints)


def foreign_key(name: str, parent: Table) -> Field:
    """Define a required foreign key to ``parent`` that inherits the type and limits of its primary key."""
    return replace(parent[parent.key[0]], name=name, required=True, parent=parent)
