"""Conform DataFrames to a declared table schema and build validation checks from its constraints."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from haulhouse.functions import ColumnOrName
from haulhouse.functions.clock import parse_minute
from haulhouse.functions.text import is_empty, label
from haulhouse.model.table import Field, Table


def conform(df: DataFrame, table: Table, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the columns of ``table`` in their declared order and types.

    Empty strings become null, timestamps are parsed only in the format ``yyyy-MM-dd HH:mm``, and decimals
    round half away from zero. Values that cannot be cast become null instead of failing the job, as do
    optional columns missing from ``df``. A missing required column raises ``ValueError``.
    """
    source_types = {column.name: column.dataType for column in df.schema}
    missing_cols = [
        field.name for field in table.required if field.name not in source_types
    ]
    if missing_cols:
        raise ValueError(f"{table.name} requires the columns {', '.join(missing_cols)}")
    return df.select(
        *keep,
        *(_cast_field(field, source_types.get(field.name)) for field in table.fields),
    )


def _cast_field(field: Field, source_type: DataType | None) -> ColumnOrName:
    if source_type == field.data_type:
        return label(field.name) if field.is_text else field.name
    if field.is_time and isinstance(source_type, StringType):
        return parse_minute(field.name).alias(field.name)
    value = F.lit(None) if source_type is None else F.col(field.name)
    return value.try_cast(field.data_type.simpleString()).alias(field.name)


def is_missing(field: Field) -> Column:
    """True where the column is null or an empty string."""
    return is_empty(field.name) if field.is_text else F.isnull(field.name)


def is_unparsable(field: Field) -> Column:
    """True where a non-empty string is not a valid ``yyyy-MM-dd HH:mm`` timestamp."""
    return ~is_empty(field.name) & parse_minute(field.name).isNull()


def limit_violations(field: Field) -> dict[str, Column]:
    """Map the name of the field's size constraint, if any, to the condition that detects a violation."""
    if field.max_bytes:
        return {"too_long": F.expr(f"octet_length({field.name}) > {field.max_bytes}")}
    if field.max_chars:
        return {"too_long": F.expr(f"length({field.name}) > {field.max_chars}")}
    if field.max_digits:
        max_value = 10**field.max_digits - 1
        return {
            "too_large": F.expr(
                f"{field.name} NOT BETWEEN {-max_value} AND {max_value}"
            )
        }
    return {}


def has_missing_required_value(table: Table) -> Column:
    """True where a key or required column is null or an empty string."""
    return any_of(is_missing(field) for field in table.required)


def has_unparsable_time(table: Table) -> Column:
    """True where any of the table's raw timestamp strings cannot be parsed."""
    return any_of(is_unparsable(field) for field in table.fields if field.is_time)


def exceeds_any_limit(table: Table) -> Column:
    """True where any value is too long or too large for its column."""
    return any_of(
        violation
        for field in table.fields
        for violation in limit_violations(field).values()
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
