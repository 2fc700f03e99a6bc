"""Shared column expressions. All use Spark built-in functions rather than Python UDFs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def record(**fields: ColumnOrName) -> Column:
    """Build a struct from the given fields. Structs compare field by field, in argument order."""
    return F.struct(*alias_columns(**fields))
