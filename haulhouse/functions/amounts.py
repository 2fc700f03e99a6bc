"""Exact decimal arithmetic for monetary amounts and weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from haulhouse.functions import ColumnOrName, as_column

# Data types for report totals.
MONEY_TYPE = "decimal(30,2)"
TONS_TYPE = "decimal(20,2)"
FEED_TONS_TYPE = "decimal(20,3)"


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total_cost() -> Column:
    """Sum a shipment's toll, fuel and other costs, treating nulls as 0. The sum cannot overflow."""
    return F.expr(
        "coalesce(toll_cost, 0)::DECIMAL(10, 0) + coalesce(fuel_cost, 0) + coalesce(other_cost, 0)"
    )


def strict_cast(value: ColumnOrName, data_type: DataType, name: str) -> Column:
    """Cast ``value`` to ``data_type`` and alias it as ``name``. Overflow fails the job regardless of ANSI mode."""
    value = as_column(value)
    type_name = data_type.simpleString()
    error_message = F.concat(
        F.lit(f"{name} does not fit {type_name}: "), value.cast("string")
    )
    return F.coalesce(
        value.try_cast(type_name),
        F.when(value.isNotNull(), F.raise_error(error_message)),
    ).alias(name)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two decimals, rounding half away from zero to 2 places. Return 0 unless the divisor is positive.

    High-precision decimal division already rounds, and double rounding can be off by a cent. Subtracting the
    remainder first makes the division exact.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    numerator = F.abs(dividend) * 200 + divisor
    denominator = divisor * 2
    magnitude = (numerator - numerator % denominator) / denominator / 100
    return (
        F.when(divisor > 0, F.when(dividend < 0, -magnitude).otherwise(magnitude))
        .otherwise(0)
        .cast(MONEY_TYPE)
    )
