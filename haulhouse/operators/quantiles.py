"""Exact order statistics that never hold a group's values in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.scan import before, overall, with_window_aggregates


def frequency_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build each group's frequency distribution of non-null values, as input to ``percentile`` and ``median``.

    ``frequency`` counts the rows with a given value, ``below`` those with a smaller value and ``population``
    all non-null rows in the group. ``extra_aggs`` are additional aggregates computed per distinct value.
    """
    by_value = df.filter(F.isnotnull(value_col)).groupBy(*group_cols, value_col)
    value_counts = by_value.agg(F.count("*").alias("frequency"), *extra_aggs)
    return with_window_aggregates(
        value_counts,
        group_cols,
        [value_col],
        below=before(F.sum, "frequency"),
        population=overall(F.sum, "frequency"),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a frequency distribution to the smallest value whose cumulative frequency reaches ``percent`` %."""
    return _first_value(
        value_col,
        lambda cumulative_count, population: cumulative_count * 100
        >= population * percent,
    )


def median(value_col: str) -> Column:
    """Aggregate a frequency distribution to its median, averaging the two middle values for an even count."""
    upper_middle = _first_value(
        value_col,
        lambda cumulative_count, population: cumulative_count * 2 > population,
    )
    return (percentile(value_col, 50) + upper_middle) / 2


def _first_value(
    value_col: str, predicate: Callable[[Column, Column], Column]
) -> Column:
    cumulative_count = F.col("below") + F.col("frequency")
    return F.min(
        F.when(predicate(cumulative_count, F.col("population")), F.col(value_col))
    )
