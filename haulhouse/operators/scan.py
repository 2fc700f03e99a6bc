"""Skew-tolerant running totals and lag/lead lookups over ordered groups of any size.

A standard window sorts each group in one task, which becomes a bottleneck when a key is heavily skewed.
Here the rows are range-partitioned by (group, order), so a large group spans many partitions. Each partition
is aggregated independently, then combined with a small summary of the group's other partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haulhouse.functions import ColumnOrName
from haulhouse.functions.amounts import zero_if_null
from haulhouse.operators.combine import lookup_join
from haulhouse.sources.scratch import materialize

Aggregate = Callable[[ColumnOrName], Column]

_SLICE = "_slice"

# Functions that merge two partial results of each supported aggregate.
_COMBINE_FUNCTIONS = {
    F.sum: lambda a, b: zero_if_null(a) + zero_if_null(b),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class WindowAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a window frame. The sum of an empty frame is 0."""

    aggregate: Aggregate
    value: ColumnOrName
    rows: Literal["before", "after", "overall"]

    def window(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        """Return the window spec. Frames over following rows use a descending sort to keep the cost linear."""
        group_window = Window.partitionBy(*partition_by)
        if self.rows == "overall":
            return group_window
        direction = F.asc if self.rows == "before" else F.desc
        return group_window.orderBy(*map(direction, order_by)).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def combine(self, carry: Column, local: Column) -> Column:
        """Merge the carry value with the partition-local result. An ``overall`` carry already covers the group."""
        if self.rows == "overall":
            carry = F.coalesce(carry, local)
            local = F.lit(None)
        return _COMBINE_FUNCTIONS[self.aggregate](carry, local)


def before(aggregate: Aggregate, value: ColumnOrName) -> WindowAggregate:
    """Aggregate over preceding rows. The max of a struct that starts with the order columns is the previous row."""
    return WindowAggregate(aggregate, value, "before")


def after(aggregate: Aggregate, value: ColumnOrName) -> WindowAggregate:
    """Aggregate over following rows. The min of a struct that starts with the order columns is the next row."""
    return WindowAggregate(aggregate, value, "after")


def overall(aggregate: Aggregate, value: ColumnOrName) -> WindowAggregate:
    """Aggregate over the whole group."""
    return WindowAggregate(aggregate, value, "overall")


def with_window_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per entry in ``aggregates``. The order is ascending and should have no ties within a group."""
    repartitioned = df.repartitionByRange(*partition_by, *order_by)
    partitioned_df = materialize(
        repartitioned.withColumn(_SLICE, F.spark_partition_id())
    )
    local_keys = [_SLICE, *partition_by]

    results = (
        spec.combine(
            F.col(f"_carried_{name}"),
            spec.aggregate(spec.value).over(spec.window(local_keys, order_by)),
        )
        for name, spec in aggregates.items()
    )
    joined = lookup_join(
        partitioned_df,
        F.broadcast(_compute_carry_values(partitioned_df, partition_by, aggregates)),
        local_keys,
        "left",
    )
    return joined.select(
        *df.columns, *(result.alias(name) for name, result in zip(aggregates, results))
    )


def _compute_carry_values(
    df: DataFrame, partition_by: Sequence[str], aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    """Compute the values carried into each partition for groups that span several partitions.

    Only a partition's first and last group can cross its boundaries, so there are at most two rows per partition.
    """
    if partition_by:
        group_key = F.struct(*partition_by)
        bounds = df.groupBy(_SLICE).agg(
            F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
        )
        df = df.join(F.broadcast(bounds), _SLICE).filter(
            (group_key == F.col("_first")) | (group_key == F.col("_last"))
        )
    partials = df.groupBy(_SLICE, *partition_by).agg(
        *(
            spec.aggregate(spec.value).alias(f"_own_{name}")
            for name, spec in aggregates.items()
        )
    )
    carry_columns = (
        spec.aggregate(f"_own_{name}")
        .over(spec.window(partition_by, [_SLICE]))
        .alias(f"_carried_{name}")
        for name, spec in aggregates.items()
    )
    is_split = F.count("*").over(Window.partitionBy(*partition_by)) > 1
    return (
        partials.select(_SLICE, *partition_by, *carry_columns, is_split.alias("_split"))
        .filter("_split")
        .drop("_split")
    )
