"""Per-group bin packing that consolidates items into each other's spare capacity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions import record
from haulhouse.operators.combine import lookup_join
from haulhouse.sources.scratch import materialize


def pack(
    items: DataFrame, group_cols: Sequence[str], pool_size: int = 256
) -> DataFrame:
    """Assign each item (``id``, integer ``weight``, ``capacity``) to a ``host`` bin and report that bin's ``load``.

    Uses best-fit decreasing. The fewest items whose capacities cover the total weight become the initial bins. The
    rest are placed, heaviest first, in the tightest bin that fits; an item that fits nowhere opens its own bin. Large
    groups are hashed into independently packed pools of about ``pool_size`` items, costing about one extra bin per pool.
    """
    items = materialize(items)
    pool_counts = items.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / pool_size).alias("n_pools")
    )
    pooled = lookup_join(items, pool_counts, group_cols).withColumn(
        "pool", F.pmod(F.xxhash64("id"), "n_pools")
    )

    pool_window = Window.partitionBy(*group_cols, "pool")
    capacity_window = pool_window.orderBy(
        F.desc("capacity"), F.desc("weight"), "id"
    ).rowsBetween(Window.unboundedPreceding, 0)
    is_movable = F.sum("capacity").over(capacity_window) - F.col("capacity") >= F.sum(
        "weight"
    ).over(pool_window)
    item = record(
        is_guest=is_movable,
        lightness=-F.col("weight"),
        id="id",
        weight="weight",
        capacity="capacity",
    )
    sorted_items = F.sort_array(F.collect_list("item")).alias("queue")
    queues = (
        pooled.withColumn("item", item).groupBy(*group_cols, "pool").agg(sorted_items)
    )

    initial_state = record(
        rooms=F.array().cast("array<long>"), hosts=F.array().cast("array<int>")
    )
    packed = queues.withColumn("placed", F.aggregate("queue", initial_state, _place))
    return packed.select(
        *group_cols, F.inline(F.zip_with("queue", "placed.hosts", _assign_to_bin))
    )


def _place(placed: Column, item: Column) -> Column:
    """Place ``item`` in the best-fit bin, or open a new bin, and return the updated state.

    For each item placed so far, ``rooms`` holds its remaining capacity (null unless it is a bin) and
    ``hosts`` holds the index of its bin.
    """
    capacities = placed["rooms"]
    weight = item["weight"]
    best_fit = F.when(
        item["is_guest"],
        F.array_min(F.filter(capacities, lambda capacity: capacity >= weight)),
    )
    target_index = F.coalesce(
        F.array_position(capacities, best_fit) - 1, F.size(capacities)
    ).cast("int")

    def add_to_bin(bin_index: Column) -> Column:
        available = F.array_append(
            capacities, F.when(bin_index == F.size(capacities), item["capacity"])
        )
        remaining = F.transform(
            available,
            lambda capacity, i: F.when(i == bin_index, capacity - weight).otherwise(
                capacity
            ),
        )
        return record(rooms=remaining, hosts=F.array_append(placed["hosts"], bin_index))

    # Wrap the index in a one-element array so it is evaluated once instead of once per capacity entry.
    return F.transform(F.array(target_index), add_to_bin)[0]


def _assign_to_bin(item: Column, place: Column) -> Column:
    bin_item = F.get("queue", place)
    remaining_capacity = F.get("placed.rooms", place)
    return record(
        id=item["id"],
        weight=item["weight"],
        host=bin_item["id"],
        load=bin_item["capacity"] - remaining_capacity,
    )
