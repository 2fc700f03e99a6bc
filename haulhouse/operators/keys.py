"""Surrogate keys for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import ColumnOrName
from haulhouse.sources.scratch import materialize

# monotonically_increasing_id() stores the row's offset within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33


def with_dense_key(
    df: DataFrame, order_by: Sequence[ColumnOrName], key_col: str, start: int = 1
) -> DataFrame:
    """Prepend ``key_col`` with consecutive keys from ``start``, in ``order_by`` order.

    Equivalent to a global ``row_number`` without the single-task bottleneck: each range partition numbers its
    own rows, offset by the row counts of the preceding partitions. Range bounds are sampled, so the sorted rows
    are materialized once and both steps read that copy. Keys are deterministic if the ordering has no ties.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_row", _ROW_OFFSET_BITS).cast("int")
    row_offset = F.col("_row").bitwiseAND(2**_ROW_OFFSET_BITS - 1)

    # Safe to collect: there is one count per shuffle partition, regardless of table size.
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    start_keys = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    start_key = F.get(
        F.from_json(F.lit(str(list(start_keys))), "array<long>"), partition_id
    )
    return indexed_df.select((start_key + row_offset).alias(key_col), *df.columns)


def with_sparse_key(df: DataFrame, key_col: str) -> DataFrame:
    """Prepend ``key_col`` with unique positive keys, without a shuffle.

    The keys are non-deterministic until the rows are written, so read them back from the stored table.
    """
    return df.select((F.monotonically_increasing_id() + 1).alias(key_col), "*")


def next_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum of ``key_col`` plus one, or 1 if there are no keys."""
    return (df.agg(F.max(key_col)).first()[0] or 0) + 1
