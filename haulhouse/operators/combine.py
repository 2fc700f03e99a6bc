"""Helpers for combining DataFrames and running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.model.table import Tables

Item = TypeVar("Item")
Result = TypeVar("Result")

# Each running job holds its query plans and broadcasts in driver memory.
_MAX_CONCURRENT_JOBS = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to a ``lookup_df`` that was just grouped or joined by the ``on`` columns.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both join sides come directly from
    a shuffle. A plain join would reuse the lookup's partitioning and leave the key in one task. Null-safe
    equality needs a different partitioning, so the small lookup side is reshuffled and the key can be split.
    """
    key_aliases = {column: f"_looked_up_{column}" for column in on}
    condition = F.expr(
        " AND ".join(
            f"`{column}` <=> `{alias}`" for column, alias in key_aliases.items()
        )
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def matching(df: DataFrame, other_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``other_df`` on ``key_cols``.

    Spark cannot split a skewed key on the right side of a semi-join, so that side is deduplicated first.
    """
    return df.join(other_df.select(*key_cols).distinct(), list(key_cols), "left_semi")


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``, so neither side is broadcast through the driver.

    Spark chooses to broadcast based on compressed file size, even if the rows are exploded afterwards.
    A few megabytes of ids can be millions of rows, which take hundreds of megabytes as a hash table.
    """
    return df.hint("merge")


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition small but compute-heavy rows across all cores. AQE would otherwise coalesce them by byte size."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def row_counts(
    tables: Tables, table_names: Iterable[str], name_col: str = "table_name"
) -> DataFrame:
    """Return the ``row_count`` of each named table, including empty ones. All tables are counted in one stage."""
    table_names = list(table_names)
    row_markers = [tables[name].select(F.lit(name), F.lit(1)) for name in table_names]
    zero_counts = (
        row_markers[0]
        .sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(table_names)), F.lit(0))
    )
    partial_counts = reduce(DataFrame.union, row_markers, zero_counts).toDF(
        name_col, "tally"
    )
    return partial_counts.groupBy(name_col).agg(F.sum("tally").alias("row_count"))


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on ``items`` concurrently, so small tables can use the cores that large ones leave idle.

    The threads only submit Spark jobs. All of them finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
