"""SparkSession creation and configuration tuning."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

# None of these settings affects results. Sizing (memory, shuffle partitions) is left to the cluster config.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join keys across tasks, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge join when every partition of one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep streaming state on disk, so that it is not limited by the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let stages with identical generated code share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Spark compares these limits with compressed sizes. Rows of IDs are 10 to 30 times larger in memory.
_SIZE_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "16m",
}
_ROWS_PER_PARTITION = 500_000
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("haulhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_child_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with ``spark``'s config plus ``overrides``, isolating one job's tuning from other jobs."""
    child = spark.newSession()
    defaults = child.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        # The parent session may include application-level configs, which cannot be modified at runtime.
        if defaults.get(key) != value and (
            child.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            child.conf.set(key, value)
    return child


@contextmanager
def bounded_memory(spark: SparkSession, row_count: int = 0) -> Iterator[None]:
    """Temporarily cap broadcast and partition sizes to limit the memory usage of jobs run in the block.

    The initial shuffle partition count is raised if it is too low for shuffling ``row_count`` rows.
    The jobs run the caller's DataFrames, so the limits are set on the caller's session and reverted on exit.
    Settings that are already stricter are left unchanged.
    """
    overrides = {
        key: limit
        for key, limit in _SIZE_LIMITS.items()
        if _parse_bytes(spark.conf.get(key)) > _parse_bytes(limit)
    }
    num_partitions = ceil(row_count / _ROWS_PER_PARTITION)
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_INITIAL_PARTITIONS_KEY] = str(num_partitions)
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    """Convert a Spark size string, such as ``-1``, ``256k`` or ``10MB``, to bytes."""
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
