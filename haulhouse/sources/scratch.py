"""Intermediate results, written below ``spark.checkpoint.dir`` so that they outlive any executor."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from tempfile import gettempdir

from pyspark.sql import DataFrame, SparkSession

from haulhouse.session import create_child_session
from haulhouse.sources.buckets import BucketSpec, read_bucketed, write_bucketed
from haulhouse.sources.files import Folder, TemporaryFolder

_pending_cleanup: ContextVar[list[TemporaryFolder]] = ContextVar("to_release")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage and return its path. It is deleted when the application exits."""
    return _create_temp_folder(spark, purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to shared storage and read them back.

    Besides truncating lineage, a Parquet table gives the optimizer column pruning and accurate size statistics,
    so that a result is broadcast only if it really is small.
    """
    folder = _create_temp_folder(rows.sparkSession, "rows")
    _pending_cleanup.get([]).append(folder)
    return _write(rows, folder, rows.sparkSession)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete data materialized inside the block when the block exits, rather than when the application exits."""
    folders: list[TemporaryFolder] = []
    token = _pending_cleanup.set(folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in folders:
            folder.discard()


class IterationStore:
    """Keeps an iterative job's tables on shared storage and reads them with a session tuned for iteration."""

    _SETTINGS = {
        # Every iteration runs the same generated code, so compile it once instead of once per stage.
        "spark.sql.codegen.useIdInClassName": "false",
        # Constraint propagation through a long chain of joins takes longer than the iterations themselves.
        "spark.sql.constraintPropagation.enabled": "false",
        # Each state row fans out along its edges, so even a small partition justifies its own task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }

    def __init__(self, spark: SparkSession):
        self._caller = spark
        self._session = create_child_session(spark, self._SETTINGS)
        self._folders: dict[str, TemporaryFolder] = {}

    def save(
        self, name: str, rows: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> DataFrame:
        """Materialize ``rows`` and delete the previous version saved under ``name``.

        With ``bucket_spec``, the rows are bucketed and the shuffle partition count is set to the bucket count,
        so later joins on the bucket column do not shuffle them.
        """
        previous_folder, self._folders[name] = self._folders.get(
            name
        ), _create_temp_folder(self._caller, "loop")
        if bucket_spec:
            self._session.conf.set(
                "spark.sql.adaptive.coalescePartitions.enabled", "false"
            )
            self._session.conf.set("spark.sql.shuffle.partitions", bucket_spec.number)
            write_bucketed(rows, self._folders[name].path, bucket_spec)
            saved_df = read_bucketed(
                self._session, self._folders[name].path, rows.schema, bucket_spec
            )
        else:
            saved_df = _write(rows, self._folders[name], self._session)
        if previous_folder:
            previous_folder.discard()
        return saved_df

    def finish(self, rows: DataFrame) -> DataFrame:
        """Materialize the final result for the caller's session and delete all intermediate tables."""
        result = _write(rows, _create_temp_folder(self._caller, "rows"), self._caller)
        while self._folders:
            self._folders.popitem()[1].discard()
        return result


def _write(
    rows: DataFrame, folder: TemporaryFolder, read_session: SparkSession
) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return read_session.read.schema(rows.schema).parquet(folder.path)


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return Folder(spark, _get_scratch_root(spark)).new_temporary(f"haulhouse-{purpose}")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(gettempdir()).as_uri()
