"""Fault injection helpers that simulate mid-job failures and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from haulhouse.sources.store import Store


@contextmanager
def stop_after_writing(table_name: str) -> Iterator[None]:
    """Inject a failure after the files for ``table_name`` are written but before any commit, and assert it is raised."""
    original_write = Store._write

    def write_then_fail(store: Store, name: str, *args):
        result = original_write(store, name, *args)
        if name == table_name:
            raise OSError("made-up outage")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(Store, "_write", write_then_fail)
        yield


@contextmanager
def losing_executors(spark: SparkSession, max_failures: int = 20) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output while the block runs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(max_failures):
            if not stop_event.wait(0.4):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    injector_thread = Thread(target=drop_shuffle_outputs)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
