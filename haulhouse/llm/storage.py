"""Shared storage helpers for Python tasks and multi-step operators."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from contextvars import copy_context

from pyarrow import fs
from pyspark.sql import DataFrame

from haulhouse.sources.scratch import materialize, releasing_scratch

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def open_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and a path within it."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), os.path.abspath(
            re.sub("^file:(//)?", "", location)
        )
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def settle(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, letting Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_result(build_result: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the output of ``build_result`` with :func:`settle`, then delete its intermediate tables."""
    outer_context = copy_context()
    with releasing_scratch():
        return outer_context.run(settle, build_result())
