"""Runs NumPy code on the executors over Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import haulhouse
from haulhouse.llm.arrays import chunk_by_size
from haulhouse.sources.files import Folder
from haulhouse.sources.scratch import create_scratch_folder

Columns = Mapping[str, Iterable]

# Small enough for a slice's working arrays to fit in the CPU cache.
CACHE_BYTES = 1 << 19

# Spark's default suits narrow rows. Batches of whole documents would fill the executors' off-heap buffers.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 10 << 20

_LIBRARY_FILE = "haulhouse-library.zip"


def make_text_udf(
    func: Callable[..., Columns], schema_ddl: str, slice_bytes: int = CACHE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the fields in ``schema_ddl``.

    ``func`` receives Arrow arrays, the first of which holds about ``slice_bytes`` of complete texts, and
    returns one value per text for each field.
    """
    schema = _prepare_arrow_schema(schema_ddl)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in _text_slices(columns[0], slice_bytes)
        )
        with _release_memory_on_exit():
            return pa.concat_arrays(
                [
                    _to_record_batch(result, schema).to_struct_array()
                    for result in results
                ]
            )

    return F.arrow_udf(apply, schema_ddl)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
    slice_bytes: int,
) -> DataFrame:
    """Apply ``func`` to each partition, passing it slices that hold about ``slice_bytes`` of ``text`` each."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return func(
            batch[rows]
            for batch in batches
            for rows in _text_slices(batch["text"], slice_bytes)
        )

    return map_partitions(df, apply_to_slices, schema_ddl)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    schema = _prepare_arrow_schema(schema_ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _release_memory_on_exit():
            yield from (_to_record_batch(result, schema) for result in func(batches))

    return df.mapInArrow(apply, schema_ddl)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each group. A group is loaded fully into memory, so the caller must bound its size."""
    schema = _prepare_arrow_schema(schema_ddl)
    return df.groupBy(keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), schema)), schema_ddl
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable in Python workers, whether or not it is installed on their machines."""
    _add_library_once(spark.sparkContext)


@cache
def _add_library_once(spark_context: SparkContext) -> None:
    package_dir = Path(haulhouse.__file__).parent
    zip_buffer = BytesIO()
    if not package_dir.is_dir():
        # The package was imported from an archive, which is how spark-submit distributes it.
        return
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    spark = SparkSession.active()
    folder = create_scratch_folder(spark, "library")
    Folder(spark, folder).create(_LIBRARY_FILE, zip_buffer.getvalue())
    spark_context.addPyFile(f"{folder}/{_LIBRARY_FILE}")


def _prepare_arrow_schema(schema_ddl: str) -> pa.Schema:
    spark = SparkSession.active()
    distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Make Arrow share NumPy's allocator and return freed memory to the OS on exit, since workers outlive tasks."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.system_memory_pool().release_unused()


def _text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )
