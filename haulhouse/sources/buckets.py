"""Bucketed Parquet I/O. Tables with the same bucket spec join on the bucket column without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulhouse.sources.files import Folder


class BucketSpec(NamedTuple):
    """The bucket column and the number of buckets."""

    column: str
    number: int


def write_bucketed(df: DataFrame, folder: str, bucket_spec: BucketSpec) -> None:
    """Write one sorted file per bucket into a new folder."""
    column, num_buckets = bucket_spec
    with _temporary_table(df.sparkSession) as table_name:
        writer = (
            df.repartition(num_buckets, column)
            .write.bucketBy(num_buckets, column)
            .sortBy(column)
        )
        writer.saveAsTable(
            table_name, format="parquet", path=Folder(df.sparkSession, folder).full_path
        )


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, bucket_spec: BucketSpec
) -> DataFrame:
    """Read the output of :func:`write_bucketed` as a bucketed table, so that Spark can use its partitioning."""
    column, num_buckets = bucket_spec
    location = Folder(spark, folder).full_path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        bucket_clause = f"CLUSTERED BY (`{column}`) SORTED BY (`{column}`) INTO {num_buckets:d} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. The table is external, so dropping it keeps the data files.
    """
    name = f"haulhouse_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
