"""Reader for an extract: a folder with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from haulhouse.model.source import FEED, FEED_LISTS, SOURCE_TABLES
from haulhouse.model.table import Table, Tables

_TABLES_BY_NAME = {table.name: table for table in (*SOURCE_TABLES, FEED)}


class Extract(Mapping[str, DataFrame]):
    """The raw source tables and change feed, keyed by name and read with their declared schemas.

    A table's files are listed once, on first access, so only the tables a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(_TABLES_BY_NAME[name].schema)
            self._opened[name] = reader.parquet(f"{self._folder}/{name}.parquet")
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(_TABLES_BY_NAME)

    def __len__(self) -> int:
        return len(_TABLES_BY_NAME)


def with_distinct_links(
    source: Tables, link_tables: Iterable[Table] = FEED_LISTS
) -> Tables:
    """Return ``source`` with ``link_tables`` deduplicated, for loading the star schema without a prior source load.

    Rows are repartitioned by ``shipment_id`` first, so a downstream join on that key needs no second shuffle.
    """
    return ChainMap(
        {
            table.name: source[table.name].repartition("shipment_id").distinct()
            for table in link_tables
        },
        source,
    )
