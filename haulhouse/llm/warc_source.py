"""The ``warc`` Python data source for reading and writing folders of WARC files.

Columns are resolved by name, so a schema may contain any subset of:

- the ``STANDARD_HEADERS`` columns, plus any other string column named after a header, such as
  ``warc_ip_address`` for ``WARC-IP-Address``; missing headers are read as null, and nulls are omitted on write;
- ``http_head``, the status line and headers of an HTTP record, and ``payload``, the rest of the block as stored;
- the read-only columns ``content_length``, ``headers`` (all headers by lowercase name) and ``file`` (the file name).

Filters on headers and on ``content_length`` are pushed down. They are evaluated as soon as a record's headers are
parsed, and its block is decoded only if the record matches and the schema includes ``http_head`` or ``payload``.
"""

from __future__ import annotations

import io
import operator
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulhouse.llm.arrays import chunk_by_size
from haulhouse.llm.storage import open_file_system
from haulhouse.llm.tasks import distribute_library
from haulhouse.llm.warc_format import Record, encode_record, gzip_member, read_records
from haulhouse.sources.files import Folder

STANDARD_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
}
HEADER_SCHEMA = "".join(f"{column} string, " for column in STANDARD_HEADERS) + (
    "content_length long, headers map<string, string>, file string"
)
FULL_SCHEMA = f"{HEADER_SCHEMA}, http_head string, payload binary"

_BLOCK_COLUMNS = ("http_head", "payload")
_NON_HEADER_COLUMNS = {*_BLOCK_COLUMNS, "headers", "file"}
_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
_BUFFER_BYTES = 1 << 18
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_SUPPORTED_FILTERS = (*_COMPARISONS, ds.In, ds.EqualNullSafe, ds.IsNull, ds.IsNotNull)


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources."""
    distribute_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = FULL_SCHEMA,
    where: Column | str = "true",
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file, or recursively from a folder. Fails on malformed files.

    Only ``where`` is pushed down. Spark 4.1 caches pushed filters on a loaded Python data source and reapplies them
    to later queries, so a final no-op filter blocks further pushdown. This makes the DataFrame safe to reuse.
    """
    register(spark)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("minPartitions", spark.sparkContext.defaultParallelism)
    )
    return (
        reader.load(Folder(spark, path).full_path)
        .filter(where)
        .filter(F.spark_partition_id() >= 0)
    )


def write_warc(records: DataFrame, folder: str, **options: str | int) -> None:
    """Append ``records`` to ``folder``. Type, id and date default to ``resource``, a new UUID and the current time."""
    register(records.sparkSession)
    records.write.format("warc").mode("append").options(**options).save(
        Folder(records.sparkSession, folder).full_path
    )


class WarcSource(ds.DataSource):
    """A Spark data source for WARC files.

    Read options: ``maxPartitionBytes`` and ``minPartitions``.
    Write options: ``maxFileBytes`` and the gzip compression ``level``, where 0 writes uncompressed files.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return FULL_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are only ever added to. Use the mode 'append'.")
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._schema = schema
        self._location = options["path"]
        self._max_bytes = int(options.get("maxPartitionBytes", 128 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = [
            condition for condition in filters if _can_push_down(condition)
        ]
        return [condition for condition in filters if not _can_push_down(condition)]

    def partitions(self) -> list[ds.InputPartition]:
        """Group whole files into partitions of similar size.

        Files are not splittable, because a payload may contain bytes that look like the start of a record.
        """
        filesystem, path = open_file_system(self._location)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            visible = (
                file
                for file in entries
                if file.is_file and not re.search("/[._]", file.path[len(path) :])
            )
            files = sorted(
                (file for file in visible if file.path.endswith(_SUFFIXES)),
                key=lambda file: file.path,
            )
        sizes = np.array([file.size for file in files], np.int64)
        groups = chunk_by_size(
            sizes, min(self._max_bytes, int(sizes.sum()) // self._min_partitions + 1)
        )
        return [
            ds.InputPartition([file.path for file in files[group]]) for group in groups
        ] or [ds.InputPartition([])]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows, estimated_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            estimated_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if estimated_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, estimated_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        header_columns = [
            column for column in self._schema.names if column not in _NON_HEADER_COLUMNS
        ]
        needs_block = any(column in self._schema.names for column in _BLOCK_COLUMNS)
        with io.BufferedReader(
            open_file_system(self._location)[0].open_input_file(path), _BUFFER_BYTES
        ) as file:
            for record in read_records(file):
                if all(
                    _evaluate_filter(condition, record) for condition in self._filters
                ):
                    row = {
                        column: _get_header_value(record, column)
                        for column in header_columns
                    }
                    block_fields = _split_block(record) if needs_block else {}
                    yield {
                        **row,
                        **block_fields,
                        "headers": record.headers,
                        "file": path.rpartition("/")[2],
                    }


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files. On job commit, the files of one attempt per task are moved to their final paths."""

    def __init__(self, options: Mapping[str, str]):
        self._location = options["path"]
        self._max_bytes = int(options.get("maxFileBytes", 128 << 20))
        self._level = int(options.get("level", 1))
        self._now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, folder = self._folder()
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        file_names = []
        for first_record in records:
            file_names.append(f"{uuid4().hex}.warc" + (".gz" if self._level else ""))
            with filesystem.open_output_stream(
                _pending_path(folder, file_names[-1]), None, _BUFFER_BYTES
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._max_bytes:
                        break
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = self._folder()
        for name in _iter_file_names(messages):
            filesystem.move(_pending_path(folder, name), f"{folder}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = self._folder()
        for name in _iter_file_names(messages):
            if filesystem.get_file_info(_pending_path(folder, name)).is_file:
                filesystem.delete_file(_pending_path(folder, name))

    def _folder(self) -> tuple[fs.FileSystem, str]:
        filesystem, folder = open_file_system(self._location)
        filesystem.create_dir(folder)
        return filesystem, folder

    def _encode(self, row: dict) -> bytes:
        headers = {"WARC-Type": "resource", "WARC-Date": self._now}
        for column, value in row.items():
            if (
                value is not None
                and column not in _NON_HEADER_COLUMNS
                and column != "content_length"
            ):
                headers[_header_name(column)] = value
        if "WARC-Record-ID" not in headers:
            headers["WARC-Record-ID"] = f"<{uuid4().urn}>"
        http_head = (
            b""
            if row.get("http_head") is None
            else row["http_head"].encode() + b"\r\n\r\n"
        )
        record = encode_record(headers, http_head + (row.get("payload") or b""))
        return gzip_member(record, self._level) if self._level else record


def _pending_path(folder: str, name: str) -> str:
    return f"{folder}/.{name}.pending"


def _iter_file_names(messages: list[_WarcCommitMessage | None]) -> Iterator[str]:
    return (name for message in messages if message for name in message.names)


def _header_name(column: str) -> str:
    return STANDARD_HEADERS.get(column) or column.replace("_", "-").title().replace(
        "Warc-", "WARC-"
    )


def _get_header_value(record: Record, column: str) -> str | int | None:
    return (
        record.length
        if column == "content_length"
        else record.headers.get(_header_name(column).lower())
    )


def _split_block(record: Record) -> dict:
    block = record.read_block()
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return {"payload": block}
    http_head, *body = _BLANK_LINE.split(block, maxsplit=1)
    return {"http_head": http_head.decode(errors="replace"), "payload": b"".join(body)}


def _can_push_down(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _can_push_down(condition.child)
    return (
        isinstance(condition, _SUPPORTED_FILTERS)
        and condition.attribute[0] not in _NON_HEADER_COLUMNS
    )


def _evaluate_filter(condition: ds.Filter, record: Record) -> bool | None:
    """Evaluate a filter against a record using SQL three-valued logic, returning ``None`` for null."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, record)
        return None if child_result is None else not child_result
    value = _get_header_value(record, condition.attribute[0])
    match condition:
        case ds.IsNull():
            return value is None
        case ds.IsNotNull():
            return value is not None
        case ds.EqualNullSafe():
            return value == condition.value
        case _ if value is None or condition.value is None:
            return None
        case ds.In():
            return value in condition.value or (
                None if None in condition.value else False
            )
    return _COMPARISONS[type(condition)](value, condition.value)
