"""Read and write a corpus as range-coded token ids.

A corpus is a folder of ``.tok`` files, one per ``doc_id`` range partition, plus a Parquet ``manifest`` listing them.
Spark commits the manifest and readers ignore unlisted files, so failed or duplicate task attempts are safe.

Each file is a sequence of *segments* containing whole documents. A segment consists of a header (magic bytes,
document count and the sizes of the next two sections), a zlib-compressed table of document ids and lengths, and
the ``range_coder`` blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulhouse.llm import range_coder
from haulhouse.llm.arrays import counts_to_offsets, to_list_array
from haulhouse.llm.documents import DOCUMENT_KEY_COLUMNS, select_keyed_texts
from haulhouse.llm.storage import open_file_system
from haulhouse.llm.tasks import Columns, map_partitions, map_slices
from haulhouse.llm.tokenizer import SLICE_BYTES, Encoder
from haulhouse.sources.files import Folder

_MAGIC = b"HTK1"
_SEGMENT_HEADER = struct.Struct("<4sIIQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = (
    "shard int, file string, n_documents long, n_tokens long, n_bytes long"
)


def write_token_files(
    documents: DataFrame,
    encoder: Encoder,
    folder: str,
    block_ids: int = range_coder.IDS_PER_BLOCK,
) -> DataFrame:
    """Write the token ids of all documents to ``folder`` in ascending ``doc_id`` order and return the manifest.

    Null ``doc_id`` values sort first, and ties are broken by text hash. Duplicate rows are preserved. A null or
    empty text encodes to just the end-of-document token. Fails if ``folder`` already contains a corpus.
    A larger ``block_ids`` improves compression; a smaller one limits the data lost to a corrupt byte.
    """
    spark = documents.sparkSession
    folder = Folder(spark, folder).full_path
    sorted_documents = (
        select_keyed_texts(documents)
        .repartitionByRange(*DOCUMENT_KEY_COLUMNS)
        .sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
    )
    write_partition = partial(
        _write_file, encoder=encoder, folder=folder, block_ids=block_ids
    )
    map_slices(
        sorted_documents, write_partition, _MANIFEST_SCHEMA, SLICE_BYTES
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a corpus using one task per file. Fails on corrupt or truncated files.

    Returns each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens``, ``ids_crc32``
    (the CRC-32 of its token ids as little-endian 32-bit integers) and ``ids``. Pass ``with_ids=False`` to omit
    ``ids``, for example when only verifying checksums.
    """
    manifest = read_manifest(spark, folder)
    # The unpartitioned window is small: the manifest has one row per write task.
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    files = manifest.select(
        "file", "n_tokens", token_offset.alias("start")
    ).repartition(max(manifest.count(), 1))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return map_partitions(
        files, partial(_read_files, folder=Folder(spark, folder).full_path), schema
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, folder: str, block_ids: int
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    name = f"shard-{shard:06d}-{uuid4().hex}.tok"
    filesystem, path = open_file_system(folder)
    filesystem.create_dir(path)
    n_documents = n_tokens = 0
    with filesystem.open_output_stream(f"{path}/{name}") as file:
        for batch in chain([first_batch], batches):
            token_ids, token_counts = encoder.encode(batch["text"])
            file.write(
                _encode_segment(
                    batch["doc_id"],
                    token_counts,
                    range_coder.encode(token_ids, block_ids),
                )
            )
            n_documents, n_tokens = n_documents + len(token_counts), n_tokens + len(
                token_ids
            )
        n_bytes = file.tell()
    yield {
        "shard": [shard],
        "file": [name],
        "n_documents": [n_documents],
        "n_tokens": [n_tokens],
        "n_bytes": [n_bytes],
    }


def _encode_segment(
    doc_ids: pa.Array, token_counts: np.ndarray, blocks: list[bytes]
) -> bytes:
    fields = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
        token_counts,
    ]
    table = zlib.compress(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE).tobytes())
    return b"".join(
        [
            _SEGMENT_HEADER.pack(
                _MAGIC, len(token_counts), len(table), sum(map(len, blocks))
            ),
            table,
            *blocks,
        ]
    )


def _read_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    filesystem, path = open_file_system(folder)
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        token_offset = manifest_entry["start"]
        with filesystem.open_input_stream(f"{path}/{manifest_entry['file']}") as file:
            for table, token_ids in _read_segments(file):
                offsets = counts_to_offsets(table["n_tokens"])
                yield {
                    "doc_id": pa.array(table["doc_id"].copy(), mask=~table["has_id"]),
                    "start": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(token_ids[begin:end])
                        for begin, end in pairwise(offsets.tolist())
                    ],
                    "ids": to_list_array(token_ids.view(np.int32), table["n_tokens"]),
                }
                token_offset += len(token_ids)
        if token_offset != manifest_entry["start"] + manifest_entry["n_tokens"]:
            raise ValueError(
                f"{manifest_entry['file']} does not hold the ids that the manifest lists."
            )


def _read_segments(file: pa.NativeFile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    while header := file.read(_SEGMENT_HEADER.size):
        if len(header) < _SEGMENT_HEADER.size or not header.startswith(_MAGIC):
            raise ValueError("A segment of token ids has no valid header.")
        _, n_documents, table_bytes, block_bytes = _SEGMENT_HEADER.unpack(header)
        table = np.frombuffer(zlib.decompress(file.read(table_bytes)), _DOCUMENT_DTYPE)
        token_ids = range_coder.decode(file.read(block_bytes))
        if (len(table), table["n_tokens"].sum()) != (n_documents, len(token_ids)):
            raise ValueError("A segment of token ids is incomplete.")
        yield table, token_ids
