"""Helpers for reading documents and joining operator results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import ColumnOrName, as_column, alias_columns, record

# Ids may be null or duplicated, so results use a composite key of the id and a hash of the text.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Convert null to an empty string and invalid UTF-8 bytes to the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(as_column(text)), F.lit(""))


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY_COLUMNS`` and sanitized ``text`` of each row."""
    return documents_df.select(
        *alias_columns(**_key_expressions(), text=sanitize_text())
    )


def pack_documents(documents_df: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid column name collisions, and add its join ``key``."""
    return documents_df.select(
        record(**_key_expressions()).alias("key"), F.struct("*").alias("document")
    )


def packed_join_key() -> Column:
    """Return the ``key`` for joining results to :func:`pack_documents` output. The struct makes the join null-safe."""
    return F.struct(*DOCUMENT_KEY_COLUMNS).alias("key")


def _key_expressions() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id").cast("long"), "text_hash": F.xxhash64("text")}
