"""Writes web pages to a WARC archive, deduplicating large payloads, and lists the archive's contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns, record
from haulhouse.llm.documents import sanitize_text
from haulhouse.llm.storage import settle
from haulhouse.llm.warc_source import read_warc, write_warc

MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_SHA1 = "sha1:"


def archive_pages(
    pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``. The payload is the UTF-8 encoded HTML.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    ``response`` and the others become ``revisit`` records that refer to it. Smaller payloads are always responses,
    as are all rows that tie for the largest id. Null ids sort lowest, null HTML is treated as empty, and a null URL
    defaults to ``about:blank``.
    """
    payload = sanitize_text("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        *alias_columns(url=F.coalesce("url", F.lit("about:blank")), payload=payload),
    ).withColumns({"size": F.length("payload"), "digest": F.sha1("payload")})
    originals = settle(
        hashed_pages.filter(F.col("size") >= min_revisit_bytes)
        .select("digest", record(page_id="page_id", url="url").alias("page"))
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
    )

    original = F.col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    revisit_fields = {
        "profile": F.lit(_REVISIT_PROFILE),
        "refers_to": _record_id(original["page_id"], original["url"]),
        "refers_to_uri": original["url"],
        "refers_to_page_id": original["page_id"],
        "payload_length": F.col("size"),
    }
    records = hashed_pages.join(originals, "digest", "left").select(
        *alias_columns(
            record_type=F.when(is_revisit, "revisit").otherwise("response"),
            record_id=_record_id(F.col("page_id"), F.col("url")),
            target_uri="url",
            content_type=F.lit("application/http; msgtype=response"),
            payload_digest=F.concat(F.lit(_SHA1), "digest"),
            page_id="page_id",
            **{
                column: F.when(is_revisit, value)
                for column, value in revisit_fields.items()
            },
            http_head=F.concat(F.lit(_HTTP_HEAD), F.col("size").cast("string")),
            payload=F.when(~is_revisit, F.col("payload")),
        )
    )
    write_warc(records, folder)


def list_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List each record's ``page_id``, ``payload_bytes``, SHA-1 ``payload_digest``, ``record_type`` and ``refers_to``.

    Size and digest are computed from the stored payload for responses and read from the headers for revisits.
    ``refers_to`` is the id of the page that a revisit duplicates.
    """

    def read_records(record_type: str, extra_schema: str) -> DataFrame:
        type_filter = F.col("record_type") == record_type
        records = read_warc(
            spark,
            folder,
            f"record_type string, page_id string, {extra_schema}",
            type_filter,
        )
        return records.withColumn("page_id", F.col("page_id").cast("long"))

    responses = read_records("response", "payload binary").select(
        "page_id",
        F.length("payload").cast("long"),
        F.sha1("payload"),
        "record_type",
        F.lit(None).cast("long"),
    )
    revisits = read_records(
        "revisit",
        "payload_length string, payload_digest string, refers_to_page_id string",
    ).select(
        "page_id",
        F.col("payload_length").cast("long"),
        F.replace("payload_digest", F.lit(_SHA1)),
        "record_type",
        F.col("refers_to_page_id").cast("long"),
    )
    return responses.union(revisits).toDF(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID, so revisits can reference their response and task retries write the same ids."""
    md5_hex = F.md5(F.concat_ws(" ", page_id, url, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
