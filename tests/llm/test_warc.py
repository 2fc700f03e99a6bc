import gzip
import hashlib
import io
import re

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from haulhouse.llm.page_archive import archive_pages, list_pages
from haulhouse.llm.warc_format import (
    MalformedWarcError,
    Record,
    encode_record,
    gzip_member,
    read_records,
)
from haulhouse.llm.warc_source import (
    FULL_SCHEMA,
    HEADER_SCHEMA,
    WarcReader,
    read_warc,
    write_warc,
)
from tests.llm.support import make_dataframe
from tests.support.compare import assert_same_rows, rows

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic records. The second has a folded header, a repeated header and a content block that looks like a record.
RECORDS = [
    encode_record({"WARC-Type": "warcinfo"}, b"software: made-up"),
    b"WARC/1.0\r\nwarc-type: response\r\nNote: one\r\n\ttwo\r\nNote: three\r\nContent-Type: application/http\r\n"
    b"Content-Length: 32\r\n\r\nHTTP/1.1 200 OK\r\n\r\nWARC/1.1\r\n\r\n\xff\r\n\r\n",
    encode_record({"WARC-Type": "resource"}, b""),
]
FILES = {
    "plain": b"".join(RECORDS),
    "one member": gzip.compress(b"".join(RECORDS)),
    "a member each": b"".join(map(gzip.compress, RECORDS)),
    "sized members": b"".join(gzip_member(record, 6) for record in RECORDS),
}


@pytest.mark.parametrize("kind", FILES)
def test_parses_records_with_or_without_reading_blocks(kind):
    record_headers = [
        record.headers for record in read_records(io.BytesIO(FILES[kind]))
    ]
    assert [
        (headers["warc-type"], headers.get("note")) for headers in record_headers
    ] == [
        ("warcinfo", None),
        ("response", "one two, three"),
        ("resource", None),
    ]
    assert [
        len(record.read_block()) for record in read_records(io.BytesIO(FILES[kind]))
    ] == [17, 32, 0]


def test_sized_members_are_valid_gzip():
    assert gzip.decompress(FILES["sized members"]) == FILES["plain"]


@pytest.mark.parametrize(
    "content",
    [b"<html>", RECORDS[1][:-9], RECORDS[1][:30], FILES["sized members"][:-9]],
)
def test_non_warc_or_truncated_file_raises(content):
    with pytest.raises(MalformedWarcError):
        list(read_records(io.BytesIO(content)))


@pytest.mark.parametrize(
    "schema, blocks_read",
    [(FULL_SCHEMA, 1), (HEADER_SCHEMA, 0)],
    ids=["payloads", "headers"],
)
def test_decodes_only_required_blocks(
    session, tmp_path, monkeypatch, schema, blocks_read
):
    (tmp_path / "a.warc.gz").write_bytes(FILES["sized members"])
    calls, original_read_block = [], Record.read_block
    monkeypatch.setattr(
        Record,
        "read_block",
        lambda record: calls.append(1) or original_read_block(record),
    )
    reader = WarcReader(StructType.fromDDL(schema), {"path": str(tmp_path)})
    payload_filter = ds.IsNotNull(("payload",))
    assert reader.pushFilters(
        [ds.EqualTo(("record_type",), "response"), payload_filter]
    ) == [payload_filter]
    assert [
        len(batch)
        for partition in reader.partitions()
        for batch in reader.read(partition)
    ] == [1]
    assert len(calls) == blocks_read


def test_filter_pushdown_matches_spark_filter(session, tmp_path):
    schema = (
        "record_type string, target_uri string, warc_ip_address string, payload binary"
    )
    record_types = ["response", "request", "metadata"]
    ip_addresses = {n: f"192.0.2.{n}" for n in range(1, 12, 2)}
    records = [
        (record_types[n % 3], f"http://example.com/{n}", ip_addresses.get(n), b"\0" * n)
        for n in range(12)
    ]
    source_df = session.createDataFrame(records, schema).coalesce(2)
    write_warc(source_df, str(tmp_path), level=0, maxFileBytes=500)
    assert len(list(tmp_path.glob("*.warc"))) > 2
    assert read_warc(session, str(tmp_path)).rdd.getNumPartitions() > 1

    for condition in [
        "record_type IN ('request', 'response') AND NOT endswith(warc_ip_address, '3')",
        "warc_ip_address IS NULL AND target_uri > 'http://example.com/2' AND length(payload) < 8",
    ]:
        filtered_df = read_warc(session, str(tmp_path), schema, where=condition)
        assert_same_rows(filtered_df, source_df.filter(condition))
        plan = filtered_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Filter .*(record_type|target_uri|warc_ip_address)", plan)


def test_filters_do_not_leak_between_queries_on_same_dataframe(session, tmp_path):
    (tmp_path / "a.warc").write_bytes(FILES["plain"])
    records_df = read_warc(session, str(tmp_path))
    assert records_df.filter("record_type = 'response'").count() == 1
    assert records_df.count() == 3


def test_large_duplicate_pages_become_revisits_of_highest_page_id(session, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "!"
    huge_html = "<p>\r\n\r\nWARC/1.1\r\n</p>" * 300_000
    pages = [
        (1, "http://example.com/\r\nWARC-Type: forged", large_html, 7),
        (7, None, large_html, None),
        (7, "http://example.com/again", large_html, None),
        (None, "http://example.com/no-id", large_html, 7),
        *[(2, "http://example.com/small", small_html, None)] * 2,
        (3, "http://example.com/small", small_html, None),
        (4, "", None, None),
        (5, "http://example.com/huge", huge_html, None),
    ]
    archive_pages(
        make_dataframe(session, [page[:3] for page in pages], PAGE_SCHEMA),
        str(tmp_path),
    )

    def make_expected_row(page_id, _, html, refers_to):
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
        )

    assert_same_rows(
        list_pages(session, str(tmp_path)), [make_expected_row(*page) for page in pages]
    )
    records = rows(
        read_warc(
            session,
            str(tmp_path),
            "record_id string, refers_to string, content_length long",
        )
    )
    assert all(
        target_id in {record[0] for record in records} and size < 100
        for _, target_id, size in records
        if target_id
    )


def test_empty_input_writes_empty_archive(session, tmp_path):
    archive_pages(make_dataframe(session, [], PAGE_SCHEMA), str(tmp_path / "new"))
    assert list_pages(session, str(tmp_path / "new")).collect() == []
