"""The web archive against a plain grouping, and its files against a small reader of their own."""

import hashlib
import re

import pytest
from pyspark.errors import PySparkException

from shopflow.llm import archive
from tests.llm.tables import save

SCHEMA = "page_id long, url string, html string"
# Made-up pages: copies, short and empty ones, a null id, and an address that holds line breaks.
LONG, OTHER = "<html>" + "é" * 60 + "</html>", "<p>" + "x" * 97
ROWS = [(5, "http://a/", LONG), (3, "http://b/", LONG), (9, "http://c/", LONG), (None, "http://d/", LONG),
        (7, None, OTHER), (8, "http://e/\r\nWARC-Type: revisit\u0085WARC-Type: x", OTHER), (1, "u", "short"), (2, "u", "short"),
        (10, "u", None), (11, "u", ""), (12, "u", "y" * 100), (13, "u", "\U0001f600" * 5000)]


def _plain(rows):
    out, first = {}, {}
    for page, _, html in rows:
        if page is not None:
            first[html] = min(page, first.get(html, page))
    for page, _, html in rows:
        data = (html or "").encode()
        refers = first[html] if len(data) >= 100 and first[html] != page else None
        out[page] = len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers is not None else "response", refers
    return out


def test_records_read_back(spark, scratch):
    save(spark, scratch, "pages", ROWS, SCHEMA)
    got = archive.archive_pages(spark, scratch).collect()
    assert len(got) == len(ROWS)
    assert {r["page_id"]: tuple(r)[1:] for r in got} == _plain(ROWS)


def test_empty_table(spark, scratch):
    save(spark, scratch, "pages", [], SCHEMA, files=1)
    assert archive.archive_pages(spark, scratch).collect() == []


def test_payloads_are_stored_once(spark, scratch):
    kept = archive.write_archive(spark.createDataFrame(ROWS, SCHEMA), scratch)
    assert spark.read.parquet(kept.payloads).count() == len({html or "" for _, _, html in ROWS})


def test_damaged_payload_fails_the_read(spark, scratch):
    kept = archive.write_archive(spark.createDataFrame(ROWS, SCHEMA), scratch)
    damaged = spark.read.parquet(kept.payloads).selectExpr("digest", "concat(payload, cast('!' as binary)) AS payload")
    damaged.write.parquet(f"{scratch}/damaged")
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.read_archive(spark, kept._replace(payloads=f"{scratch}/damaged")).collect()


def _records(data):
    """Headers and body of each record, by the length that it states."""
    while data:
        head, data = data.split(b"\r\n\r\n", 1)
        lines = head.decode().split("\r\n")
        assert lines[0] == "WARC/1.1"
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields["Content-Length"])
        yield fields, data[:size]
        assert data[size:size + 4] == b"\r\n\r\n"
        data = data[size + 4:]


def test_exported_files_follow_the_format(spark, scratch):
    records = archive.read_archive(spark, archive.write_archive(spark.createDataFrame(ROWS, SCHEMA), f"{scratch}/a"))
    files = archive.export_warc(records, f"file://{scratch}/warc").collect()
    seen = 0
    for file in files:
        with open(file["file"].removeprefix("file://"), "rb") as f:
            for fields, body in _records(f.read()):
                seen += 1
                answer, payload = body.split(b"\r\n\r\n", 1)
                if fields["WARC-Type"] == "response":
                    assert "sha256:" + hashlib.sha256(payload).hexdigest() == fields["WARC-Payload-Digest"]
                    assert int(re.search(rb"Content-Length: (\d+)", answer)[1]) == len(payload)
                else:
                    assert payload == b"" and fields["WARC-Refers-To"] in ("<urn:page:3>", "<urn:page:7>")
    assert seen == len(ROWS) == sum(f["records"] for f in files)
