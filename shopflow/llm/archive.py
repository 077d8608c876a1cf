"""A content-addressed archive of web records in WARC form.

Payloads are stored once under their SHA-256 digest, however many records carry
them; the exact bytes of each record's header are stored apart. A record is put
together again by joining the two, and every payload is held against its digest
on the way.

Of records with equal payloads the one with the smallest id is a ``response``
and the others are ``revisit`` records that refer to it. Short payloads are not
worth a revisit, so their records are responses all.
"""

from __future__ import annotations

import os
import uuid
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import scratch_path
from shopflow.sources.tables import table_path

SHORTEST_REVISIT = 100          # bytes
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = "\r\n"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class Archive(NamedTuple):
    """Folders of an archive: record headers, and payloads by digest."""

    headers: str
    payloads: str


def _record_name(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("unknown")), F.lit(">"))


def _header(date: str) -> Column:
    """The exact bytes before the payload: the record's own header and that of the web server's answer."""
    revisit = F.col("refers_to").isNotNull()
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                      F.col("payload_bytes").cast("string"), F.lit(LINE + LINE))
    block = F.octet_length(answer) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    # White space in an address would end or break its header line.
    address = F.regexp_replace(F.coalesce("url", F.lit("urn:unknown")), r"\s", "%20")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_name(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_name(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block.cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *lines), F.lit(LINE + LINE), answer).cast("binary")


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", date: str = UNKNOWN_DATE) -> Archive:
    """Write one record for each row of ``pages``.

    A null text is an empty payload and a null address is ``urn:unknown``. Rows
    with null ids never stand for others if there is a row with an id; rows that
    share the smallest id of a payload are responses all. ``date`` is the time
    of capture that the records name.

    Only digests and ids are compared between rows. Payloads move once, after
    each task has reduced its own copies to one.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    archive = Archive(f"{folder}/headers", f"{folder}/payloads")
    digest = F.sha2("payload", 256)
    rows.groupBy(digest.alias("digest")).agg(F.first("payload").alias("payload")).write.parquet(archive.payloads)

    facts = rows.select("page_id", "url", digest.alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    # The smallest id of each payload that others share; these are few, and a join with them may be split.
    firsts = (facts.where(F.col("payload_bytes") >= SHORTEST_REVISIT).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 AND first IS NOT NULL").drop("n"))
    known = facts.join(firsts, "digest", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    known.withColumn("refers_to", refers).select("page_id", "digest", _header(date).alias("header")).write.parquet(
        archive.headers)
    return archive


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """The records of an archive, put together again.

    Returns page_id, header, payload, payload_bytes, payload_digest, record_type
    and refers_to. All but the payload's own columns are read from the header's
    lines. A payload that does not have the digest it is stored under fails the
    read.
    """
    headers = spark.read.schema("page_id long, digest string, header binary").parquet(archive.headers)
    stored = spark.read.schema("digest string, payload binary").parquet(archive.payloads)
    found = F.sha2("payload", 256)
    checked = stored.select("digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(
        found == F.col("digest"), found).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias(
        "payload_digest"))
    text = F.col("header").cast("string")

    def line(name: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"(?dm)^{name}: ([^\r]*)\r$", 1), F.lit(""))

    return headers.join(checked, "digest").select(
        "page_id", "header", "payload", "payload_bytes", "payload_digest", line("WARC-Type").alias("record_type"),
        F.regexp_extract(line("WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1).cast("long").alias("refers_to"))


def export_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write records to ``.warc`` files, one for each task, that any WARC reader takes.

    Returns file and records. Files of failed task attempts have names of their
    own and are not in the result, so keep it.
    """
    def run(batches):
        name, count = f"{folder}/{uuid.uuid4().hex}.warc", 0
        store, path = pafs.FileSystem.from_uri(name)
        store.create_dir(os.path.dirname(path), recursive=True)
        with store.open_output_stream(path) as out:
            for batch in batches:
                for header, payload, kind in zip(*(batch[c] for c in ("header", "payload", "record_type"))):
                    body = b"" if kind.as_py() == "revisit" else payload.as_py()
                    out.write(header.as_py() + body + b"\r\n\r\n")
                    count += 1
        yield pa.RecordBatch.from_pylist([{"file": name, "records": count}])

    return records.select("header", "payload", "record_type").mapInArrow(run, "file string, records long")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to a fresh archive and read back: size, digest and kind of each page's record."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    archive = write_archive(pages, scratch_path(spark, "web_archive"))
    return read_archive(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
