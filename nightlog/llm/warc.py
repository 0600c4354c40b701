"""Deduplicated WARC archives.

Digests of all payloads are grouped; of equal payloads the one with the smallest
page id is written in full as a response, the others as revisit records that
refer to it. Headers are written afresh. Archives are WARC 1.1 files, compressed
with gzip as a whole, and are read back record by record.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are always written in full: a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100
#: Payload bytes to aim at in one archive file.
ARCHIVE_BYTES = 64 << 20
CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
#: An extension field: the length of the payload that a revisit record leaves out.
LENGTH_FIELD = "Payload-Length"
FIELDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _payloads(pages: DataFrame) -> DataFrame:
    html = F.coalesce(F.col("html"), F.lit(""))
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        html.alias("html"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        F.sha2(html, 256).alias("payload_digest"),
    )


def _record(date: str) -> Column:
    """The text of a record, up to the two line breaks that end it."""
    # White space and control characters may not stand in a header field.
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(CRLF * 2),
    )
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))

    def field(name: str, *value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), *(F.lit(v) if isinstance(v, str) else v.cast("string") for v in value), F.lit(CRLF))

    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", f"<{RECORD_ID}", F.coalesce(F.col("page_id").cast("string"), F.lit("")), ">"),
        field("WARC-Date", date),
        field("WARC-Target-URI", uri),
        field("WARC-Payload-Digest", "sha256:", F.col("payload_digest")),
        F.when(revisit, F.concat(field("WARC-Profile", PROFILE), field("WARC-Refers-To", f"<{RECORD_ID}", F.col("refers_to"), ">"))).otherwise(""),
        field(LENGTH_FIELD, F.col("payload_bytes")),
        field("Content-Type", "application/http;msgtype=response"),
        field("Content-Length", F.octet_length(block)),
        F.lit(CRLF),
        block,
    )


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to
    archives under ``path``, which must not exist.

    Null html is an empty payload, a null url an empty one. Rows with equal
    payload and id are all responses. Rows without an id are responses, unless
    an equal payload has one. Other columns are ignored.
    """
    rows = _payloads(pages)
    headers = rows.select("page_id", "payload_bytes", "payload_digest")
    total, count = headers.agg(F.sum("payload_bytes"), F.count(F.lit(1))).first()
    originals = (
        headers.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers_to = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    records = rows.join(originals, "payload_digest", "left").withColumn("refers_to", refers_to).select(_record(date).alias("value"))
    per_file = max(1, ARCHIVE_BYTES * count // max(1, total or 0))
    # The text writer ends each row with what ends a WARC record.
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the payload of each record of an archive."""
    at = 0
    while at < len(content):
        head = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:head].decode().split(CRLF)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        end = head + 4 + int(fields["Content-Length"])
        block = content[head + 4 : end]
        yield fields, block[block.index(b"\r\n\r\n") + 4 :]
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``. The digest of a
    response is computed from its payload and must match its header; a revisit
    record states length and digest of the payload it refers to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def page(field: str | None) -> int | None:
            number = (field or "").strip("<>").removeprefix(RECORD_ID)
            return int(number) if number else None

        for batch in batches:
            for packed in batch.column(0):
                rows = []
                for fields, payload in parse_records(zlib.decompress(packed.as_py(), wbits=31)):
                    digest, length = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields[LENGTH_FIELD])
                    if fields["WARC-Type"] == "response":
                        length = len(payload)
                        if hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    rows.append((page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], page(fields.get("WARC-Refers-To")), length, digest))
                if rows:
                    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                    names = [f.split()[0] for f in FIELDS.split(", ")]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, FIELDS)
