"""WARC archives of web captures: writing them and assembling their records again.

A capture is three records: the response (or a revisit, if an earlier response has the
same payload), the request, and metadata. The request and the metadata name the response
in ``WARC-Concurrent-To``; that is all that ties them together when archives are read.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size are always stored, even if they repeat.
LEAST_REVISIT_BYTES = 100
#: Archives are about this large, so that a task can hold one while it reads.
FILE_BYTES = 32 << 20

RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, target_uri string, "
                 "payload_digest string, refers_to string, fields map<string,string>, payload binary")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*lines: Column | tuple[str, Column]) -> Column:
    """Header lines; those whose value is NULL are left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{x[0]}: "), x[1]) if isinstance(x, tuple) else x for x in lines])


def _record(header: Column, block: Column) -> Column:
    return F.concat(F.lit("WARC/1.1\r\n"), header, F.lit("\r\nContent-Length: "),
                    F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def _record_id(kind: str) -> Column:
    key = F.md5(F.to_json(F.struct(F.lit(kind).alias("kind"), "page_id", "url", "digest")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        key, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write each page as a capture: response or revisit, request and metadata records.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes the one with the
    smallest id is the response and the others revisit it. NULL html is an empty payload;
    a page without id counts after all others; line breaks in an address are encoded.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    page = pages.select(F.col(id_col).cast("long").alias("page_id"),
                        F.regexp_replace(F.col(url_col).cast("string"), r"\s", "%20").alias("url"),
                        html.alias("html"), F.sha2(html, 256).alias("digest"))
    size = page.agg(F.sum(F.octet_length("html")), F.count("*")).first()
    rows = max(1, int(3 * (size[1] or 1) * FILE_BYTES / ((size[0] or 0) + 1000 * (size[1] or 1))))

    large = F.octet_length("html") >= LEAST_REVISIT_BYTES
    firsts = page.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")  # only payloads that repeat
    page = page.join(firsts, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    response_id, uri = _record_id("response"), F.col("url")
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    response = _record(_lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", response_id),
        ("WARC-Date", F.lit(date)), ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        F.lit("Content-Type: application/http;msgtype=response")),
        F.when(revisit, http).otherwise(F.concat(http, "html")))
    host = F.coalesce(F.regexp_extract(uri, "^[a-z]+://([^/?#]*)", 1), F.lit(""))
    target = F.coalesce(F.regexp_extract(uri, "^[a-z]+://[^/?#]*([^#]*)", 1), F.lit(""))
    request = _record(_lines(
        F.lit("WARC-Type: request"), ("WARC-Record-ID", _record_id("request")), ("WARC-Date", F.lit(date)),
        ("WARC-Concurrent-To", response_id), ("WARC-Target-URI", uri),
        F.lit("Content-Type: application/http;msgtype=request")),
        F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(" HTTP/1.1\r\nHost: "), host,
                 F.lit("\r\n\r\n")))
    metadata = _record(_lines(
        F.lit("WARC-Type: metadata"), ("WARC-Record-ID", _record_id("metadata")), ("WARC-Date", F.lit(date)),
        ("WARC-Concurrent-To", response_id), F.lit("Content-Type: application/warc-fields")),
        _lines(("page-id", F.col("page_id").cast("string")),
               ("refers-to-page-id", F.when(revisit, F.col("first").cast("string")))))
    # Each record ends with two line breaks, which the text writer puts behind every row.
    page.select(F.explode(F.array(response, request, metadata)).alias("value")) \
        .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", rows).text(path, compression="gzip")


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive. ``payload`` is what follows the HTTP header, if there is
    one; named fields of a metadata record are in ``fields``."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        header = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block = data[end + 4:end + 4 + int(header["Content-Length"])]
        at = end + 4 + len(block)
        fields, payload = {}, block
        if header["Content-Type"].startswith("application/http"):
            payload = block.partition(b"\r\n\r\n")[2]
        elif header["Content-Type"] == "application/warc-fields":
            fields = dict(line.split(": ", 1) for line in block.decode().split("\r\n") if line)
        yield {"record_id": header["WARC-Record-ID"], "record_type": header["WARC-Type"],
               "concurrent_to": header.get("WARC-Concurrent-To"), "target_uri": header.get("WARC-Target-URI"),
               "payload_digest": header.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None,
               "refers_to": header.get("WARC-Refers-To"), "fields": list(fields.items()), "payload": payload}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``, one row each."""
    names = ["record_id", "record_type", "concurrent_to", "target_uri", "payload_digest", "refers_to"]
    schema = pa.schema([*[(n, pa.string()) for n in names], ("fields", pa.map_(pa.string(), pa.string())),
                        ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                rows, size = [], 0
                for record in parse_records(gzip.decompress(batch.column("content")[n].as_py())):
                    rows.append(record)
                    size += len(record["payload"])
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, ``request`` and ``metadata``, joined
    through the identifiers that the latter two name in ``WARC-Concurrent-To``.

    A capture without request or metadata has NULL there; records that are concurrent to
    no response are left out. Repeated captures stay as many rows as they were.
    """
    def part(kind: str) -> Column:
        return F.max(F.when(F.col("record_type") == kind, F.struct("record_id", "target_uri", F.map_entries("fields").alias("fields"))))

    others = records.where(F.col("record_type").isin("request", "metadata")) \
        .groupBy(F.col("concurrent_to").alias("_to")).agg(part("request").alias("request"), part("metadata").alias("metadata"))
    responses = records.where(F.col("record_type").isin("response", "revisit")).select(F.struct(
        "record_id", "record_type", "target_uri", "payload_digest", "payload").alias("response"))
    return responses.join(others, responses["response.record_id"] == others["_to"], "left").drop("_to")


def capture_digests(captures: DataFrame) -> DataFrame:
    """Size, digest and kind of each capture's full payload. A revisit holds no payload, so
    its size is that of the response it refers to."""
    def field(name: str) -> Column:
        return F.map_from_entries("metadata.fields")[name].cast("long")

    rows = captures.select(
        field("page-id").alias("page_id"), field("refers-to-page-id").alias("refers_to"),
        F.col("response.record_type").alias("record_type"), F.octet_length("response.payload").cast("long").alias("own_bytes"),
        F.when(F.col("response.record_type") == "response", F.sha2("response.payload", 256))
        .otherwise(F.col("response.payload_digest")).alias("payload_digest"))
    stored = rows.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("own_bytes").alias("stored_bytes"))
    size = F.when(F.col("record_type") == "response", F.col("own_bytes")).otherwise(F.col("stored_bytes"))
    return rows.join(stored, "payload_digest", "left").select(
        "page_id", size.alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
