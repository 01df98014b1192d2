"""Web archive (WARC) files: writing captures and assembling them again.

A capture is three records: the response, or a revisit if its payload was
archived before, and the request and metadata records that name it as the
record they are concurrent to.  Reading parses the files record by record and
joins the three through these identifiers into one nested row per capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm.places import free_name, with_place

MIN_REVISIT_BYTES = 100
CRLF = "\r\n"
ARCHIVED_AT = "2024-01-01T00:00:00Z"
RECORD_FIELDS = [("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()),
                 ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload", pa.binary()),
                 ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                 ("fields", pa.map_(pa.string(), pa.string()))]
RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, refers_to string, "
                 "target_uri string, payload binary, payload_bytes long, payload_digest string, "
                 "fields map<string,string>")


def _record(kind: str, record_id: Column, headers: dict[str, Column], content_type: str,
            block: Column) -> Column:
    """One WARC record as text; headers with a null value are left out.  The
    line break pair that ends a record is written by the text writer."""
    lines = [F.lit(f"WARC/1.1{CRLF}WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id),
             F.lit(f"WARC-Date: {ARCHIVED_AT}")]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines += [F.lit(f"Content-Type: {content_type}"),
              F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block)


def write_captures(pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
                   html: str = "html") -> None:
    """Archive each row of ``pages`` under the new folder ``path``, gzipped.

    Of rows with equal payloads of at least MIN_REVISIT_BYTES bytes, that with
    the smallest key (nulls last, then the first in the table) holds the payload
    and the others revisit it.  A null payload is empty, a null or blank URL is
    left out.
    """
    place = free_name(pages, "place")
    rows = with_place(pages, place).select(
        F.concat_ws("-", f"{place}.file", F.format_string("%015d", f"{place}.row")).alias("place"), F.col(key).cast("string").alias("key"),
        F.col(key).alias("order_key"), F.coalesce(html, F.lit("")).alias("payload"),
        F.regexp_replace(url, r"[\x00-\x20]+", "").alias("url")).withColumns({
            "digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    rank = F.struct(F.col("order_key").isNull(), "order_key", "place", "key")
    digests = rows.select("place", "order_key", "key", "digest", "size").where(
        F.col("size") >= MIN_REVISIT_BYTES)
    firsts = digests.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.select("place", "digest").join(firsts, "digest").where("place <> first.place").select(
        "place", F.col("first.place").alias("first_place"), F.col("first.key").alias("first_key"))
    rows = rows.join(revisits, "place", "left")

    identifier = lambda place, kind: F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(F.concat_ws("-", F.lit(kind), place)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))
    own, first = identifier(F.col("place"), "response"), identifier(F.col("first_place"), "response")
    uri = F.when(F.col("url") != "", F.col("url"))
    digest = F.concat(F.lit("sha256:"), "digest")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("size").cast("string"), F.lit(CRLF * 2))
    response = F.when(F.col("first_place").isNull(), _record(
        "response", own, {"WARC-Target-URI": uri, "WARC-Payload-Digest": digest},
        "application/http; msgtype=response", F.concat(http, "payload"))).otherwise(_record(
            "revisit", own, {
                "WARC-Target-URI": uri, "WARC-Payload-Digest": digest, "WARC-Refers-To": first,
                "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")},
            "application/http; msgtype=response", http))
    request = _record("request", identifier(F.col("place"), "request"),
                      {"WARC-Target-URI": uri, "WARC-Concurrent-To": own},
                      "application/http; msgtype=request",
                      F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}")))
    facts = F.concat_ws(CRLF, F.concat(F.lit("page: "), "key"), F.concat(F.lit("first-page: "), "first_key"))
    metadata = _record("metadata", identifier(F.col("place"), "metadata"),
                       {"WARC-Target-URI": uri, "WARC-Concurrent-To": own}, "application/warc-fields", facts)
    rows.select(F.explode(F.array(request, response, metadata)).alias("value")).write.option(
        "lineSep", CRLF * 2).option("compression", "gzip").text(path)


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive file, gzipped or plain, with RECORD_FIELDS.

    Size and digest of a response's payload are taken from the payload itself;
    those of a revisit, which has none, from its headers."""
    stream = io.BufferedReader(
        gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data), 1 << 20)
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(stream)
        block = stream.read(int(head.get("content-length", 0)))
        row = {"record_id": head.get("warc-record-id"), "record_type": head.get("warc-type"),
               "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
               "target_uri": head.get("warc-target-uri"), "payload": None, "payload_bytes": None,
               "payload_digest": None, "fields": []}
        if row["record_type"] in ("response", "revisit"):
            inner = io.BufferedReader(io.BytesIO(block))
            inner.readline()
            http = _headers(inner)
            row["fields"] = list(http.items())
            if row["record_type"] == "response":
                payload = inner.read()
                row |= {"payload": payload, "payload_bytes": len(payload),
                        "payload_digest": hashlib.sha256(payload).hexdigest()}
            else:
                row |= {"payload_bytes": int(http.get("content-length", 0)),
                        "payload_digest": head.get("warc-payload-digest", "").partition(":")[2]}
        elif row["record_type"] == "metadata":
            row["fields"] = list(_headers(io.BufferedReader(io.BytesIO(block))).items())
        yield row


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archive files under ``path``."""
    schema = pa.schema(RECORD_FIELDS)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in parse_records(content.as_py()):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size > 1 << 24 or len(rows) >= 5_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: ``capture_id`` and the structs
    ``response``, ``request`` and ``metadata``, null where a record is missing.

    Of several requests or metadata records concurrent to one response, that
    with the smallest identifier stays.
    """
    main = records.where(F.col("record_type").isin("response", "revisit"))
    captures = main.select(F.col("record_id").alias("capture_id"), F.struct(
        "record_type", "target_uri", "refers_to", "payload", "payload_bytes", "payload_digest",
        F.col("fields").alias("http_headers")).alias("response"))
    for kind in ("request", "metadata"):
        side = records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
        side = side.groupBy(F.col("concurrent_to").alias("capture_id")).agg(
            F.min_by(F.struct("record_id", "target_uri", "fields"), "record_id").alias(kind))
        captures = captures.join(side, "capture_id", "left")
    return captures
