"""Web captures written to WARC archives and assembled from them again.

A capture is a request, a response (or a revisit, if an earlier response has the same
payload) and a metadata record.  The request and the metadata name the response in
WARC-Concurrent-To, which is what brings them together when archives are read, in
whatever file or order they are.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 6000
RECORD_SCHEMA = ("record_id string, type string, concurrent_to string, refers_to string, uri string, date string, "
                 "payload_digest string, payload_bytes bigint, fields map<string,string>, payload binary")


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def payload_digest(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base32; a null counts as empty."""
    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([base32_sha1((t or "").encode()) for t in texts.to_pylist()], pa.string())

    return digest(text)


def _record(kind: str, record_id: str, date: str, content_type: str, block: bytes, **more: str | None) -> bytes:
    """One record without the two line ends that close it.  Fields without a value are left out."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date,
              **{k.replace("_", "-"): v for k, v in more.items() if v is not None},
              "Content-Type": content_type, "Content-Length": str(len(block))}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items())]).encode() + END + block


def _id(kind: str, page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}/{page_id}')}>"


def write_captures(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a capture of every page (page_id, url, html) to gzipped archives in ``path``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the
    smallest page_id is a response and holds the payload; the others are revisits of it.
    A null html is an empty payload, a null url leaves the address out.  Rows without
    page_id are skipped.  ``date`` is the time of capture.
    """
    pages = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", payload_digest(F.col("html")).alias("digest"),
                           (F.octet_length("html") >= min_revisit_bytes).alias("shared"))
    first = digests.where("shared").groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    revisits = (digests.where("shared").join(first.where("n > 1"), "digest").where("page_id > first_id")
                .select("page_id", "first_id").distinct())

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                out = []
                for row in batch.slice(at, 200).to_pylist():
                    out += capture_records(row["page_id"], row["url"], row["html"].encode(), row["first_id"], date)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    (pages.join(revisits, "page_id", "left").mapInArrow(records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def capture_records(page_id: int, url: str | None, payload: bytes, first_id: int | None, date: str) -> list[bytes]:
    """The request, the response or revisit, and the metadata of one page."""
    uri = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    own = _id("capture", page_id)
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + END
    common = {"WARC_Target_URI": uri, "WARC_Payload_Digest": f"sha1:{base32_sha1(payload)}"}
    http = "application/http; msgtype=response"
    if first_id is None:
        main = _record("response", own, date, http, head + payload, **common)
    else:
        main = _record("revisit", own, date, http, head, **common, WARC_Profile=PROFILE,
                       WARC_Refers_To=_id("capture", first_id))
    return [_record("request", _id("request", page_id), date, "application/http; msgtype=request",
                    f"GET {uri or '/'} HTTP/1.1".encode() + END, WARC_Target_URI=uri, WARC_Concurrent_To=own),
            main,
            _record("metadata", _id("metadata", page_id), date, "application/warc-fields",
                    f"page-id: {page_id}\r\n".encode(), WARC_Target_URI=uri, WARC_Concurrent_To=own)]


def _unpacked(content: bytes) -> bytes:
    """Undo gzip, also where every record is compressed by itself."""
    if content[:2] != b"\x1f\x8b":
        return content
    out = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(content))
        content = member.unused_data
    return b"".join(out)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def parse_records(content: bytes) -> Iterator[dict]:
    """The records of one archive file.  A record's length is the one its header gives."""
    data = memoryview(raw := _unpacked(content))
    at = 0
    while (at := raw.find(b"WARC/", at)) >= 0:
        body = raw.find(END, at)
        if body < 0:
            return
        header = _fields(bytes(data[at:body]))
        body += len(END)
        at = body + int(header.get("content-length", 0))
        block = bytes(data[body:at])
        kind = header.get("warc-type")
        fields, payload = {}, block
        if "application/http" in header.get("content-type", ""):
            head, _, payload = block.partition(END)
            fields = _fields(head)
        elif "application/warc-fields" in header.get("content-type", ""):
            fields = _fields(block)
        yield {"record_id": header.get("warc-record-id"), "type": kind, "concurrent_to": header.get("warc-concurrent-to"),
               "refers_to": header.get("warc-refers-to"), "uri": header.get("warc-target-uri"),
               "date": header.get("warc-date"), "payload_digest": base32_sha1(payload),
               "payload_bytes": len(payload), "fields": list(fields.items()), "payload": payload}


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, with the digest and size of the payload as read."""
    kinds = {"payload_bytes": pa.int64(), "fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in parse_records(content.as_py()):
                    rows.append(row if with_payload else row | {"payload": None})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string()))
                                                          for n in names], names)
                        rows = []
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string()))
                                                  for n in names], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: capture_id, main (the response or revisit), requests, metadata.

    Requests and metadata belong to the record they name as concurrent.  Without such a
    record ``main`` is null; without companions the lists are empty.  Repeats of the main
    record count once.  Records of other types are left out.
    """
    kind = F.col("type")
    is_main = kind.isin("response", "revisit")
    main = F.struct("type", "uri", "date", "refers_to", "payload_digest", "payload_bytes", "payload")
    companion = F.struct("record_id", "uri", "date", "fields")
    return (records.where(kind.isin("request", "response", "revisit", "metadata"))
            .groupBy(F.when(is_main, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture_id"))
            .agg(F.any_value(F.when(is_main, main), F.lit(True)).alias("main"),
                 F.collect_list(F.when(kind == "request", companion)).alias("requests"),
                 F.collect_list(F.when(kind == "metadata", companion)).alias("metadata")))
