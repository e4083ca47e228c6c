"""WARC archives in Zstandard: one frame for each record, the dictionary in front.

An archive (``.warc.zst``) opens with a skippable frame that holds the
dictionary; each further frame is one record. The reader finds the frames by
their block headers, decodes them one by one and checks what the headers say.

Archives are written by Spark's text writer, one row for each file, so that
they are committed like any table and may lie in any store that Spark reaches.
That writer ends a row with a newline; the archive makes it the content of a
last skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table
from txnrisk.session import scratch_dir

FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50  # and the 15 numbers after it
NEWLINE_FRAME = struct.pack("<II", SKIPPABLE_MAGIC, 1)  # the writer adds the newline
ARCHIVE_BYTES = 8 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 500
SAMPLE_PAGE_BYTES = 64 << 10
DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: list[tuple[str, str | int]]) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode()


def record(name: str, url: str | None, payload: bytes, refers_to: str | None, is_revisit: bool) -> bytes:
    """A response record, or a revisit record that leaves the payload to the one it refers to."""
    http = _headers("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    block = http if is_revisit else http + payload
    uri = "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "about:blank")
    fields = [("WARC-Type", "revisit" if is_revisit else "response"), ("WARC-Record-ID", f"<urn:page:{name}>"), ("WARC-Date", DATE),
              ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if is_revisit:
        fields[3:3] = [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that begins at ``at`` ends, by its header and block sizes."""
    flags = data[at + 4]
    single, checksum = flags >> 5 & 1, flags >> 2 & 1
    at += 5 + (not single) + (0, 1, 2, 4)[flags & 3] + ((single, 2, 4, 8)[flags >> 6])
    while True:
        head = int.from_bytes(data[at:at + 3], "little")
        size = 1 if head >> 1 & 3 == 1 else head >> 3  # a run is stored as one byte
        at += 3 + size
        if at > len(data):
            raise ValueError("the archive ends inside a frame")
        if head & 1:
            return at + 4 * checksum


def read_archive(content: bytes) -> Iterator[bytes]:
    """The records of an archive, in order.

    Raises ValueError for data between frames, frames cut short, and records
    that don't decode. An archive without a dictionary in front is read too.
    """
    data, at, dictionary = memoryview(content), 0, None
    decoder = zstandard.ZstdDecompressor()
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError("the archive ends inside a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            end = at + 8 + size
            if end > len(data):
                raise ValueError("the archive ends inside a frame")
            if magic == DICTIONARY_MAGIC and at == 0:
                dictionary = bytes(data[8:end])
                if dictionary[:4] == FRAME_MAGIC.to_bytes(4, "little"):  # it may be compressed itself
                    dictionary = decoder.decompressobj().decompress(dictionary)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        elif magic == FRAME_MAGIC:
            end = frame_end(data, at)
            try:
                yield decoder.decompressobj().decompress(data[at:end])
            except zstandard.ZstdError as e:
                raise ValueError(f"a frame doesn't decode: {e}") from e
        else:
            raise ValueError(f"no frame at byte {at}")
        at = end


def parse_record(data: bytes) -> dict:
    """Headers (names in lower case), HTTP headers and payload of a record, once its lengths and digest are right."""
    def fields(head: bytes) -> dict[str, str]:
        return {k.strip().lower(): v.strip() for k, v in (x.split(":", 1) for x in head.decode().split("\r\n")[1:])}

    head, _, rest = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1."):
        raise ValueError("a record doesn't begin with a WARC version")
    headers = fields(head)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ValueError(f"a record lacks {', '.join(sorted(missing))}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: the record is not as long as its header says")
    if headers["warc-type"] not in ("response", "revisit"):
        return {"headers": headers, "http": {}, "payload": rest[:length]}
    head, _, payload = rest[:length].partition(b"\r\n\r\n")
    http = fields(head)
    if headers["warc-type"] == "response":
        if "content-length" in http and int(http["content-length"]) != len(payload):
            raise ValueError(f"{headers['warc-record-id']}: the payload is not as long as its header says")
        if headers.get("warc-payload-digest", "").startswith("sha1:") and headers["warc-payload-digest"][5:] != payload_digest(payload):
            raise ValueError(f"{headers['warc-record-id']}: the payload doesn't have its digest")
    return {"headers": headers, "http": http, "payload": payload}


def trained_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from about ``SAMPLE_PAGES`` pages picked by hash, without longer ones than ``SAMPLE_PAGE_BYTES``; empty if they are too few.

    The share of pages to pick follows from their number, so each task sends the driver only its part of the sample.
    """
    place = F.pmod(F.xxhash64(F.lit("dictionary"), "page_id"), F.lit(1 << 30)) / (1 << 30)
    picked = pages.where((place * pages.count() < SAMPLE_PAGES) & F.octet_length("html").between(1, SAMPLE_PAGE_BYTES))
    sample = picked.groupBy("page_id").agg(F.min("html").alias("html")).sort("page_id").collect()  # repeated ids count once
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r.html.encode() for r in sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record of every row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    smallest id is a response and the others revisit it. A null html is an empty
    payload. Rows that repeat an id with its payload are alike. Pages without an
    id revisit an equal page that has one; among themselves they are responses.
    Archives hold about ``ARCHIVE_BYTES``, or one record if it is longer.
    """
    dictionary = trained_dictionary(pages)
    rows = pages.select(F.col("page_id").cast("string").alias("name"), F.col("page_id").alias("id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    firsts = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.min("id").cast("string").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(firsts, "digest", "left").select("name", "url", "html", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        front = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary if dictionary else b""
        coder = zstandard.ZstdCompressor(write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        frames, size = [], 0
        done = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join([front, *frames, NEWLINE_FRAME])], pa.binary())], ["archive"])
        for batch in batches:
            for name, url, html, first in zip(*batch.columns):
                name, first = name.as_py(), first.as_py()
                frames.append(coder.compress(record(name or "", url.as_py(), html.as_py().encode(), first, first is not None and first != name)))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield done()
                    frames, size = [], 0
        if frames:
            yield done()

    archives = rows.mapInArrow(write, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The response and revisit records of all archives below ``path``; a fault in any of them fails the job."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"][:5 + with_payload]
    page = lambda uri: int(uri[10:-1]) if uri and uri[10:-1] else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()][:len(names)]
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for found in map(parse_record, read_archive(content.as_py())):
                    headers = found["headers"]
                    if headers["warc-type"] in ("response", "revisit"):
                        rows.append((page(headers["warc-record-id"]), int(found["http"]["content-length"]), headers["warc-payload-digest"][5:],
                                     headers["warc-type"], page(headers.get("warc-refers-to")), found["payload"])[:len(names)])
                        size += len(found["payload"]) * with_payload
                    if size > ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint" + ", payload binary" * with_payload
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to archives below the shared folder, and list the records read back from them."""
    path = scratch_dir(spark, "warc")
    write_archives(read_table(spark, source_dir, "pages"), path)
    return read_archives(spark, path, with_payload=False)
