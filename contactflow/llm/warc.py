"""Web pages in WARC archives: written as responses and revisits, cut into segments, and read back.

A response's HTTP body is sent in chunks. A record block over the segment size
is cut: continuation records carry the rest and name the first record as their
origin, with a segment number and, on the last, the total length. Reading
groups segments by origin, orders them by number, checks the total length and
undoes the chunking. Archives are gzip files of bounded size that Spark writes
and reads, so any store that Spark knows will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.arrays import chunks
from contactflow.llm.scratch import saved
from contactflow.sources.storage import fresh_folder

SEGMENT_BYTES = 32_768
RECORDS_PER_FILE = 4_000
HTTP_CHUNK = 8_192
MIN_REVISIT_BYTES = 0
DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, origin string, segment int, total long, block binary"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _head(fields: dict[str, object]) -> bytes:
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END


def records(page_id: int, url: str | None, payload: bytes, refers_to: int | None, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The WARC records of one page, without the blank lines after each."""
    head = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": DATE, "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + END
    if refers_to is not None:
        head |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
        yield _head(head | {"Content-Length": len(http)}) + http
        return
    pieces = [payload[i : i + HTTP_CHUNK] for i in range(0, len(payload), HTTP_CHUNK)]
    block = http + b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in pieces) + b"0" + END
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        yield _head(head | {"Content-Length": len(block)}) + block
        return
    yield _head(head | {"WARC-Segment-Number": 1, "Content-Length": len(parts[0])}) + parts[0]
    for number, part in enumerate(parts[1:], 2):
        yield _head({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:segment:{number}>", "WARC-Date": DATE,
                     "WARC-Segment-Origin-ID": f"<urn:page:{page_id}>", "WARC-Segment-Number": number,
                     "WARC-Segment-Total-Length": len(block) if number == len(parts) else None, "Content-Length": len(part)}) + part


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(page_id, refers_to) for pages whose payload, of min_bytes at least, is also that of a page with a smaller id."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            found = [(x or "").encode() for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array([len(x) for x in found], pa.int64()),
                                              pa.array([digest(x) for x in found])], names=["page_id", "n", "digest"])

    found = pages.select("page_id", "html").mapInArrow(digests, "page_id long, n long, digest string").filter(F.col("n") >= min_bytes)
    repeated = found.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).filter("refers_to < last")
    return found.join(repeated, "digest").filter("page_id > refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write (page_id, url, html) as gzipped WARC files in a new folder.

    A null html is an empty payload and a null url leaves its header out. Pages
    without page_id cannot be named and are left out.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").filter("page_id IS NOT NULL")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            rows = batch.to_pylist()
            out = [x for r in rows for x in records(r["page_id"], r["url"], (r["html"] or "").encode(), r["refers_to"], segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    marked = pages.join(revisits(pages, min_bytes), "page_id", "left")
    (marked.mapInArrow(written, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def parse(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record in an open WARC file."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        head = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        size = int(head["content-length"])
        block = archive.read(size)
        if len(block) < size:
            raise ValueError(f"archive ends within record {head.get('warc-record-id')}")
        yield head, block


def read_records(spark: SparkSession, folder: str, segmented: bool) -> DataFrame:
    """The records of all archives in a folder: those in segments, or those in one piece."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to", "warc-payload-digest", "warc-segment-origin-id"]
        kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
        columns = [c.split()[0] for c in RECORD.split(", ")]
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=columns)
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                with gzip.open(io.BytesIO(content.as_buffer())) as archive:
                    for head, block in parse(archive):
                        number = head.get("warc-segment-number")
                        if (number is not None) != segmented:
                            continue
                        total = head.get("warc-segment-total-length")
                        rows.append([*map(head.get, names), number and int(number), total and int(total), block])
                        size += len(block)
                        if size > 4_000_000:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(parsed, RECORD)


def joined_segments(segments: DataFrame) -> DataFrame:
    """Whole records from segment records; block is null unless all segments are there and make the total length."""
    part = F.struct("segment", "block")
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    groups = segments.groupBy(F.coalesce("origin", "record_id").alias("whole_id")).agg(
        *[first(c) for c in ("record_type", "url", "refers_to", "payload_digest")], F.max("total").alias("total"),
        F.array_sort(F.collect_set(part)).alias("parts"), F.count(F.when(F.col("segment") == 1, 1)).alias("copies"))
    block = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["block"]))
    ordered = F.forall(F.transform("parts", lambda p, i: p["segment"] == i + 1), lambda x: x)
    whole = groups.withColumn("block", F.when(ordered, block))
    return whole.select(F.col("whole_id").alias("record_id"), "record_type", "url", "refers_to", "payload_digest",
                        F.when(F.length("block") == F.col("total"), F.col("block")).alias("block"),
                        F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)).cast("int"))).alias("copy")).drop("copy")


def body(block: bytes) -> bytes:
    """The payload of an HTTP response, with chunked transfer coding undone."""
    head, _, rest = block.partition(END)
    if b"transfer-encoding: chunked" not in head.lower():
        return rest
    out, at = [], 0
    while True:
        stop = rest.index(b"\r\n", at)
        size = int(rest[at:stop].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        piece = rest[stop + 2 : stop + 2 + size]
        if len(piece) < size:
            raise ValueError("response body ends within a chunk")
        out.append(piece)
        at = stop + 4 + size


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, record_type, url, refers_to, payload_digest, payload) of every archived response and revisit.

    payload is null for revisits and for records with missing segments; the
    digest is that of the payload read, or what a record without one states.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("record_type", "payload_digest", "block")), strict=True)
            found = [(None if kind == "revisit" or block is None else body(block), stated) for kind, stated, block in rows]
            stated = [(s or "").removeprefix("sha1:") or None if p is None else digest(p) for p, s in found]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("record_id", "record_type", "url", "refers_to")),
                                              pa.array(stated, pa.string()), pa.array([p for p, _ in found], pa.binary())],
                                             names=["record_id", "record_type", "url", "refers_to", "payload_digest", "payload"])

    columns = ["record_id", "record_type", "url", "refers_to", "payload_digest", "block"]
    whole = read_records(spark, folder, segmented=False).select(columns)
    return whole.unionByName(joined_segments(read_records(spark, folder, segmented=True)).select(columns)).mapInArrow(
        decoded, "record_id string, record_type string, url string, refers_to string, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and report what reading them back gives."""
    folder = fresh_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    found = saved(read_archives(spark, folder).select(
        number("record_id").alias("page_id"), F.length("payload").cast("long").alias("own_bytes"), "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to")), "archived-pages")
    sizes = found.filter("record_type = 'response'").groupBy("payload_digest").agg(F.max("own_bytes").alias("bytes"))
    return found.join(sizes, "payload_digest", "left").select(
        "page_id", F.coalesce("own_bytes", "bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
