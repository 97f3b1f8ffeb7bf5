"""Web archives: writing pages as WARC records and reading them back.

Pages are written as HTTP responses in chunked transfer framing. A response longer than a segment is
split over several records, as the format allows, so no record and no file grows with the longest page.
Reading groups the segments by the record they continue, orders them by number, verifies the total
length and decodes the framing.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.texts import map_texts, saved, slices

END = "\r\n\r\n"
#: Characters of a segment, bytes of a transfer chunk's characters, and records of a file.
SEGMENT, CHUNK, FILE_RECORDS = 32_768, 8_192, 4_096
#: Payloads from this size on are stored once.
MIN_REVISIT = 1_000
#: The profile of revisit records whose payload is that of the record they refer to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: str) -> str:
    """A payload in chunked transfer framing."""
    parts = (payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK))
    return "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in parts) + f"0{END}"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def records(archive: uuid.UUID, date: str, page: dict) -> Iterator[str]:
    """The WARC records of a numbered page, without the line breaks that end each.

    A record's id follows from the archive's and the page's number, so a repeated task writes the same ids.
    """
    name = lambda row, part=1: f"<urn:uuid:{uuid.uuid5(archive, f'{row}:{part}')}>"
    start = lambda kind, part=1: f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name(page['row'], part)}\r\nWARC-Date: {date}\r\n"
    head = f"WARC-Target-URI: {' '.join((page['url'] or '').split())}\r\nWARC-Payload-Digest: sha1:{page['digest']}\r\n"
    if page["id"] is not None:
        head += f"X-Page-Id: {page['id']}\r\n"
    if page["kept"] is not None:
        block = f"HTTP/1.1 200 OK{END}"
        yield (f"{start('revisit')}WARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: {name(page['kept'])}\r\n{head}"
               f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}{END}{block}")
        return
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked{END}{chunked(page['html'])}"
    parts = [block[i : i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    for n, part in enumerate(parts, 1):
        lines = [start("response") + head if n == 1 else start("continuation", n)]
        if len(parts) > 1:
            lines.append(f"WARC-Segment-Number: {n}\r\n")
        if n > 1:
            lines.append(f"WARC-Segment-Origin-ID: {name(page['row'])}\r\n")
            if n == len(parts):
                lines.append(f"WARC-Segment-Total-Length: {len(block.encode())}\r\n")
        yield "".join(lines) + f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(part.encode())}{END}{part}"


def write_archive(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
    date: datetime | None = None,
) -> None:
    """Write every page into gzip-compressed WARC files in a new folder, dated now unless a date is given.

    Of pages with equal payloads of at least 1000 bytes, one with the largest id is stored and the others
    refer to it. A null page is an empty payload. Ids may be null or repeated: every row has its own record.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    # The numbers tell repeated rows apart. They are stored, so that they stay the same.
    rows = saved(pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(url_column).alias("url"),
        F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"), html.alias("html")), "numbered-pages", "zstd")
    large = rows.where(F.col("size") >= MIN_REVISIT)
    stored = large.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("n")).where("n > 1")
    revisits = (
        large.select("row", "digest").join(stored.select("digest", F.col("last.row").alias("kept")), "digest")
        .where("row != kept").select("row", "kept")
    )
    written = rows.join(revisits, "row", "left").select("row", "id", "url", "digest", "kept", "html")
    schema = T.StructType([T.StructField("value", T.StringType())])
    archive = uuid.uuid4()
    at = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        for batch in batches:
            for part in slices(batch, 5, 4 << 20):
                found = [record for page in part.to_pylist() for record in records(archive, at, page)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["value"])

    # A record ends with two line breaks, which the text writer puts after each value.
    (written.mapInArrow(run, schema).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_records(content: bytes) -> Iterator[dict]:
    """The records of one archive file, read as a stream; a name's case does not matter."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode().partition(":")
            head[name.strip().lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        number = int(head.get("warc-segment-number", 1))
        yield {
            "record": head["warc-record-id"], "type": head["warc-type"], "origin": head.get("warc-segment-origin-id", head["warc-record-id"]),
            "segment": number, "segmented": "warc-segment-number" in head, "total": int(head.get("warc-segment-total-length", 0)),
            "page": head.get("x-page-id"), "url": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to"), "block": block,
        }


RECORDS = ("record string, type string, origin string, segment int, segmented boolean, total bigint, "
           "page string, url string, refers_to string, block binary")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archive files in a folder."""
    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                found: list[dict] = []
                size = 0
                for record in parse_records(content.as_py()):
                    found.append(record)
                    size += len(record["block"])
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(found, schema=arrow)
                        found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType.fromDDL(RECORDS)
    arrow = to_arrow_schema(schema)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def reassemble(found: DataFrame) -> DataFrame:
    """One row per response or revisit with its whole block; segments are joined in order.

    A record whose segments have a gap or don't add up to the stated total length raises an error.
    """
    whole = found.where("not segmented").select("origin", "type", "page", "url", "refers_to", "block")
    parts = found.where("segmented").groupBy("origin").agg(
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"), F.max("total").alias("total"),
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("type", "page", "url", "refers_to")))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p.block))
    complete = (length == F.col("total")) & (F.element_at("parts", -1).segment == F.size("parts"))
    # Records are cut between characters, so each block is valid text.
    joined = F.array_join(F.transform("parts", lambda p: p.block.cast("string")), "").cast("binary")
    block = F.when(complete, joined).otherwise(F.raise_error(F.concat(F.lit("incomplete record "), "origin")).cast("binary"))
    return whole.unionByName(parts.select("origin", "type", "page", "url", "refers_to", block.alias("block")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: page_id, url, record_type, refers_to, payload_bytes and payload_digest (SHA-1).

    refers_to is the page id of the response that a revisit refers to. A revisit has the size and digest of the response that it refers to, measured on its payload.
    """
    def measured(blocks: list[bytes]) -> list:
        payloads = []
        for block in blocks:
            head, _, body = block.partition(END.encode())
            payloads.append(unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
        return [[len(x) for x in payloads], [hashlib.sha1(x).hexdigest() for x in payloads]]

    pages = map_texts(
        reassemble(read_records(spark, path)).select("origin", "type", "page", "url", "refers_to", "block"), measured,
        "payload_bytes bigint, payload_digest string")
    pages = pages.withColumn("page", F.col("page").cast("long"))
    first = pages.where("type = 'response'").select(
        F.col("origin").alias("refers_to"), F.col("page").alias("_page"), F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest"))
    return pages.join(first, "refers_to", "left").select(
        F.col("page").alias("page_id"), "url", F.coalesce("_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("_digest", "payload_digest").alias("payload_digest"), F.col("type").alias("record_type"), F.col("_page").alias("refers_to"))
