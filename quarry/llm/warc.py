"""Web pages written as WARC archives, and read back.

A page is one HTTP response with chunked transfer framing.  Records longer
than a segment go on in continuation records.  Reading groups these by the
identifier of the record they continue, orders them by segment number,
verifies the total length and decodes the framing.  A page whose payload an
archive already holds is a revisit record that names the page to read.

Archives are written and read by Spark's own file sources, so a repeated task
leaves no half-written file and any storage that Spark reaches will do.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DATE = "2025-01-01T00:00:00Z"
CHUNK = 8192
PARSED = (
    "record string, page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "segment int, total_length long, block binary"
)


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP's chunked transfer framing."""
    chunks = (payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK))
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def record_name(page: int | None, digest: str, copy: int) -> str:
    """Names a page's record; a null page_id is left empty."""
    return f"urn:page:{'' if page is None else page}:{digest}:{copy}"


def named_page(name: str) -> int | None:
    page = name.split(":")[2]
    return int(page) if page else None


def page_records(
    page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, segment: int, copy: int = 1
) -> list[bytes]:
    """The records of one page, each without its last line end.  ``copy`` tells
    rows with the same page and payload apart."""
    name = record_name(page, digest, copy)
    kind = "response" if refers_to is None else "revisit"
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = headers + (chunked(payload) if refers_to is None else b"")
    pieces = [block[i : i + segment] for i in range(0, len(block), segment)]
    records = []
    for number, piece in enumerate(pieces, 1):
        fields = {
            "WARC-Type": kind if number == 1 else "continuation",
            "WARC-Record-ID": f"<{name}>" if number == 1 else f"<{name}:{number}>",
            "WARC-Date": DATE,
            "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
            "Content-Length": len(piece),
        }
        if number == 1:
            fields |= {"Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
        if refers_to is not None:
            fields |= {
                "WARC-Refers-To": f"<{record_name(refers_to, digest, 1)}>",
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            }
        if len(pieces) > 1:
            fields["WARC-Segment-Number"] = number
        if number > 1:
            fields["WARC-Segment-Origin-ID"] = f"<{name}>"
            if number == len(pieces):
                fields["WARC-Segment-Total-Length"] = len(block)
        head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        records.append(head.encode() + b"\r\n" + piece + b"\r\n")
    return records


def write_archives(
    pages: DataFrame, folder: str, least_revisit: int = 1000, segment: int = 16_384, records_per_file: int = 2000
) -> None:
    """Write every page (page_id, url, html) to WARC files in ``folder``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest page_id is the response; those with other page_ids, or
    none, revisit it.  A null html is an empty payload.  Every row has a record of
    its own, also where page_ids are null or repeated.  ``segment`` and
    ``records_per_file`` bound what a task holds when it reads a file."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    named = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    name = F.concat_ws(":", "page_id", "digest").alias("name")
    long = named.filter(F.octet_length("payload") >= least_revisit).select("page_id", "digest")
    newest = long.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("lowest"), F.count_if(F.col("page_id").isNull()).alias("nameless"))
    shared = newest.filter("lowest < refers_to or (nameless > 0 and refers_to is not null)").select("digest", "refers_to")
    revisits = long.join(shared, "digest").filter("page_id is null or page_id < refers_to").select(name, "refers_to").distinct()
    # numbered before the join, which then needs no further shuffle of the payloads
    numbered = named.select("*", name).withColumn("copy", F.row_number().over(Window.partitionBy("name").orderBy("url")))

    @F.arrow_udf("array<binary>")
    def records(page: pa.Array, url: pa.Array, payload: pa.Array, digest: pa.Array, refers_to: pa.Array, copy: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (page, url, payload, digest, refers_to, copy)), strict=True)
        return pa.array([page_records(*row, segment, copy) for *row, copy in rows], pa.list_(pa.binary()))

    lines = numbered.join(revisits, "name", "left").select(
        F.explode(records("page_id", "url", "payload", "digest", "refers_to", "copy")).alias("record")
    ).select(F.col("record").cast("string"))
    lines.write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder)


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive file."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        record = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]).strip("<>")
        refers_to = fields.get("WARC-Refers-To")
        total = fields.get("WARC-Segment-Total-Length")
        yield {
            "record": record,
            "page_id": named_page(record),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and named_page(refers_to.strip("<>")),
            "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None,
            "segment": int(fields.get("WARC-Segment-Number", 0)),
            "total_length": total and int(total),
            "block": content[end + 4 : end + 4 + length],
        }
        at = end + 8 + length


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored record, continuations apart."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("record", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
            ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()),
            ("block", pa.binary()),
        ])
        for batch in batches:
            for content in batch["content"]:
                yield pa.RecordBatch.from_pylist(list(parse_archive(content.as_py())), schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, PARSED)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per written page: page_id, url, record_type, refers_to, payload_digest
    and ``payload``.  A revisit has no payload of its own; neither has a
    response of which a segment is missing or whose length is wrong."""
    stored = read_records(spark, folder)
    whole = stored.filter("segment = 0").withColumn("blocks", F.array("block"))
    place = F.struct("segment", "block")
    joined = stored.filter("segment > 0").groupBy("record").agg(
        F.first("page_id").alias("page_id"), F.first("url").alias("url"), F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"),
        F.max("refers_to").alias("refers_to"), F.max("payload_digest").alias("payload_digest"),
        F.max("total_length").alias("total_length"),
        F.array_sort(F.collect_set(place))["block"].alias("blocks"), F.lit(1).alias("segment"))

    @F.arrow_udf("binary")
    def payload(blocks: pa.Array, totals: pa.Array, segments: pa.Array) -> pa.Array:
        payloads = []
        for parts, total, segment in zip(blocks.to_pylist(), totals.to_pylist(), segments.to_pylist(), strict=True):
            block = b"".join(parts)
            complete = segment == 0 or len(block) == total
            payloads.append(unchunked(block.partition(b"\r\n\r\n")[2]) if complete else None)
        return pa.array(payloads, pa.binary())

    columns = ["page_id", "url", "record_type", "refers_to", "payload_digest", "total_length", "blocks", "segment"]
    records = whole.select(columns).union(joined.select(columns))
    is_response = F.col("record_type") == "response"
    read = records.filter(is_response).withColumn("payload", payload("blocks", "total_length", "segment"))
    revisits = records.filter(~is_response).withColumn("payload", F.lit(None).cast("binary"))
    return read.union(revisits).drop("blocks", "total_length", "segment")
