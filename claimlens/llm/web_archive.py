"""WARC archives: written from pages, read back, and assembled into one row for each capture.

A capture is a response (or a revisit of an earlier one) with the request that led to it and a
metadata record. Archives keep them as separate records that name each other in
WARC-Concurrent-To; :func:`assemble` brings them together.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.tables import new_folder, written
from claimlens.sources.tables import read_table

END = "\r\n"
# Shorter payloads are stored again rather than referred to.
LEAST_REVISITED = 1_000
RECORD = "record_id string, type string, target_uri string, concurrent_to array<string>, refers_to string, digest string, header string, block binary"
_BATCH_BYTES = 8 << 20


def _record_id(kind: str, page_id: Column, url: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws("|", F.lit(kind), page_id.cast("string"), url, digest))
    cut = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def _record(fields: dict[str, Column | str], block: Column) -> Column:
    """Header lines, an empty line and the block; a field that is NULL is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines, length), F.lit(END * 2), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the captures of ``pages`` (page_id, url, html) as compressed WARC files in ``path``.

    Each page becomes a request, a response with its html in UTF-8 (nothing for NULL) and a
    metadata record with its page_id. Of equal payloads of LEAST_REVISITED bytes or more only
    the page with the largest page_id has a response; the others are revisits that refer to it.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace(F.col("url").cast("string"), r"[\x00-\x20\x7F]", "").alias("url"), payload.alias("payload"),
        F.octet_length(payload).alias("n"), F.sha1(payload.cast("binary")).alias("digest"),
    )
    page = F.struct("page_id", "url")
    repeated = rows.where(F.col("n") >= LEAST_REVISITED).groupBy("digest", "n").agg(F.count("*").alias("pages"), F.max(page).alias("last"))
    # Written, so that Spark knows its size and sends it to all tasks only if it is small.
    repeated = written(repeated.where("pages > 1").select("digest", "last"), "repeated-payloads")
    rows = rows.join(repeated, "digest", "left")
    revisit = F.col("last").isNotNull() & ~page.eqNullSafe(F.col("last"))

    own = [F.col(c) for c in ("page_id", "url", "digest")]
    response_id = _record_id("response", *own)
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("n").cast("string"), F.lit(END * 2))
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    answer = {"WARC-Record-ID": response_id, **common, "WARC-Payload-Digest": digest, "Content-Type": "application/http; msgtype=response"}
    beside = lambda kind: {"WARC-Type": kind, "WARC-Record-ID": _record_id(kind, *own), "WARC-Concurrent-To": response_id, **common}
    records = F.array(
        _record({**beside("request"), "Content-Type": "application/http; msgtype=request"}, F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{END * 2}"))),
        F.when(
            revisit,
            _record({
                "WARC-Type": "revisit", **answer, "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Refers-To": _record_id("response", F.col("last.page_id"), F.col("last.url"), F.col("digest")),
            }, http),
        ).otherwise(_record({"WARC-Type": "response", **answer}, F.concat(http, F.col("payload")))),
        _record({**beside("metadata"), "Content-Type": "application/warc-fields"}, F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(END)), F.lit(""))),
    )
    # Two line ends close every record.
    rows.select(F.explode(records).alias("value")).write.option("lineSep", END * 2).option("compression", "gzip").option("maxRecordsPerFile", 100_000).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Header fields (by lower-case name) and block of each record in an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields: dict[str, list[str]] = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        block = stream.read(size := int(fields["content-length"][0]))
        if len(block) < size:
            raise ValueError("a WARC record ends early")
        yield fields, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in ``path``, compressed or not.

    ``header`` is the HTTP header of a response, revisit or request and ``block`` what follows
    it; other records have their whole block there.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        kinds = [pa.list_(pa.string()) if n == "concurrent_to" else pa.binary() if n == "block" else pa.string() for n in names]
        packed = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_buffer())
                stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                rows, size = [], 0
                for fields, block in parse_records(stream):
                    one = lambda name: fields.get(name, [None])[0]
                    header = None
                    if (one("content-type") or "").startswith("application/http"):
                        head, _, block = block.partition(b"\r\n\r\n")
                        header = head.decode("utf-8", "replace")
                    rows.append((one("warc-record-id"), one("warc-type"), one("warc-target-uri"), fields.get("warc-concurrent-to", []), one("warc-refers-to"), one("warc-payload-digest"), header, block))
                    size += len(block) + 500
                    if size > _BATCH_BYTES:
                        yield packed(rows)
                        rows, size = [], 0
                if rows:
                    yield packed(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row for each capture: capture_id and the structs response, request and metadata.

    ``records`` has record_id, type, concurrent_to and any other columns, which the structs keep.
    Either record of two may name the other, and a record may be tied to a response through a
    third. Every response or revisit is a capture, also one that is repeated. Of several requests
    or metadata records of a capture the one with the smallest id is taken; requests and metadata
    without any response form a capture without one. Records of other types are left out.
    """
    answer = F.col("type").isin("response", "revisit")
    answers = records.where(answer)
    rest = records.where(F.col("type").isin("request", "metadata"))
    named = records.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b"))
    ties = named.union(named.select("b", "a")).distinct()
    anchors = answers.select(F.col("record_id").alias("b")).distinct()
    direct = ties.join(anchors, "b").select(F.col("a").alias("record_id"), F.col("b").alias("capture_id"))
    through = ties.join(direct.withColumnsRenamed({"record_id": "b"}), "b").select(F.col("a").alias("record_id"), "capture_id")
    nearest = direct.withColumn("steps", F.lit(1)).union(through.withColumn("steps", F.lit(2))).groupBy("record_id").agg(F.min(F.struct("steps", "capture_id")).alias("near"))
    row = F.struct("record_id", *[c for c in records.columns if c != "record_id"])
    of = F.coalesce("near.capture_id", F.get("concurrent_to", F.lit(0)), "record_id")
    first = lambda kind: F.min(F.when(F.col("type") == kind, row)).alias(kind)
    others = rest.join(nearest, "record_id", "left").groupBy(of.alias("of")).agg(first("request"), first("metadata"))
    joined = answers.select(F.col("record_id").alias("id"), row.alias("response")).join(others, F.col("id") == F.col("of"), "full")
    return joined.select(F.coalesce("id", "of").alias("capture_id"), "response", "request", "metadata")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: size, digest and kind of each capture."""
    path = new_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    whole = F.col("type") == "response"
    stated = F.regexp_extract("header", r"(?i)\nContent-Length: *(\d+)", 1).try_cast("long")
    records = read_archives(spark, path).select(
        "record_id", "type", "concurrent_to", "refers_to",
        F.when(whole, F.length("block").cast("long")).otherwise(stated).alias("payload_bytes"),
        F.when(whole, F.sha1("block")).otherwise(F.regexp_replace("digest", "^sha1:", "")).alias("payload_digest"),
        F.when(F.col("type") == "metadata", F.regexp_extract(F.col("block").cast("string"), r"page-id: (-?\d+)", 1).try_cast("long")).alias("page_id"),
    )
    captures = assemble(written(records, "archive-records")).select(
        "capture_id", F.col("metadata.page_id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("original"),
    )
    captures = written(captures, "captures")
    originals = captures.where("record_type = 'response'").groupBy(F.col("capture_id").alias("original")).agg(F.max("page_id").alias("refers_to"))
    return captures.join(written(originals, "original-captures"), "original", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
