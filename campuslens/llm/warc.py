"""Write pages as WARC archives, and read archives that may be damaged.

A page whose payload another page already has becomes a revisit record that names it; the page
with the smallest id keeps the payload. Payloads under ``LEAST_SHARED`` bytes are always kept.

The reader checks every record: its version line, its headers, its length, the blank lines after
it and its SHA-256 digest. When a check fails, it searches for the next version line or
gzip member that passes and goes on from there, so damage costs the records it touches and no
later one. The bytes passed over are reported as rows of type ``gap`` with the reason. Plain and
gzip archives are read, the latter by member.

An archive is read by one task and must stay under 2 GB, so the writer keeps archives near ``ARCHIVE_BYTES``. A null page
text is an empty payload, and a null address leaves its header out. Page rows that repeat an id
and a payload are all responses. An empty table gives no records.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens._shipping import ship_by_value
from campuslens.llm.scratch import written
from campuslens.sources.workspace import run_folder

ship_by_value(__name__)

ARCHIVE_BYTES = 16_000_000
LEAST_SHARED = 100
GZIP_PIECE = 4096
RECORD_SCHEMA = (
    "archive string, at long, record_type string, record_id string, refers_to string, target string, "
    "payload_bytes long, payload_digest string, payload binary, gap_bytes long, problem string"
)
BREAK = "\r\n"


def page_records(pages: DataFrame) -> DataFrame:
    """page_id, bytes and the WARC record of each page, without the two line breaks that end it."""
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = written(
        pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes")), "page-digests"
    )
    shared = sized.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first_page"), F.count("*").alias("n")
    )
    # Written first, so that the join with the pages is planned from its real size.
    revisits = written(
        sized.where(F.col("bytes") >= LEAST_SHARED)
        .join(shared.where("n > 1"), "digest")
        .where("page_id <> first_page")
        .select("page_id", "first_page")
        .distinct(),
        "revisits",
    )
    digest = F.sha2(html, 256)
    address = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.octet_length(html).cast("string"), F.lit(BREAK * 2),
    )
    again = F.col("first_page").isNotNull()
    block = F.when(again, http).otherwise(F.concat(http, F.coalesce("html", F.lit(""))))
    headers = F.concat_ws(
        BREAK,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:x-page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), digest),
        F.concat(F.lit("WARC-Refers-To: <urn:x-page:"), F.col("first_page").cast("string"), F.lit(">")),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return pages.select("page_id", "url", "html").join(revisits, "page_id", "left").select(
        "page_id", F.octet_length(html).alias("bytes"), F.concat(headers, F.lit(BREAK * 2), block).alias("record")
    )


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each page into plain WARC files in a new folder."""
    size = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    per_file = max(1, int(ARCHIVE_BYTES / (size + 600)))
    page_records(pages).select("record").write.option("lineSep", BREAK * 2).option("maxRecordsPerFile", per_file).text(folder)


VERSION = re.compile(rb"WARC/1\.[01]\r?\n")
START = re.compile(rb"WARC/1\.[01]\r?\n|\x1f\x8b\x08")


class Damaged(ValueError):
    """The bytes at this place are not a whole record."""


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record at ``at`` and the place after it; raises ``Damaged`` if a check fails."""
    if not VERSION.match(data, at):
        raise Damaged("no version line")
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise Damaged("headers do not end")
    fields = {}
    for line in data[at:head_end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise Damaged("broken header line")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdigit() or "warc-type" not in fields:
        raise Damaged("no length or type")
    start = head_end + 4
    end = start + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("length does not reach the record's end")
    block = data[start:end]
    http_head, split, payload = block.partition(b"\r\n\r\n")
    is_http = fields.get("content-type", "").startswith("application/http") and bool(split)
    payload = payload if is_http else block
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    size = len(payload)
    if fields["warc-type"] == "revisit":
        told = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http_head)
        size = int(told[1]) if told else None
    else:
        actual = hashlib.sha256(payload).hexdigest()
        if len(digest) == 64 and digest != actual:
            raise Damaged("payload digest differs")
        digest = actual
    return {
        "record_type": fields["warc-type"], "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
        "target": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest, "payload": payload,
    }, end + 4


def _gzip_member(data: bytes, at: int) -> tuple[bytes, int]:
    member, plain, size, view = zlib.decompressobj(31), [], GZIP_PIECE, memoryview(data)
    # In pieces, as the decompressor copies whatever it is given past the member's end.
    while at < len(data) and not member.eof:
        try:
            plain.append(member.decompress(view[at : at + size]))
        except zlib.error as err:
            raise Damaged("broken gzip member") from err
        at, size = min(at + size, len(data)), 2 * size
    if not member.eof:
        raise Damaged("gzip member does not end")
    return b"".join(plain), at - len(member.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """Every whole record of an archive, and a ``gap`` row for each stretch that holds none."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            if data[at : at + 3] == b"\x1f\x8b\x08":
                plain, after = _gzip_member(data, at)
                found = list(salvage(plain))
                if not any(r["record_type"] != "gap" for r in found):
                    raise Damaged("gzip member without a record")
            else:
                record, after = parse_record(data, at)
                found = [record]
        except Damaged as err:
            if gap is None:
                gap, problem = at, str(err)
            later = START.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap is not None:
            yield {"at": gap, "record_type": "gap", "gap_bytes": at - gap, "problem": problem}
            gap = None
        for record in found:
            yield record | {"at": at}
        at = after
    if gap is not None:
        yield {"at": gap, "record_type": "gap", "gap_bytes": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records and gaps of all archives in a folder, with ``RECORD_SCHEMA``."""
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = dict(at=pa.int64(), payload_bytes=pa.int64(), gap_bytes=pa.int64(), payload=pa.binary())
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

        def table(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, schema=schema)

        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows: list[dict] = []
                for record in salvage(content.as_py()):
                    if not payloads:
                        record["payload"] = None
                    rows.append(record | {"archive": path.as_py()})
                    if len(rows) == 500:
                        yield table(rows)
                        rows = []
                yield table(rows)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Write all pages to archives and report what the archives say of each page."""
    folder = run_folder(spark, "page-archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    records = read_archives(spark, folder, payloads=False).where("record_type <> 'gap'")

    def page(column: str):
        return F.regexp_extract(column, r"x-page:(-?\d+)", 1).cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
