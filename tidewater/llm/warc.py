"""WARC archives: writing captures as records and assembling them again."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import saved, small_side

# A payload with fewer bytes is stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
# Pages go into archives of their size: the largest payload in bytes, and the records per
# archive (three for each page).  No archive passes about 300 MB unless a single page does,
# so that a task can hold it.
ARCHIVES = [(1 << 15, 30_000), (1 << 20, 900), (None, 3)]
# A reader hands on its records whenever it has this many bytes.
BATCH_BYTES = 8 << 20

RECORD = "record_id string, record_type string, uri string, concurrent_to array<string>, refers_to string, fields map<string,string>, payload binary, payload_bytes long, payload_digest string"
_ARROW = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()),
    ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
])


def _record(kind: Column, record_id: Column, uri: Column, content_type: str, block: Column, *headers: Column) -> Column:
    """The text of a record up to the two empty lines that end it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", record_id), line("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        line("WARC-Target-URI", uri), *[F.coalesce(h, F.lit("")) for h in headers], line("Content-Type", F.lit(content_type)),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block,
    )


def write_archives(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", html: str = "html") -> None:
    """Write a request, a response or revisit, and a metadata record for each page.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, that with the
    smallest key has the response; the others are revisits, which refer to it and hold no
    payload.  The metadata record names the page's key.  Records are written with Spark's
    text writer, whose line separator ends a record, as compressed archives on any file
    system that Spark can reach.  Large pages share an archive with few others.

    A null payload is empty; line breaks in an address become spaces.  Pages without a
    key refer to the smallest one, and all have responses if none has a key.
    """
    rows = pages.select(F.col(key).alias("id"), F.regexp_replace(F.coalesce(uri, F.lit("")), "[\r\n]", " ").alias("uri"), F.coalesce(html, F.lit("")).alias("payload")).withColumn("sha", F.sha2("payload", 256))
    repeated = saved(rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("sha").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null").drop("n"))
    name = lambda id_, sha, kind: F.concat(F.lit(f"<urn:capture:{kind}:"), F.coalesce(id_.cast("string"), F.lit("none")), F.lit(":"), sha, F.lit(">"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    own, first = name(F.col("id"), F.col("sha"), "response"), name(F.col("first_id"), F.col("sha"), "response")
    again = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), F.when(again, "").otherwise(F.col("payload")))
    together = header("WARC-Concurrent-To", own)
    records = F.array(
        _record(F.lit("request"), name(F.col("id"), F.col("sha"), "request"), F.col("uri"), "application/http; msgtype=request", F.concat(F.lit("GET "), F.col("uri"), F.lit(" HTTP/1.1\r\n\r\n")), together),
        _record(F.when(again, "revisit").otherwise("response"), own, F.col("uri"), "application/http; msgtype=response", http, header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "sha")), F.when(again, header("WARC-Refers-To", first))),
        _record(F.lit("metadata"), name(F.col("id"), F.col("sha"), "metadata"), F.col("uri"), "application/warc-fields", F.coalesce(header("key", F.col("id").cast("string")), F.lit("")), together),
    )
    joined = rows.join(small_side(repeated), "sha", "left")
    kind = F.lit(len(ARCHIVES) - 1)
    for number, (largest, _) in reversed(list(enumerate(ARCHIVES[:-1]))):
        kind = F.when(F.octet_length("payload") <= largest, number).otherwise(kind)
    present = sorted(r[0] for r in rows.select(kind).distinct().collect()) or [0]
    for number in present:
        (
            joined.where(kind == number).select(F.explode(records).alias("value"))
            .write.mode("errorifexists" if number == present[0] else "append")
            .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", ARCHIVES[number][1]).text(path)
        )


def parse_archive(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an open archive, one at a time; what is cut off at its end is an error."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        headers: dict[str, list[str]] = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        if not line:
            raise ValueError("the archive ends within the headers of a record")
        one = lambda name, found=headers: found.get(name, [None])[0]
        size = int(one("content-length") or 0)
        block = archive.read(size)
        if len(block) < size:
            raise ValueError(f"{one('warc-record-id')} ends after {len(block)} of {size} bytes")
        content = one("content-type") or ""
        payload = block.partition(b"\r\n\r\n")[2] if content.startswith("application/http") else block
        kept = one("warc-type") in ("response", "resource")
        pairs = [x.partition(":") for x in block.decode("utf-8", "replace").splitlines()] if content.startswith("application/warc-fields") else []
        yield {
            "record_id": one("warc-record-id"), "record_type": one("warc-type"), "uri": one("warc-target-uri"), "concurrent_to": headers.get("warc-concurrent-to", []), "refers_to": one("warc-refers-to"),
            "fields": list({k.strip(): v.strip() for k, _, v in pairs if k.strip()}.items()), "payload": payload if kept else None, "payload_bytes": len(payload) if kept else None,
            "payload_digest": hashlib.sha256(payload).hexdigest() if kept else (one("warc-payload-digest") or "").rpartition(":")[2] or None,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of the archives under ``path``, compressed or not.

    Size and digest of a payload are taken from the payload itself; a revisit has the
    digest that it names.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_py())
                rows, size = [], 0
                for record in parse_archive(gzip.open(raw) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw):
                    rows.append(record)
                    size += 500 + (record["payload_bytes"] or 0)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each capture into one nested row.

    A capture is a response, resource or revisit; its requests and metadata are the records
    that name it in WARC-Concurrent-To, or that it names.  Returns ``record_id``,
    ``response``, and the arrays ``requests`` and ``metadata``, which are empty if there
    are none.  Equal records count once within a capture; requests and metadata without a
    capture are left out.
    """
    is_capture = F.col("record_type").isin("response", "resource", "revisit")
    captures, others = records.where(is_capture), records.where(F.col("record_type").isin("request", "metadata"))
    member = others.select(F.struct("record_type", "record_id", "uri", F.to_json("fields").alias("fields")).alias("member"), "record_id", "concurrent_to")
    named = member.select(F.explode("concurrent_to").alias("capture_id"), "member")
    naming = captures.select(F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("record_id")).join(member.drop("concurrent_to"), "record_id").select("capture_id", "member")
    joined = named.union(naming).groupBy("capture_id").agg(F.collect_set("member").alias("members"))
    members = lambda kind: F.transform(
        F.array_sort(F.filter(F.coalesce("members", F.array()), lambda m: m["record_type"] == kind)),
        lambda m: F.struct(m["record_id"].alias("record_id"), m["uri"].alias("uri"), F.from_json(m["fields"], "map<string,string>").alias("fields")),
    )
    response = F.struct("record_type", "uri", "refers_to", "payload", "payload_bytes", "payload_digest")
    return captures.join(joined, F.col("record_id") == F.col("capture_id"), "left").select("record_id", response.alias("response"), members("request").alias("requests"), members("metadata").alias("metadata"))
