"""Web archive (WARC) files: writing, reading, and assembling the records of one capture.

A record names others of its transaction by ``WARC-Concurrent-To``, which it can hold several times.
Captures whose payload was stored before are written as ``revisit`` records that refer to the stored one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbeat.operators.graph import connected_components

CRLF = "\r\n"
END = "\r\n\r\n"
GZIP_START = b"\x1f\x8b"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Records of one archive file; a file is read by one task.
FILE_RECORDS = 4_000
RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, uri string, "
    "payload_bytes long, payload_digest string, payload string"
)
# Says that a revisit record stands for a stored payload with the same digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes.

    Spark gives the digest in hexadecimal; each five hexadecimal digits are four of base 32.
    """
    digits = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def mark_revisits(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload_bytes, payload_digest, record_type, refers_to`` to ``capture_id, payload`` rows.

    Of captures with equal payloads of at least ``least_bytes``, the one with the largest id is the
    ``response``; the others are ``revisit`` records that refer to it. Digests are counted before
    the shuffle and only repeated ones are joined back, so one very common payload is no hot group.
    NULL payloads are read as empty.
    """
    payload = F.coalesce(F.col("payload"), F.lit(""))
    marked = captures.withColumns(
        {"payload": payload, "payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": payload_digest(payload)}
    )
    repeated = (
        marked.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max("capture_id").alias("stored"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.col("payload_digest").alias("digest"), "stored")
    )
    revisits = (
        marked.where(F.col("payload_bytes") >= least_bytes)
        .select("capture_id", "payload_digest")
        .join(repeated, (F.col("payload_digest") == F.col("digest")) & (F.col("capture_id") != F.col("stored")))
        .select(F.col("capture_id").alias("again"), "stored")
    )
    return marked.join(revisits, marked["capture_id"] == revisits["again"], "left").select(
        *[marked[c] for c in marked.columns],
        F.when(revisits["stored"].isNull(), F.lit("response")).otherwise(F.lit("revisit")).alias("record_type"),
        revisits["stored"].alias("refers_to"),
    )


def record_text(
    record_type: Column,
    record_id: Column,
    uri: Column,
    block: Column,
    concurrent_to: Column,
    refers_to: Column,
    digest: Column,
    captured_at: Column | None = None,
) -> Column:
    """One WARC record without the two line breaks that end it; NULL header values are left out.

    ``captured_at`` is a timestamp, by default the time of writing.
    """
    seconds = F.unix_seconds(F.current_timestamp() if captured_at is None else captured_at)
    utc = F.date_format(F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))

    def bracketed(value: Column) -> Column:
        return F.concat(F.lit("<"), value, F.lit(">"))

    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        header("WARC-Type", record_type),
        header("WARC-Record-ID", bracketed(record_id)),
        header("WARC-Date", utc),
        header("WARC-Target-URI", F.regexp_replace(uri, r"[\r\n]+", " ")),
        header("WARC-Concurrent-To", bracketed(concurrent_to)),
        header("WARC-Refers-To", bracketed(refers_to)),
        header("WARC-Profile", F.when(record_type == "revisit", F.lit(SAME_PAYLOAD))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF),
        block,
    )


def http_block(payload: Column, payload_bytes: Column, keep: Column) -> Column:
    """A stored HTTP response; its body is left out unless ``keep``, its length is always told."""
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), payload_bytes.cast("string"), F.lit(END))
    return F.when(keep, F.concat(head, payload)).otherwise(head)


def write_archive(records: DataFrame, path: str) -> None:
    """Write ``record`` texts as archive files under ``path``.

    Spark's text writer ends every row with the two line breaks that end a record, so the files are
    gzipped WARC, and a lost task is simply written again.
    """
    records.select("record").write.option("lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(path)


def parse_records(content: bytes, with_payload: bool = True) -> Iterator[tuple]:
    """The records of one archive file as rows of ``RECORD_SCHEMA``.

    A stored body is measured and hashed; a revisit has none, so its headers tell both. Records of
    unknown types are returned too. Reading stops with an error where the file is cut short.
    """
    at = 0
    while at < len(content):
        head_end = content.index(b"\r\n\r\n", at)
        lines = content[at:head_end].decode("utf-8", "replace").split(CRLF)
        headers = [(k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines[1:])]
        named = dict(headers)
        start, size = head_end + 4, int(named["content-length"])
        if start + size > len(content):
            raise ValueError(f"record {named.get('warc-record-id')} is cut short")
        block, kind = content[start : start + size], named.get("warc-type")
        payload, length, digest = block, size, named.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            told = [x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            length = int(told[0]) if kind == "revisit" and told else len(payload)
        if kind != "revisit":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (
            named.get("warc-record-id", "").strip("<>"),
            kind,
            [v.strip("<>") for k, v in headers if k == "warc-concurrent-to"],
            named["warc-refers-to"].strip("<>") if "warc-refers-to" in named else None,
            named.get("warc-target-uri"),
            length,
            digest,
            payload.decode("utf-8", "replace") if with_payload else None,
        )
        at = start + size + 4


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archive files under ``path``, gzipped or plain; without payloads they stay in their task."""
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                plain = gzip.decompress(content) if content[:2] == GZIP_START else content
                yield pd.DataFrame(list(parse_records(plain, with_payload)), columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(run, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture, request, response, metadata``, the last three nested records.

    Records that point at each other through ``concurrent_to``, directly or over others, are one
    transaction. ``capture`` is the smallest id of those of its records that point at none, or else the
    smallest id in it. ``response`` holds a revisit where that is what was stored. Parts that are missing
    are NULL; of repeated parts the smallest record id stays.
    """
    part = F.struct(*[F.col(c) for c in records.columns])
    kinds = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    # A record without an id belongs to what it points at.
    node = F.coalesce(F.when(F.col("record_id") != "", F.col("record_id")), F.get("concurrent_to", F.lit(0)), F.lit(""))
    linked = records.select(node.alias("src"), F.explode("concurrent_to").alias("dst"))
    ends = linked.select(F.explode(F.array("src", "dst")).alias("node"))
    components = connected_components(ends, linked).withColumnRenamed("node", "member")
    return (
        records.withColumn("node", node)
        .join(components, F.col("node") == F.col("member"), "left")
        .withColumn("transaction", F.coalesce("component", "node"))
        .groupBy("transaction")
        .agg(
            F.min(F.when(F.size("concurrent_to") == 0, F.col("record_id"))).alias("root"),
            *[F.min_by(F.when(F.col("record_type").isin(k), part), F.when(F.col("record_type").isin(k), F.col("record_id"))).alias(n) for n, k in kinds.items()],
        )
        .select(F.coalesce("root", "transaction").alias("capture"), *kinds)
    )
