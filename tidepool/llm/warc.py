"""Web archive (WARC) files: writing, and reading with segment reassembly.

A long response is written in segments: a first record and continuation records that
name it as their origin, any of which may end up in another file.  Reading groups
records by origin, orders them by segment number, checks the total length and decodes
the chunked transfer framing inside.  A payload that another page also has is stored
once; the other pages get revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import work_root, written

SEGMENT = 1 << 16
CHUNK = 1 << 13
RECORDS_PER_FILE = 1000  # with SEGMENT, bounds a file at 64 MB
SHARED_FROM = 1000
BREAK = b"\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = "id string, number int, type string, source_key string, uri string, refers_to string, digest string, total long"


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """``payload`` in HTTP chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)] + [b""]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts)


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked framing; raises ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.index(BREAK, at)
        size = int(body[at:end].split(b";")[0], 16)
        part = body[end + 2:end + 2 + size]
        if not size:
            return b"".join(parts)
        if len(part) < size or body[end + 2 + size:end + 4 + size] != BREAK:
            raise ValueError("a chunk is cut off")
        parts.append(part)
        at = end + 4 + size


def _headers(fields: dict[str, object]) -> bytes:
    return b"".join(f"{k}: {v}\r\n".encode() for k, v in fields.items() if v is not None)


def page_records(id: str, source_key: str | None, uri: str | None, payload: bytes, holder: str | None,
                 holder_key: str | None, date: str, segment: int = SEGMENT) -> Iterator[bytes]:
    """The records of one page, without the two line breaks that end a record.

    ``holder`` is the record that holds the same payload, if another page's does."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    # a line break in a URL would end its header line
    uri = uri.replace("\r", "%0D").replace("\n", "%0A") if uri is not None else None
    about = {"WARC-Date": date, "WARC-Target-URI": uri, "WARC-Source-Key": source_key,
             "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": digest}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
    if holder is not None:
        block = status + b"Content-Length: %d\r\n\r\n" % len(payload)
        about |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:uuid:{holder}>",
                  "WARC-Refers-To-Source-Key": holder_key}
        blocks, kind = [block], "revisit"
    else:
        block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
        blocks, kind = [block[i:i + segment] for i in range(0, len(block), segment)], "response"
    for number, part in enumerate(blocks, 1):
        fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{id}>", **about}
        if number > 1:
            own = hashlib.md5(f"{id}/{number}".encode()).hexdigest()
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{own}>", "WARC-Date": date,
                      "WARC-Segment-Origin-ID": f"<urn:uuid:{id}>"}
        if len(blocks) > 1:
            fields["WARC-Segment-Number"] = number
            fields["WARC-Segment-Total-Length"] = len(block) if number == len(blocks) else None
        yield b"WARC/1.1\r\n" + _headers(fields | {"Content-Length": len(part)}) + BREAK + part


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        stop = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4:stop]
        at = stop + 4


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   shared_from: int = SHARED_FROM, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` as gzipped WARC files below ``folder``, on any storage Spark writes to.

    Of pages with equal payloads of at least ``shared_from`` bytes, that with the largest
    key holds the payload.  A null payload is empty.  Rows equal in key, URL and payload
    are one record."""
    body = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("uri"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    rows = rows.withColumn("id", F.md5(F.to_json(F.struct("key", "uri", "digest")).cast("binary")))
    large = F.octet_length("payload") >= shared_from
    shared = written(rows.where(large).groupBy("digest").agg(
        F.max(F.struct("key", "id")).alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").select(
        F.col("digest").alias("of"), "holder"), "shared-payloads")
    holder = F.when(large & (F.col("holder.id") != F.col("id")), F.col("holder"))
    placed = rows.join(shared, F.col("digest") == F.col("of"), "left").select(
        "id", F.col("key").cast("string").alias("source_key"), "uri", "payload",
        holder["id"].alias("holder"), holder["key"].cast("string").alias("holder_key"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            for i in range(0, len(batch), 256):
                yield pd.DataFrame({"record": [r for row in batch[i:i + 256].itertuples(index=False)
                                               for r in page_records(*row, date=date)]})

    (placed.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _opened(id: str, parts: list) -> tuple[bytes | None, int, str | None]:
    """Payload (None for a revisit), its length, and what is wrong with the record, from its segments in order."""
    parts = list({p["number"]: p for p in parts}.values())  # a record that was archived twice counts once
    first, block = parts[0], b"".join(p["block"] for p in parts)
    numbers, total = [p["number"] for p in parts], parts[-1]["total"]
    if numbers != list(range(1, len(parts) + 1)) or (len(parts) > 1 or total >= 0) and total != len(block):
        return None, -1, "segments are missing"
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(BREAK)[1:])}
    if first["type"] == "revisit":
        return None, int(fields.get(b"content-length", -1)), None
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        try:
            body = unchunked(body)
        except ValueError as broken:
            return None, -1, str(broken)
    return body, len(body), None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit record of the archives below ``folder``: ``source_key``,
    ``uri``, ``type``, ``refers_to`` (the source key it revisits), ``digest`` (SHA-1 in hex),
    ``payload`` (null for a revisit), ``payload_bytes`` and ``problem``, which says what is
    wrong with a record whose segments or framing are incomplete, and is null otherwise."""
    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for f, block in parse_records(gzip.decompress(content)):
                    name = lambda field: f[field].removeprefix("<urn:uuid:").removesuffix(">") if field in f else None
                    digest = f.get("warc-payload-digest")
                    rows.append((
                        name("warc-segment-origin-id") or name("warc-record-id"), int(f.get("warc-segment-number", 1)),
                        f["warc-type"], f.get("warc-source-key"), f.get("warc-target-uri"), f.get("warc-refers-to-source-key"),
                        base64.b32decode(digest.removeprefix("sha1:")).hex() if digest else None,
                        int(f.get("warc-segment-total-length", -1)), block))
                yield pd.DataFrame(rows, columns=[x.split()[0] for x in FIELDS.split(", ")] + ["block"])

    files = spark.read.format("binaryFile").load(folder).select("content")
    segments = files.mapInPandas(parsed, FIELDS + ", block binary")
    fields = [x.split()[0] for x in FIELDS.split(", ") if not x.startswith("id ")]
    records = segments.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
        "number", *[c for c in fields if c != "number"], "block"))).alias("parts"))

    def opened(ids: pd.Series, parts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_opened(*x) for x in zip(ids, parts)], columns=["payload", "payload_bytes", "problem"])

    open_all = F.pandas_udf(opened, "payload binary, payload_bytes long, problem string")
    first = F.get("parts", F.lit(0))
    return records.select("id", *[first[c].alias(c) for c in ("source_key", "uri", "type", "refers_to", "digest")],
                          open_all("id", "parts").alias("o")).select("*", "o.*").drop("o")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives and describe each page as read back from them."""
    folder = work_root(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select(
        F.col("source_key").cast("long").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), F.when(F.col("type") == "revisit", F.col("digest"))).alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))
