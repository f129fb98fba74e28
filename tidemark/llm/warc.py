"""Write web pages to WARC archives that come out the same every time, and read them."""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload that one task writes, and compressed size at which it begins another file.
SHARD_BYTES, FILE_BYTES = 64 << 20, 32 << 20
#: Payloads from this size on are written once, however many pages have them.
SHARED_BYTES = 1000

MANIFEST = "file string, records long, bytes long, sha1 string"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _urn(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record as a gzip member; a revisit has the headers of the page, but not its payload."""
    digest = hashlib.sha1(payload).hexdigest()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_urn(page_id) if page_id is not None else f'<urn:sha1:{digest}>'}", f"WARC-Date: {date}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is None:
        block += payload
    else:
        headers += [f"WARC-Refers-To: {_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += [f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
                "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _cuts(pages: DataFrame) -> tuple[Column, list[int]]:
    """The step of the id range that each page is in, and the steps at which a new shard begins.

    A page without an id gets a step that follows from its content. Depends on the pages only, unlike the sampled bounds of a range partition,
    so the same pages always give the same files.
    """
    low, high, size = pages.agg(F.min("page_id"), F.max("page_id"), F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 300)).first()
    if low is None:
        low, high = 0, 1 << 20
    shards = max(1, math.ceil((size or 0) / SHARD_BYTES))
    step = max(1, (high - low) // (shards * 50) + 1)
    place = F.coalesce(F.col("page_id") - low, F.pmod(F.xxhash64("url", "html"), F.lit(high - low + 1)))
    at = F.floor(place / step).cast("long")
    filled, cuts = 0, []
    sizes = pages.groupBy(at.alias("at")).agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 300).alias("size"))
    for first, size in sizes.orderBy("at").toLocalIterator():
        if filled and filled + size > SHARD_BYTES:
            cuts.append(first)
            filled = 0
        filled += size
    return at, cuts


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page to ``folder``; returns the manifest.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty
    payload. Records are sorted by id. A repeated row gets a record each time; a
    page without an id is always a response, and no other page refers to it.
    Of pages with equal
    payloads of at least ``SHARED_BYTES``, the one with the largest id is a
    response, and the others revisit it. Every record has the given ``date``.

    A file gets its name once it is complete; until then it has one of its own,
    so tasks that run twice do not meet. The manifest lists the files and is
    written last, with Spark's own commit: archives without it are unfinished.
    ``folder`` must be new and can be in any store that Arrow writes to.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    large = pages.filter(F.octet_length("html") >= SHARED_BYTES).select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    last = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = large.join(last, "digest").filter("page_id <> refers_to").select("page_id", "refers_to", F.col("digest").alias("url"))
    at, cuts = _cuts(pages)

    @F.pandas_udf("int")
    def shard(steps: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(cuts, np.int64), steps, "right").astype(np.int32))

    def write(batches):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        now, last, refers_to, out = None, None, {}, None
        for batch in batches:
            for page_id, number, url, html, target in zip(*(batch.column(c).to_pylist() for c in ("page_id", "shard", "url", "html", "refers_to")), strict=True):
                if target is not None:
                    refers_to = {**(refers_to if page_id == last else {}), url: target}  # by digest, just before the page
                    last = page_id
                    continue
                payload = (html or "").encode()
                target = refers_to.get(hashlib.sha1(payload).hexdigest()) if page_id == last and refers_to else None
                if out and (number != now or out.size >= FILE_BYTES):
                    yield out.done()
                    out = _File(store, base, number, out.roll + 1 if number == now else 0)
                out, now = out or _File(store, base, number, 0), number
                out.add(record(page_id, url, payload, target, date))
        if out:
            yield out.done()

    rows = pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits.withColumn("html", F.lit(None).cast("string")))
    rows = rows.withColumn("shard", shard(at)).repartitionById(len(cuts) + 1, F.col("shard"))
    written = rows.sortWithinPartitions("shard", "page_id", F.col("refers_to").asc_nulls_last(), "url", "html").mapInArrow(write, MANIFEST)
    written.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


class _File:
    """An archive under a temporary name."""

    def __init__(self, store: fs.FileSystem, base: str, shard: int, roll: int):
        self.store, self.base, self.roll = store, base, roll
        self.name = f"pages-{shard:06d}-{roll:04d}.warc.gz"
        self.part = f"{base}/.{self.name}.{uuid.uuid4().hex}"
        self.stream, self.hash, self.size, self.records = store.open_output_stream(self.part, compression=None), hashlib.sha1(), 0, 0

    def add(self, member: bytes) -> None:
        self.stream.write(member)
        self.hash.update(member)
        self.size, self.records = self.size + len(member), self.records + 1

    def done(self) -> pa.RecordBatch:
        self.stream.close()
        self.store.move(self.part, f"{self.base}/{self.name}")
        return pa.RecordBatch.from_pydict({"file": [self.name], "records": [self.records], "bytes": [self.size], "sha1": [self.hash.hexdigest()]})


def parsed(stream):
    """The records of an open gzip archive: headers and block of each, one at a time."""
    unzip, data = zlib.decompressobj(31), []
    while chunk := stream.read(1 << 20):
        while chunk:
            data.append(unzip.decompress(chunk))
            chunk = unzip.unused_data
            if unzip.eof:
                head, _, block = b"".join(data).partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield headers, block[: int(headers["Content-Length"])]
                unzip, data = zlib.decompressobj(31), []


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives that the manifest in ``folder`` lists.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, lower-case hex) are those of
    the full payload, for revisits too; their ``payload`` is null, and
    ``refers_to`` is the page that has it. Damaged payloads raise an error.
    """
    def number(urn: str | None) -> int | None:
        return int(urn[len("<urn:page:") : -1]) if urn and urn.startswith("<urn:page:") else None

    def read(batches):
        store, base = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                for headers, block in parsed(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest, refers_to = headers["WARC-Payload-Digest"].removeprefix("sha1:"), number(headers.get("WARC-Refers-To"))
                    if refers_to is None and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} does not have its digest")
                    length = int(head.decode().rpartition("Content-Length: ")[2])
                    rows.append((number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"], length, digest, refers_to, payload if refers_to is None else None))
                    size += len(payload)
                    if size >= 4 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    def batch_of(rows):
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], [x.split()[0] for x in RECORDS.split(", ")])

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORDS)
