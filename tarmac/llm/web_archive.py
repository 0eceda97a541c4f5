"""WARC archives with a two-level capture index.

Each task writes its pages as compressed records of one archive file. The captures, sorted by
URL key (host parts reversed, then port, path and query), go into compressed index blocks; a
sparse directory holds each block's first and last key. A lookup searches the directory, then the
block, and reads just the record's byte range. A task that looks many URLs up keeps only the
directory entries of the blocks that may hold them, however large the archive is.

Files lie under one folder of the shared storage. A retried task writes files of its own, and
the index names only those of the attempt that counted.
"""

from __future__ import annotations

import base64
import hashlib
import json
import sys
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import column, cut_lineage, read_table, ship
from tarmac.session import shared_scratch

BLOCK_LINES = 1000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CAPTURE = "url_key string, page_id {id}, file string, start long, length long"


def url_key(url: str | None) -> str:
    """A sort key that keeps the pages of a domain and its subdomains together."""
    try:
        parts = urlsplit(url or "")
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:  # a malformed host or port
        return f"){url}"
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def file_system(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(folder if "://" in folder or not folder.startswith("file:") else "file://" + folder[5:])


def attempt_name(kind: str) -> str:
    task = TaskContext.get()
    return f"{kind}-{task.partitionId():06d}-{task.taskAttemptId()}"


def record(page_id: object, url: str, payload: bytes, digest: str, refers_to: object, revisit: bool) -> bytes:
    """One WARC record; a revisit has no payload of its own."""
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", "WARC-Target-URI: " + " ".join((url or "").split()),
            f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}",
            "Content-Type: application/http; msgtype=response"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    body = HTTP_HEAD + (b"" if revisit else payload)
    return "\r\n".join(["WARC/1.1", *head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    return fields, body.partition(b"\r\n\r\n")[2]


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page and the index under ``folder``; returns the captures (url_key, page_id, file, start, length).

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of at least
    ``revisit_bytes`` bytes that with the largest id is a response and the others revisit it.
    Rows that repeat that id are responses too. Where no row of a group has an id all are responses.
    """
    rows = pages.select(column(pages, id_col).alias("page_id"), column(pages, url_col).cast("string").alias("url"),
                        F.encode(F.coalesce(column(pages, html_col), F.lit("")), "utf-8").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    id_type = rows.schema["page_id"].dataType.simpleString()
    repeated = (rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("sha1")
                .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    typed = rows.join(repeated, "sha1", "left").withColumn("revisit", F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        name, at, out = attempt_name("pages") + ".warc.gz", 0, None
        for batch in batches:
            found = []
            for page_id, url, payload, sha1, refers_to, revisit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                data = packer.compress(record(page_id, url, payload, digest, refers_to, revisit)) + packer.flush()
                out.write(data)
                found.append({"url_key": url_key(url), "page_id": page_id, "file": name, "start": at, "length": len(data)})
                at += len(data)
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                ("url_key", pa.string()), batch.schema.field("page_id"), ("file", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
        if out is not None:
            out.close()

    captures = cut_lineage(typed.select("page_id", "url", "payload", "sha1", "refers_to", "revisit").mapInArrow(write, CAPTURE.format(id=id_type)))
    write_index(captures, folder)
    return captures


def write_index(captures: DataFrame, folder: str) -> None:
    """Sorted, compressed index blocks and the directory of their first and last keys."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        name, at, out, lines = attempt_name("index"), 0, None, []

        def flush() -> pa.RecordBatch:
            nonlocal at
            data = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            out.write(data)
            entry = {"first_key": lines[0][0], "last_key": lines[-1][0], "file": name, "start": at, "length": len(data)}
            at += len(data)
            lines.clear()
            return pa.RecordBatch.from_pylist([entry])

        for batch in batches:
            if out is None and batch.num_rows:
                out = system.open_output_stream(f"{path}/{name}", compression=None)
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines.append(row)
                if len(lines) == BLOCK_LINES:
                    yield flush()
        if lines:
            yield flush()
        if out is not None:
            out.close()

    ordered = (captures.select("url_key", F.col("page_id").cast("string").alias("page_id"), "file", "start", "length")
               .repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id"))
    (ordered.mapInArrow(write, "first_key string, last_key string, file string, start long, length long")
     .write.mode("overwrite").parquet(f"{folder}/directory"))


class CaptureIndex:
    """Looks captures up by URL; keeps the directory entries of the URLs named last and one block in memory."""

    def __init__(self, folder: str):
        self.system, self.path = file_system(folder)
        self.directory, self.wanted = None, []
        self.blocks, self.first, self.last = [], [], []
        self.at, self.lines, self.files = None, [], {}

    def expect(self, keys: Iterable[str]) -> None:
        """Read the directory entries of the blocks that may hold these URL keys, and no others."""
        import pyarrow.dataset

        if self.directory is None:
            self.directory = pa.dataset.dataset(f"{self.path}/directory", filesystem=self.system, format="parquet")
        self.wanted, self.blocks = sorted(set(keys)), []
        if self.wanted:
            near = (pa.dataset.field("first_key") <= self.wanted[-1]) & (pa.dataset.field("last_key") >= self.wanted[0])
            for batch in self.directory.to_batches(filter=near):
                self.blocks += [r for r in batch.to_pylist()
                                if bisect_left(self.wanted, r["first_key"]) < bisect_right(self.wanted, r["last_key"])]
        self.blocks.sort(key=lambda r: (r["first_key"], r["last_key"]))
        self.first, self.last = [r["first_key"] for r in self.blocks], [r["last_key"] for r in self.blocks]

    def read(self, file: str, start: int, length: int) -> bytes:
        """A byte range of one file."""
        if file not in self.files:
            if len(self.files) >= 16:
                self.files.pop(next(iter(self.files))).close()
            self.files[file] = self.system.open_input_file(f"{self.path}/{file}")
        return self.files[file].read_at(length, start)

    def block(self, entry: dict) -> list[list]:
        """The captures of one index block."""
        place = entry["file"], entry["start"]
        if place != self.at:
            data = zlib.decompress(self.read(*place, entry["length"]))
            self.at, self.lines = place, [json.loads(line) for line in data.decode().split("\n")]
        return self.lines

    def find(self, url: str | None) -> Iterator[list]:
        """[url_key, page_id, file, start, length] of each capture of a URL."""
        key = url_key(url)
        at = bisect_left(self.wanted, key)
        if self.wanted[at:at + 1] != [key]:
            self.expect([key])
        for entry in self.blocks[bisect_left(self.last, key):bisect_right(self.first, key)]:
            lines = self.block(entry)
            for line in lines[bisect_left(lines, key, key=lambda x: x[0]):]:
                if line[0] != key:
                    break
                yield line

    def fetch(self, file: str, start: int, length: int) -> tuple[dict[str, str], bytes]:
        return parse_record(zlib.decompress(self.read(file, start, length), 31))


def read_archive(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """Every capture of the distinct ``url`` values: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    Ids come back as text. A response's length and digest are measured on the payload that was
    read; a revisit has no payload and tells those of the page that it refers to.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder)
        for batch in batches:
            urls = sorted(batch.column(0).to_pylist(), key=url_key)
            index.expect(map(url_key, urls))
            found = [line[2:] for url in urls for line in index.find(url)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
                                             ["file", "start", "length"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder)
        for batch in batches:
            out = []
            for file, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                fields, payload = index.fetch(file, start, length)
                revisit = fields["WARC-Type"] == "revisit"
                out.append({
                    "page_id": fields["WARC-Record-ID"][10:-1], "url": fields["WARC-Target-URI"],
                    "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload),
                    "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    "record_type": fields["WARC-Type"], "refers_to": fields["WARC-Refers-To"][10:-1] if revisit else None,
                    "payload": None if revisit else payload})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])
    keyed = urls.select("url").distinct().withColumn("order", F.reverse(F.split(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")), r"\.")))
    places = keyed.repartitionByRange("order", "url").sortWithinPartitions("order", "url").select("url").mapInArrow(look_up, "file string, start long, length long")
    # A fixed number: the places are few bytes, the records that they lead to are not.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return places.distinct().repartitionByRange(partitions, "file", "start").sortWithinPartitions("file", "start").mapInArrow(
        fetch, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, then read all of them back through the index: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    pages = read_table(spark, source_dir, "pages")
    folder = shared_scratch(spark, "web-archive")
    write_archive(pages, folder)
    id_type = pages.schema["page_id"].dataType
    number = lambda name: F.expr(f"try_cast({name} as {id_type.simpleString()})").alias(name)
    return read_archive(spark, folder, pages).select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))


ship(sys.modules[__name__])
