"""Web pages in WARC archives with a capture index.

Pages are written as WARC/1.1 records, each its own gzip member, so that a record
can be read alone. A page whose content another page already holds becomes a
``revisit`` record without payload that refers to it. Every record has an id of its
own; the page's id is a further field, which may be missing or repeat.

The capture index has two levels. Its lines, one for each record, are sorted by the
URL with its host reversed (``com,example,www)/path``) and stored in compressed
blocks; each index file ends with a sparse directory that gives the first key and the
place of every block. A lookup finds the index file among the files' first keys, the
block in the file's directory, and the line in the block, by binary search each time,
and then reads just the bytes of the record.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm.shared_files import new_file, open_file
from relkit.sources.store import new_run_dir, write_table
from relkit.sources.tables import read_shared

#: Payloads below this many bytes are always stored in full.
LEAST_REVISIT_BYTES = 100
#: Lines in a block of the capture index.
BLOCK_LINES = 1000
CAPTURED_AT = "1970-01-01T00:00:00Z"

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACE = "key string, capture string, archive string, start bigint, length bigint"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then path and query; scheme, port and fragment do not count."""
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname or ""
    except ValueError:
        return (url or "").strip()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed WARC record: a response, or a revisit if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": CAPTURED_AT,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if page is not None:
        fields["Page-ID"] = page
    if refers_to is not None:
        fields |= {"Refers-To-Page-ID": refers_to, "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=1, mtime=0)


def capture_key(page: str | None) -> str:
    """How the index names a page's captures: an equals sign and the id, or nothing for a page without one."""
    return "" if page is None else f"={page}"


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a compressed record; a response's digest is checked."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response":
        if f"sha256:{hashlib.sha256(payload).hexdigest()}" != fields["WARC-Payload-Digest"]:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one archive per task under ``folder``; returns the place of every record.

    Of pages with equal content of at least ``LEAST_REVISIT_BYTES``, the one with
    the smallest id is stored in full. A missing page has an empty payload, a
    missing URL counts as an empty one. Rows that repeat that smallest id are all
    stored in full, and so are rows without an id unless a page with one holds their
    content. Every row has a record, also rows that repeat; other columns are ignored.
    """
    captured = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    sized = captured.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("id", "digest")
    first = sized.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    named = F.coalesce(F.col("id").cast("string"), F.col("digest"))  # pages without an id are told apart by content
    revisits = sized.join(first, "digest").where("id > first_id OR id IS NULL AND first_id IS NOT NULL").groupBy(named.alias("of")).agg(
        F.map_from_entries(F.collect_set(F.struct("digest", F.col("first_id").cast("string")))).alias("first")
    )
    planned = captured.join(revisits, named == F.col("of"), "left").select(
        F.col("id").cast("string"), "url", "payload", "digest", F.get(F.map_values(
            F.map_filter("first", lambda digest, _: digest == F.col("digest"))), F.lit(0)).alias("refers_to"),
    )

    def written(batches: Iterator[pa.RecordBatch]):
        name = out = None
        for batch in batches:
            rows = []
            for page, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, out = new_file(folder, ".warc.gz")
                data = record(page, url, payload, digest, refers_to)
                rows.append((url_key(url), capture_key(page), name, out.tell(), len(data)))
                out.write(data)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*rows)],
                    ["key", "capture", "archive", "start", "length"],
                )
        if out is not None:
            out.close()

    return write_table(planned.mapInArrow(written, _PLACE), f"{folder}/places")


def write_index(places: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Write the capture index; returns its files with the first key of each."""
    lines = places.select("key", "capture", "archive", "start", "length").repartitionByRange("key", "capture")

    def written(batches: Iterator[pa.RecordBatch]):
        directory, block, out = [], [], None

        def end_block():
            data = zlib.compress("\n".join(map(json.dumps, block)).encode())
            directory.append((block[0][:2], out.tell(), len(data)))
            out.write(data)

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, out = new_file(folder, ".index")
                if len(block) == block_lines:
                    end_block()
                    block = []
                block.append(line)
        if out is not None:
            end_block()
            footer = zlib.compress(json.dumps(directory).encode())
            out.write(footer + len(footer).to_bytes(8, "little"))
            out.close()
            (key, capture), *_ = directory[0]
            yield pa.RecordBatch.from_pylist([{"key": key, "capture": capture, "file": name}])

    files = lines.sortWithinPartitions("key", "capture").mapInArrow(written, "key string, capture string, file string")
    return write_table(files, f"{folder}/files")


class IndexFile:
    """One file of the capture index, read block by block."""

    def __init__(self, folder: str, name: str):
        self.file = open_file(folder, name)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        self.directory = json.loads(zlib.decompress(self.file.read_at(length, size - 8 - length)))
        self.keys = [tuple(key) for key, _, _ in self.directory]
        self.at, self.lines = -1, []

    def find(self, key: str, capture: str) -> Iterator[list]:
        """The index lines of all captures with that key, which may go on over several blocks."""
        wanted = [key, capture]
        for at in range(max(bisect_left(self.keys, (key, capture)) - 1, 0), len(self.keys)):
            if self.keys[at] > (key, capture):
                return
            if at != self.at:
                _, start, length = self.directory[at]
                self.lines = [json.loads(x) for x in zlib.decompress(self.file.read_at(length, start)).split(b"\n")]
                self.at = at
            for line in self.lines[bisect_left(self.lines, wanted) :]:
                if line[:2] != wanted:
                    return
                yield line


def find_captures(wanted: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Places of all captures of the wanted pages (``url``, ``page``), found through the index.

    Unknown pages are left out, repeated ones are looked up once.     ``files`` has one row for each index file, which is all that every task gets.
    """
    known = sorted(tuple(r) for r in files.collect())
    firsts, names = [k[:2] for k in known], [k[2] for k in known]

    def in_file(batches):
        for batch in batches:
            keys = [url_key(u) for u in batch.column(0).to_pylist()]
            captures = [capture_key(p) for p in batch.column(1).to_pylist()]
            at = [bisect_right(firsts, pair) - 1 for pair in zip(keys, captures)]
            file = pa.array([names[i] if i >= 0 else None for i in at], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(captures, pa.string()), file], ["key", "capture", "file"])

    def listed(rows):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "capture", "archive", "start", "length"])

    def places(batches):
        index, name = None, None
        for batch in batches:
            rows = []
            for key, capture, file in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    index, name = IndexFile(folder, file), file
                for line in index.find(key, capture):
                    rows.append(line)
                    if len(rows) == BLOCK_LINES:
                        yield listed(rows)
                        rows = []
            if rows:
                yield listed(rows)

    asked = wanted.select("url", F.col("page").cast("string")).mapInArrow(in_file, "key string, capture string, file string").distinct()
    by_file = asked.where("file IS NOT NULL").repartition("file", F.substring("key", 1, 12))
    return by_file.sortWithinPartitions("file", "key", "capture").mapInArrow(places, _PLACE)


def read_captures(places: DataFrame, folder: str) -> DataFrame:
    """Read the records at ``places``: page, type, full payload size and digest, the page referred to, and the payload."""
    schema = "page string, record_type string, payload_bytes bigint, payload_digest string, refers_to string, payload binary"

    def read(batches):
        file, name = None, None
        for batch in batches:
            rows = []
            for archive, start, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if archive != name:
                    file, name = open_file(folder, archive), archive
                fields, http, payload = read_record(file.read_at(length, start))
                rows.append((
                    fields.get("Page-ID"), fields["WARC-Type"], int(http["Content-Length"]),
                    fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields.get("Refers-To-Page-ID"), payload,
                ))
            if rows:
                types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=pa.schema(
                    list(zip(["page", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"], types))
                ))

    in_order = places.select("archive", "start", "length").repartition("archive", F.floor(F.col("start") / (32 << 20)))
    return in_order.sortWithinPartitions("archive", "start").mapInArrow(read, schema)


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, find each through the capture index and read it back."""
    pages = read_shared(spark, data_dir, "pages")
    folder = new_run_dir(spark, "warc")
    files = write_index(write_archives(pages, folder), folder)
    places = find_captures(pages.select("url", F.col("page_id").alias("page")), files, folder)
    id_type = pages.schema["page_id"].dataType
    return read_captures(places, folder).select(
        F.col("page").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )
