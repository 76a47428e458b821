"""Writing pages to WARC archives and finding captures through a two-level index.

Tasks write the archives directly to the shared folder, one compressed member per
record, so a record can be read by its offset and length alone.  A page whose payload
another page has as well is stored as a revisit that refers to it.

The index sorts captures by URL with the host reversed ("org,example)/path"), so a
site's pages lie together.  Its lines are compressed in blocks of a few thousand.  A
sparse directory per index file holds each block's first key and place.  A lookup
bisects the list of files, then a file's directory, and reads just one block and the
records it names.  Only files named by the committed tables count, so what a failed
task leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.batches import map_rows
from clickpath.sources import layers

#: Bytes of an archive that one task reads.
BYTES_PER_TASK = 1 << 24
LINES_PER_BLOCK = 3000
CAPTURE = "key string, page_id long, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"


@lru_cache(maxsize=64)
def _opened(path: str):
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def _create(path: str):
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def url_key(url: str | None) -> str:
    """Lower-case host in reverse order, then port, path and query: sorts sites together."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.lower()
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=%~''')}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def parse_record(data: bytes) -> tuple:
    """The columns of ``RECORD``.  Digest and size of a response come from its payload,
    those of a revisit from its headers."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">"))
    common = number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"]
    if fields["WARC-Type"] == "revisit":
        size = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length"))
        return *common, number("WARC-Refers-To"), None, size, fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return *common, None, payload, len(payload), digest_of(payload)


def write_archive(pages: DataFrame, root: str, revisit_from: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) and their index under ``root``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, that with the
    largest id is stored in full and the others refer to it.  A NULL html is an empty
    payload; a NULL url has the empty key.  No pages give an archive without records.
    Ids are taken to be unique and not NULL.  ``date`` is the capture date to record.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    full = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("_digest"), F.octet_length(html).alias("_size"))
    first = full.filter(F.col("_size") >= revisit_from).groupBy("_digest").agg(F.max("page_id").alias("_first"))
    stored = full.join(first, "_digest", "left").select(
        "page_id", "url", "html", F.when(F.col("_first") != F.col("page_id"), F.col("_first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, at = None, f"{root}/records/{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            rows = []
            for page_id, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or _create(path)
                data = record_bytes(page_id, url, text.encode(), refers_to, date)
                out.write(data)
                rows.append((url_key(url), page_id, path, at, len(data)))
                at += len(data)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["key", "page_id", "file", "offset", "length"])
        if out:
            out.close()

    stored.mapInArrow(write, CAPTURE).write.parquet(f"{root}/captures")
    _write_index(spark.read.schema(CAPTURE).parquet(f"{root}/captures"), root)


def _write_index(captures: DataFrame, root: str) -> None:
    """Sort captures into index files of compressed blocks, each file with its directory."""
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, directory, lines, at, out = f"{root}/index/{uuid.uuid4().hex}", [], [], 0, None

        def flush():
            nonlocal at, out
            out = out or _create(f"{path}.gz")
            data = gzip.compress("\n".join(map(json.dumps, lines)).encode(), mtime=0)
            out.write(data)
            directory.append((*lines[0][:2], at, len(data)))
            at += len(data)
            lines.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(row)
                if len(lines) == LINES_PER_BLOCK:
                    flush()
        if lines:
            flush()
        if out:
            out.close()
            with _create(f"{path}.directory") as f:
                f.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([directory[0][1]]), pa.array([path])],
                                             ["key", "page_id", "path"])

    order = ["key", "page_id"]  # a key with very many captures may span files
    captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "key string, page_id long, path string").write.parquet(f"{root}/files")


@lru_cache(maxsize=16)
def _directory(path: str) -> list:
    return json.loads(_opened(f"{path}.directory").read())


def _block(path: str, offset: int, length: int) -> list[list]:
    return [json.loads(x) for x in gzip.decompress(_opened(f"{path}.gz").read_at(length, offset)).split(b"\n")]


def _records(captures: DataFrame, archive_bytes: int | None = None) -> DataFrame:
    """Read the records that captures name, each by its range.

    Captures are tiny beside their records, so the number of tasks for a whole
    archive follows its bytes.
    """
    stretch = F.floor(F.col("offset") / BYTES_PER_TASK)
    tasks = [] if archive_bytes is None else [1 + archive_bytes // BYTES_PER_TASK]
    places = captures.select("file", "offset", "length").repartition(*tasks, "file", stretch).sortWithinPartitions("file", "offset")
    return map_rows(places, lambda files, offsets, lengths: (
        parse_record(_opened(f).read_at(n, at)) for f, at, n in zip(files, offsets, lengths)), RECORD)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All records of an archive, through its index; see ``RECORD`` for the columns."""
    files = spark.read.schema("key string, page_id long, path string").parquet(f"{root}/files").select("path")
    captures = map_rows(files, lambda paths: (
        line for p in paths for _, _, at, n in _directory(p) for line in _block(p, at, n)), CAPTURE)
    return _records(captures, layers.size(spark, f"{root}/records"))


def find(urls: DataFrame, root: str, url_col: str = "url") -> DataFrame:
    """Records of the given URLs, whatever their scheme; URLs without a capture give no row.

    Repeated URLs count once.  Each task bisects the list of index files (one row per
    task that wrote the index) and their directories, and reads only matching blocks.
    """
    listed = urls.sparkSession.read.parquet(f"{root}/files").orderBy("key", "page_id").collect()
    firsts, paths = [r["key"] for r in listed], [r["path"] for r in listed]

    def look_up(wanted):
        for key in sorted(set(map(url_key, wanted))):
            at = max(bisect_right(firsts, key, key=lambda k: k) - 1, 0)
            while at > 0 and firsts[at] == key:  # earlier files may end with the same key
                at -= 1
            for first, path in zip(firsts[at:], paths[at:]):
                if first > key:
                    break
                directory = _directory(path)
                start = bisect_right(directory, key, key=lambda d: d[0]) - 1
                while start > 0 and directory[start][0] == key:
                    start -= 1
                for block_key, _, offset, length in directory[max(start, 0):]:
                    if block_key > key:
                        break
                    yield from (line for line in _block(path, offset, length) if line[0] == key)

    return _records(map_rows(urls.select(url_col).distinct(), look_up, CAPTURE).distinct())
