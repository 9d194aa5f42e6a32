"""WARC archives of captured pages with a two-level index for lookups by URL.

Archives and index are files in a folder that all executors share, reached through
Arrow's file systems.  A task writes files under names of its own and returns where each
record lies; only the tasks whose results Spark keeps are ever referred to, so a repeated
task does no harm.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32encode
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.llm.files import create_folder, open_to_read, open_to_write
from genehood.session import materialize

#: Captures per compressed block of the index.
BLOCK_LINES = 1024
#: Bytes of one archive that a task reads.
READ_BYTES = 32 << 20

#: What a revisit record says of itself when its payload equals an earlier one.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PLACE = "key string, id long, archive string, offset long, length long"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write one WARC record per page and return the place of each: ``key, id, archive, offset, length``.

    Of pages with equal payloads that with the smallest id is stored in full; the others
    become revisit records that refer to it.  Null payloads are empty.  Pages without an id
    are stored in full where no other page has their payload, else they refer to it.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    digest = F.sha1("payload")
    first = materialize(pages.groupBy(digest.alias("digest")).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                        .where("copies > 1").drop("copies"))
    marked = pages.withColumn("digest", digest).join(first, "digest", "left").select(
        "id", "url", "payload", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).alias("refers_to"))

    date, run = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, offset, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                out = out or open_to_write(path)
                record = gzip.compress(_record(**row, date=date, run=run), 5, mtime=0)
                out.write(record)
                places.append({"key": url_key(row["url"]), "id": row["id"], "archive": path,
                               "offset": offset, "length": len(record)})
                offset += len(record)
            yield pa.RecordBatch.from_pylist(places, schema=_schema())
        if out:
            out.close()

    create_folder(folder)
    return materialize(marked.mapInArrow(write, _PLACE))


def url_key(url: str | None) -> str:
    """Sort key of a URL: its host reversed, then the rest, so that a site's pages stand together."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").split(".")
    except ValueError:
        return url or ""
    return f"{','.join(reversed(host))}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}"


def _record(id: int | None, url: str | None, payload: bytes, refers_to: int | None,
            date: str = "1970-01-01T00:00:00Z", run: str = "") -> bytes:
    """A record with all fields that its type needs; ``run`` keeps the ids of separate archives apart."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{run}:{'' if id is None else id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{run}:{refers_to}>",
        "WARC-Profile": None if refers_to is None else IDENTICAL_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def parse_record(record: bytes) -> dict:
    """Fields of a record: id, url, digest, refers_to, payload_bytes and, unless a revisit, payload.

    Digest and size are those of the payload found; revisits have none and give what their headers say.
    """
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: fields.get(name, "").rstrip(">").rpartition(":")[2]
    page = lambda name: int(number(name)) if number(name) else None
    revisit, payload = fields["WARC-Type"] == "revisit", payload[:-4]
    return {"id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else _digest(payload),
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
            "payload": None if revisit else payload}


def build_index(places: DataFrame, folder: str) -> list[tuple[tuple[str, int], str]]:
    """Write the index of ``places`` and return its top: first key and path of each part.

    Captures are sorted by URL key and id over all parts.  A part is a file of compressed
    blocks of captures and a directory file with the first capture and place of each block.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, offset, directory, out = f"{folder}/{uuid.uuid4().hex}", 0, [], None
        for batch in _split(batches):
            block = batch.to_pylist()
            out = out or open_to_write(f"{path}.blocks")
            data = _pack(block)
            directory.append({**block[0], "offset": offset, "length": len(data)})
            out.write(data)
            offset += len(data)
        if out:
            out.close()
            with open_to_write(f"{path}.directory") as file:
                file.write(_pack(directory))
            yield pa.RecordBatch.from_pylist([{"key": directory[0]["key"], "id": directory[0]["id"], "path": path}])

    create_folder(folder)
    parts = materialize(places.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
                        .mapInArrow(write, "key string, id long, path string")).collect()
    return sorted((_order(r.key, r.id), r.path) for r in parts)


def find_captures(wanted: DataFrame, index: list[tuple[tuple[str, int], str]]) -> DataFrame:
    """Places of the captures with the ``key`` and ``id`` of each wanted row.

    Two binary searches, over the index's top and over one part's directory, lead to the only
    block that can hold a capture.  Wanted rows come sorted, so tasks open each block once.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [top for top, _ in index]
        for batch in batches:
            found = []
            for key, id in zip(batch.column("key").to_pylist(), batch.column("id").to_pylist()):
                at = bisect_right(tops, _order(key, id)) - 1
                if at >= 0:
                    found += _lookup(index[at][1], key, id)
            yield pa.RecordBatch.from_pylist(found, schema=_schema())

    return wanted.select("key", "id").distinct().repartitionByRange("key", "id").sortWithinPartitions(
        "key", "id").mapInArrow(find, _PLACE)


def read_captures(places: DataFrame) -> DataFrame:
    """Read the records at ``places``, each by a range of its archive."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    name, file = archive, open_to_read(archive)
                rows.append(parse_record(file.read_at(length, offset)))
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]))

    return (places.repartition("archive", F.floor(F.col("offset") / READ_BYTES))
            .sortWithinPartitions("archive", "offset").mapInArrow(
                read, "id long, url string, record_type string, refers_to long, payload_digest string, "
                      "payload_bytes long, payload binary"))


def url_keys(pages: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The ``key`` and ``id`` under which pages stand in the index."""

    @F.pandas_udf("string")
    def keys(urls):
        return urls.map(url_key, na_action=None)

    return pages.select(keys(url_col).alias("key"), F.col(id_col).cast("long").alias("id"))


@lru_cache(maxsize=64)
def _directory(path: str) -> tuple[list, list[dict]]:
    entries = _unpack(open_to_read(f"{path}.directory").read())
    return [_order(e["key"], e["id"]) for e in entries], entries


@lru_cache(maxsize=8)
def _block(path: str, offset: int, length: int) -> dict[tuple, list[dict]]:
    captures: dict[tuple, list[dict]] = {}
    for capture in _unpack(open_to_read(f"{path}.blocks").read_at(length, offset)):
        captures.setdefault(_order(capture["key"], capture["id"]), []).append(capture)
    return captures


def _lookup(path: str, key: str, id: int | None) -> list[dict]:
    """Captures under a key and id; repeated ones may begin in the blocks before."""
    firsts, blocks = _directory(path)
    at, found = bisect_right(firsts, _order(key, id)) - 1, []
    while at >= 0:
        found += _block(path, blocks[at]["offset"], blocks[at]["length"]).get(_order(key, id), [])
        if firsts[at] != _order(key, id):
            break
        at -= 1
    return found


def _order(key: str, id: int | None) -> tuple[bytes, int]:
    """Compares as Spark sorts: keys by their bytes, null ids first."""
    return (key or "").encode(), -(1 << 63) - 1 if id is None else id


def _schema() -> pa.Schema:
    return pa.schema([("key", pa.string()), ("id", pa.int64()), ("archive", pa.string()),
                      ("offset", pa.int64()), ("length", pa.int64())])


def _pack(captures: list[dict]) -> bytes:
    """Captures as lines: key, id, archive, offset and length between tabs."""
    line = lambda c: "\t".join([quote(c["key"], safe="/),?=&"), *("" if c[n] is None else str(c[n]) for n in _schema().names[1:])])
    return gzip.compress("\n".join(map(line, captures)).encode(), 5, mtime=0)


def _unpack(data: bytes) -> list[dict]:
    rows = (line.split("\t") for line in gzip.decompress(data).decode().split("\n"))
    return [{"key": unquote(key), "id": int(id) if id else None, "archive": archive, "offset": int(offset),
             "length": int(length)} for key, id, archive, offset, length in rows]


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK_LINES):
            yield batch.slice(low, BLOCK_LINES)
