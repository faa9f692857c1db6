"""Web archives (WARC 1.1) written by range shards, and read back.

Pages are sorted by id into deterministic ranges. Each range is written as a series of files, one
gzip member per record, and a file is closed when its compressed size passes a limit. Record
headers, ids and digests are made anew from the page alone, so the same pages always give the same
files. A file gets its name when it is complete, and only files listed in the manifest count.

Of pages with equal payloads, the one with the largest id is written in full, the others as
``revisit`` records that refer to it. The references travel to the writer as small rows in the same
shuffle that sorts the pages, so no page is moved twice.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.shards import filesystem, new_file, with_shard
from rivulet.session import store

PAGES_PER_SHARD = 20_000
FILE_BYTES = 256 << 20
#: Payloads shorter than this are always written in full.
MIN_REVISIT_BYTES = 1000
DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """One gzip member. Line ends inside a value would end its header, so they become spaces."""
    head = "WARC/1.1\r\n" + "".join(
        f"{k}: {' '.join(str(v).splitlines())}\r\n" for k, v in headers.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id} {digest}')}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """The archive record of a page: a response with its payload, or a revisit of ``refers_to``."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": DATE, "WARC-Target-URI": url or "about:blank", "WARC-Payload-Digest": digest, "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to, digest),
                    "Refers-To-Page-ID": refers_to}
        payload = b""
    return _record(headers, http + payload)


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``digest`` (SHA-256 of the payload) and ``refers_to`` of the pages (``page_id``, ``payload``)
    whose payload a page with a larger id has too."""
    digests = pages.filter(F.octet_length("payload") >= min_bytes).select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return digests.join(last, "digest").filter("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, root: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  pages_per_shard: int = PAGES_PER_SHARD, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every row of ``pages`` as one record under ``root`` and return the manifest: ``file``,
    ``n_records`` and ``n_bytes``.

    A NULL payload is empty, a NULL url becomes ``about:blank``. Rows that repeat an id and its payload are
    written as often as they occur, all as responses or all as revisits of another page. Rows without an id are
    responses. Other columns are ignored; no rows give no files. ``root`` is a folder that driver and
    executors share.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c for c in b.columns)))
        row = next(rows, None)
        # The references of one page, by the digest of the payload.
        referring, refers = None, {}
        part, last = 0, None
        while row is not None:
            shard = row[0].as_py()
            part, last = (part + 1 if shard == last else 0), shard
            name, n, size = f"pages-{shard:06d}-{part:04d}.warc.gz", 0, 0
            info = {"WARC-Type": "warcinfo", "WARC-Record-ID": _record_id(None, name), "WARC-Date": DATE,
                    "WARC-Filename": name, "Content-Type": "application/warc-fields"}
            with new_file(root, name) as out:
                record = _record(info, b"format: WARC File Format 1.1\r\n")
                out.write(record)
                while row is not None and row[0].as_py() == shard and size < file_bytes:
                    page_id, is_page, url, payload, refers_to = (v.as_py() for v in row[1:])
                    if is_page:
                        known = refers.get(hashlib.sha256(payload).digest()) if refers and referring == page_id else None
                        record = page_record(page_id, url, payload, known)
                        out.write(record)
                        size += len(record)
                        n += 1
                    else:
                        if referring != page_id:
                            referring, refers = page_id, {}
                        refers[payload] = refers_to
                    row = next(rows, None)
            yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n], "n_bytes": [size]})

    given = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.lit(True).alias("is_page"),
                         F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
                         F.lit(None).cast("bigint").alias("refers_to"))
    # A reference has the digest in place of the payload.
    marks = store(revisits(given), "archive-revisits").withColumnRenamed("digest", "payload").withColumn("is_page", F.lit(False))
    rows = with_shard(given.unionByName(marks, allowMissingColumns=True), "page_id", pages_per_shard)
    ordered = rows.select("shard", "page_id", "is_page", "url", "payload", "refers_to").repartition(
        "shard").sortWithinPartitions("shard", "page_id", "is_page", "url")
    return store(ordered.mapInArrow(write, "file string, n_records bigint, n_bytes bigint"), "archive-manifest")


def read_archive(manifest: DataFrame, root: str) -> DataFrame:
    """The page records of the files in ``manifest``: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_bytes``, ``payload_digest`` (hex SHA-1) and ``payload`` (NULL for revisits).
    A response whose payload does not match its digest is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                pages, size = [], 0
                for headers, block in _records(root, name):
                    if headers["WARC-Type"] != "warcinfo":
                        pages.append(_page(headers, block))
                        size += len(block)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(pages, schema=_PAGE)
                        pages, size = [], 0
                yield pa.RecordBatch.from_pylist(pages, schema=_PAGE)

    return manifest.select("file").repartition("file").mapInArrow(
        read, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string, payload binary")


BATCH_BYTES = 16 << 20
_PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                   ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _records(root: str, name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a file, unpacked member by member."""
    fs, folder = filesystem(root)
    with fs.open_input_stream(f"{folder}/{name}", compression=None) as f:
        parts, unpacker, packed = [], zlib.decompressobj(31), f.read(1 << 16)
        while packed:
            parts.append(unpacker.decompress(packed))
            packed = unpacker.unused_data
            if unpacker.eof:
                head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield headers, rest[:int(headers["Content-Length"])]
                parts, unpacker = [], zlib.decompressobj(31)
            packed = packed or f.read(1 << 16)


def _page(headers: dict[str, str], block: bytes) -> dict[str, object]:
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    whole = headers["WARC-Type"] == "response"
    if whole and (len(payload) != length or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload does not match its digest")
    page_id, refers_to = headers.get("Page-ID"), headers.get("Refers-To-Page-ID")
    return {"page_id": page_id and int(page_id), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
            "refers_to": refers_to and int(refers_to), "payload_bytes": length, "payload_digest": digest.hex(),
            "payload": payload if whole else None}
