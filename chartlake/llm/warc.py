"""WARC archives in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames of about a megabyte.  A bundle
ends with two skippable frames, so any Zstandard reader still sees one WARC file: a
record index (record id, frame, offset inside the frame, length) and the seek table of
the seekable Zstandard format, which gives every frame's place.  A record is read by
decompressing its frame alone.

Payloads seen more than once are stored once; the others become revisit records that
refer to it.  Bundles are files of the session's shared file system, written through
Spark so that a lost task is simply written again.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 16 << 20
INDEX_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = struct.Struct("<qIII")  # record id, frame, offset in the frame, length
NO_ID = -(1 << 63)
DATE = "1970-01-01T00:00:00Z"


def record_urn(page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def digest_text(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
                refers_to: int | None, date: str = DATE) -> bytes:
    """One response record, or a revisit without payload if it refers to another page."""
    body = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size)
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {record_urn(page_id)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {' '.join((url or f'urn:page:{page_id}').split())}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        body += payload
    else:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {record_urn(refers_to)}", f"Refers-To-Page: {refers_to}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(body)}"])
    return head.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def bundle(frames: list[bytes], sizes: list[int], entries: list[tuple[int, int, int, int]]) -> bytes:
    """Frames, record index and seek table as one file."""
    index = b"".join(ENTRY.pack(*e) for e in entries)
    index = struct.pack("<II", INDEX_MAGIC, len(index)) + index
    table = b"".join(struct.pack("<II", len(f), n) for f, n in zip([*frames, index], [*sizes, 0]))
    table += struct.pack("<IBI", len(frames) + 1, 0, SEEKABLE_MAGIC)
    return b"".join([*frames, index, struct.pack("<II", TABLE_MAGIC, len(table)), table])


def frame_places(data: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the seek table; the last is the record index."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable Zstandard file")
    places, start = [], 0
    for size, _ in struct.iter_unpack("<II", data[-9 - 8 * count:-9]):
        places.append((start, size))
        start += size
    return places


def record_index(data: bytes) -> list[tuple[int, int, int, int]]:
    """(record id, frame, offset in the frame, length) of every record."""
    start, size = frame_places(data)[-1]
    return list(ENTRY.iter_unpack(data[start + 8:start + size]))


def read_frame(data: bytes, frame: int) -> bytes:
    start, size = frame_places(data)[frame]
    return zstandard.ZstdDecompressor().decompress(data[start:start + size])


def read_record(data: bytes, page_id: int) -> bytes:
    """One record by its id, decompressing only its frame."""
    for found, frame, offset, length in record_index(data):
        if found == page_id:
            return read_frame(data, frame)[offset:offset + length]
    raise KeyError(page_id)


def parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields and payload (empty for a revisit)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields["Payload-Length"] = http.rpartition(b": ")[2].decode()
    return fields, payload


def _bundles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack a task's records into bundles, one row each."""
    level = zstandard.ZstdCompressor(level=3)
    frames, sizes, entries, waiting, held = [], [], [], [], 0

    def close_frame() -> None:
        nonlocal waiting, held
        frames.append(level.compress(b"".join(waiting)))
        sizes.append(held)
        waiting, held = [], 0

    for batch in batches:
        for page_id, url, payload, digest, first in batch.itertuples(index=False, name=None):
            page_id = None if pd.isna(page_id) else int(page_id)
            refers_to = None if page_id is None or pd.isna(first) or int(first) == page_id else int(first)
            payload = payload.encode()
            record = warc_record(page_id, url, payload, len(payload), digest_text(digest), refers_to)
            entries.append((NO_ID if page_id is None else page_id, len(frames), held, len(record)))
            waiting.append(record)
            held += len(record)
            if held >= FRAME_BYTES:
                close_frame()
            if sum(map(len, frames)) >= BUNDLE_BYTES:
                yield pd.DataFrame({"body": [bundle(frames, sizes, entries)]})
                frames, sizes, entries = [], [], []
    if waiting:
        close_frame()
    if frames:
        yield pd.DataFrame({"body": [bundle(frames, sizes, entries)]})


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as bundles into the new folder ``folder``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the largest page_id is
    stored and the others revisit it.  Null html is an empty payload; a page without an id is
    always stored; repeated rows give repeated records.
    """
    rows = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.encode("payload", "UTF-8")))
    large = F.octet_length("payload") >= least_bytes
    # One row per payload on this side: adaptive execution splits a hot payload's rows on the other.
    stored = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("first"))
    bodies = (rows.join(stored, "digest", "left").select("page_id", "url", "payload", "digest", "first")
              .mapInPandas(_bundles, "body binary"))
    # The text writer puts a row's bytes into a file as they are, followed by a line separator: the seek
    # table's constant last byte takes that role, and one row a file makes every file a whole bundle.
    (bodies.select(F.expr("cast(substring(body, 1, length(body) - 1) as string)").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", "\u008f")
     .text(folder))


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, data in zip(batch["path"], batch["content"]):
            rows, at, frame = [], -1, b""
            for page_id, number, offset, length in record_index(data):
                if number != at:
                    at, frame = number, read_frame(data, number)
                fields, payload = parsed(frame[offset:offset + length])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                kind = fields["WARC-Type"]
                if kind == "response" and digest_text(hashlib.sha1(payload).hexdigest()) != digest:
                    raise ValueError(f"damaged record {page_id} in {path}")
                rows.append((None if page_id == NO_ID else page_id, int(fields["Payload-Length"]), digest, kind,
                             int(fields["Refers-To-Page"]) if kind == "revisit" else None, path, number, offset))
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to", "bundle", "frame", "frame_offset"])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the bundles in ``folder``: its page, payload size and digest, kind and place.

    Stored payloads are checked against their digests.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(_summaries, "page_id bigint, payload_bytes bigint, payload_digest string, "
                                         "record_type string, refers_to bigint, bundle string, frame int, "
                                         "frame_offset bigint")
