"""Web archives: WARC records in ZIP packages, written and read in parallel.

A package holds a file of WARC records, each compressed by itself, and an index
of where they lie. Both are stored in the ZIP as they are, so every record is a
range of the package. The reader finds the members from the ZIP's directory,
takes the records' places from the index and reads just their bytes; nothing is
unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import open_store, stored
from tessera.llm.tokens import text_slices

RECORDS, INDEX = "archive/data.warc.gz", "indexes/records.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"
#: First four bytes of the ZIP directory's end, of its 64-bit form and locator, and of a directory entry.
END, END64, LOCATOR64, ENTRY = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2"
RECORD_SCHEMA = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, package_bytes: int = 256 << 20, date: datetime | None = None) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to packages in ``path``; returns their list.

    Of pages with the same html of at least ``min_revisit_bytes`` bytes, the one
    with the largest page_id becomes a ``response`` record with the payload, the
    others are ``revisit`` records that refer to it. Rows repeated with that
    page_id are all responses. A null html is an empty one. A null page_id only
    gives the response if all of them are null. An empty table gives no package.

    path: a folder that all executors share, as a path or URI that Arrow can
    open. Tasks that ran again may leave packages there that aren't in the list.
    """
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    responses = rows.groupBy("digest").agg(F.max("page_id").alias("response_id"))
    # a payload that very many pages share has one row on the right; adaptive execution splits the left
    joined = rows.join(responses, "digest")
    own = (F.octet_length("payload") < min_revisit_bytes) | F.col("page_id").eqNullSafe(F.col("response_id"))
    plan = joined.select(
        "page_id", "url", F.when(own, F.col("payload")).alias("payload"), "digest", F.octet_length("payload").cast("long").alias("bytes"), F.when(~own, F.col("response_id")).alias("refers_to")
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        store.create_dir(folder)
        package = None
        for batch in text_slices(batches, 2, 16 << 20):
            for row in batch.to_pylist():
                package = package or Package(store, f"{folder}/{uuid.uuid4().hex}.wacz")
                package.add(record(row, when))
                if package.size >= package_bytes:
                    yield package.close()
                    package = None
        if package:
            yield package.close()

    return stored(plan.mapInArrow(write, "path string, n_records long"), "packages")


def record(row: dict, date: str) -> bytes:
    """A compressed WARC record. Revisits keep the HTTP head, and with it the payload's length."""
    payload, target = row["payload"], row["refers_to"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode() + (payload or b"")
    head = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": f"<{ID_PREFIX}{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if row["url"] is not None:
        head["WARC-Target-URI"] = quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~")
    if payload is None:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{ID_PREFIX}{target}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 5, mtime=0)


class Package:
    """A ZIP package being written, front to back."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.path, self.size, self.index = path, 0, []
        self.out = store.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)

    def add(self, data: bytes) -> None:
        self.records.write(data)
        self.index.append(json.dumps({"offset": self.size, "length": len(data)}))
        self.size += len(data)

    def close(self) -> pa.RecordBatch:
        self.records.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.out.close()
        return pa.RecordBatch.from_pydict({"path": [self.path], "n_records": [len(self.index)]})


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file lie: name -> (first byte, length), from its plain or 64-bit directory."""
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)
    file.seek(tail_at)
    tail = file.read()
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(end - 20, 0) : end].startswith(LOCATOR64):
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        end64 = file.read(56)
        if not end64.startswith(END64):
            raise ValueError("the ZIP file's 64-bit directory is damaged")
        count, length, start = struct.unpack_from("<QQQ", end64, 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("the ZIP file's directory is damaged")
        method, packed, full, name_n, extra_n, note_n, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n : at + 46 + name_n + extra_n]
        packed, offset = long_values(extra, packed, full, offset)
        if method == zipfile.ZIP_STORED:
            # the member's own head may have other extra fields than its directory entry
            file.seek(offset + 26)
            found[name] = (offset + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        at += 46 + name_n + extra_n + note_n
    return found


def long_values(extra: bytes, packed: int, full: int, offset: int) -> tuple[int, int]:
    """A member's length and place; those too large for 32 bits stand in an extra field, in this order."""
    while len(extra) >= 4:
        kind, n = struct.unpack_from("<HH", extra)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
            _, packed, offset = (next(values) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            break
        extra = extra[4 + n :]
    return packed, offset


def read_archives(packages: DataFrame, gap: int = 1 << 20) -> DataFrame:
    """All records of the packages in a table with their ``path``: see ``RECORD_SCHEMA``; a revisit's payload is null.

    payload_bytes and payload_digest (bare base32 SHA-1) are those of the full
    payload, also for revisits. A payload that doesn't match its digest is an
    error. Neighbouring records are read ``gap`` bytes or more at a time.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = open_store(path)
                with store.open_input_file(inner) as file:
                    members = stored_members(file)
                    start, length = members[INDEX]
                    file.seek(start)
                    places = [json.loads(line) for line in file.read(length).decode().split("\n") if line]
                    for group in near_ranges(places, gap):
                        first = group[0]["offset"]
                        file.seek(members[RECORDS][0] + first)
                        data = file.read(group[-1]["offset"] + group[-1]["length"] - first)
                        rows = [parse_record(data[p["offset"] - first : p["offset"] - first + p["length"]]) for p in group]
                        yield pa.RecordBatch.from_pylist(rows, schema=ARROW_RECORD).select(names)

    # Paths are tiny next to what they name, so the number of tasks is set here: one for each package at most.
    tasks = min(max(packages.count(), 1), 10_000)
    return packages.select("path").repartition(tasks).mapInArrow(read, RECORD_SCHEMA)


ARROW_RECORD = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def near_ranges(places: list[dict], size: int) -> Iterator[list[dict]]:
    """Group neighbouring records into reads of at least ``size`` bytes."""
    group, total = [], 0
    for place in places:
        group.append(place)
        total += place["length"]
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group


def parse_record(data: bytes) -> dict:
    """The fields of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    page = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix(ID_PREFIX)) else None
    length = next(int(line.split(": ")[1]) for line in http.decode().split("\r\n") if line.startswith("Content-Length"))
    return {
        "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind, "payload_bytes": length, "payload_digest": digest,
        "refers_to": page("WARC-Refers-To"), "payload": payload if kind == "response" else None,
    }
