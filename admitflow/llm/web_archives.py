"""Web pages in ZIP-packaged archives of WARC records.

An archive holds one stored (uncompressed) member of gzipped WARC records and one
stored index of where each record begins. Readers parse the ZIP directory at the
archive's end, with its 64-bit forms, find both members, and read single records by
their byte range; nothing is extracted. Of pages with equal content one is stored
and the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import posixpath
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.llm.common import filled, stored
from admitflow.sources.tables import read_table
from admitflow.workspace import shared_root

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
UNSAFE = re.compile(r"[^!-~]")
# Signatures and fixed sizes of the ZIP directory's parts.
END, END_SIZE = b"PK\x05\x06", 22
END_64_LOCATOR, LOCATOR_SIZE = b"PK\x06\x07", 20
END_64 = b"PK\x06\x06"
ENTRY, ENTRY_SIZE = b"PK\x01\x02", 46
LOCAL_SIZE = 30
FULL_16, FULL_32 = 0xFFFF, 0xFFFFFFFF


def warc_record(page: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {UNSAFE.sub(lambda c: ''.join(f'%{b:02X}' for b in c[0].encode()), url)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines.insert(3, f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(packed: bytes) -> dict:
    """The record's headers, in lower case, and its payload."""
    raw = zlib.decompress(packed, wbits=31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    record = {name.lower(): value for name, value in headers.items()}
    http, _, payload = rest[: int(record["content-length"])].partition(b"\r\n\r\n")
    record["http"] = http.decode("latin-1")
    record["payload"] = payload
    return record


def wide_fields(entry: dict, extra: bytes) -> dict:
    """The entry with sizes and offset from its 64-bit field where the 32-bit ones are full."""
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<HH", extra)
        if kind == 1:
            field = extra[4 : 4 + size]
            for name in ("size", "packed", "offset"):
                if entry[name] == FULL_32:
                    entry[name] = struct.unpack_from("<Q", field)[0]
                    field = field[8:]
        extra = extra[4 + size :]
    return entry


def zip_members(file) -> dict[str, dict]:
    """Size, method and header offset of every member, from the directory at the file's end."""
    length = file.size()
    tail_size = min(length, END_SIZE + FULL_16 + LOCATOR_SIZE)
    file.seek(length - tail_size)
    tail = file.read(tail_size)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP archive: its end record is missing")
    count, size, offset = struct.unpack_from("<HII", tail, end + 10)
    locator = tail[max(0, end - LOCATOR_SIZE) : end]
    if locator[:4] == END_64_LOCATOR and (count == FULL_16 or FULL_32 in (size, offset)):
        file.seek(struct.unpack_from("<Q", locator, 8)[0])
        wide = file.read(56)
        if wide[:4] != END_64:
            raise ValueError("the 64-bit end record is missing")
        count, size, offset = struct.unpack_from("<QQQ", wide, 32)
    file.seek(offset)
    directory = file.read(size)
    members, place = {}, 0
    for _ in range(count):
        if directory[place : place + 4] != ENTRY:
            raise ValueError("the archive's directory is damaged")
        method = struct.unpack_from("<H", directory, place + 10)[0]
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, place + 20)
        header = struct.unpack_from("<I", directory, place + 42)[0]
        name_end = place + ENTRY_SIZE + name_size
        name = directory[place + ENTRY_SIZE : name_end].decode()
        entry = {"size": full, "packed": packed, "offset": header, "method": method}
        members[name] = wide_fields(entry, directory[name_end : name_end + extra_size])
        place = name_end + extra_size + note_size
    return members


def stored_start(file, member: dict) -> int:
    """Where a stored member's bytes begin."""
    if member["method"] != zipfile.ZIP_STORED:
        raise ValueError("only stored members can be read by range")
    file.seek(member["offset"])
    name_size, extra_size = struct.unpack_from("<HH", file.read(LOCAL_SIZE), 26)
    return member["offset"] + LOCAL_SIZE + name_size + extra_size


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write `pages` (page_id, url, html) as archives below `folder`; returns their paths.

    Of pages with equal content of at least `revisit_from` bytes, the one with the
    largest id is a response and the others revisit it; rows that repeat its id are
    responses too. A null html counts as empty, a null url as no address. Null ids
    are kept, and come last. Each task writes archives of its own; the returned table
    lists those of tasks that ended well, so a lost executor leaves no half archive
    in it. `folder` must be reachable from every executor.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", filled(F.col("html")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    holders = rows.filter(F.octet_length("html") >= revisit_from).groupBy("digest")
    joined = rows.join(holders.agg(F.max("page_id").alias("holder")), "digest", "left")
    revisits = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    joined = joined.select("page_id", "url", "html", "digest", F.when(revisits, F.col("holder")).alias("refers_to"))
    named = joined.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((batch for batch in batches if len(batch)), None)
        if first is None:
            return
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.wacz"
        index: list[str] = []
        offset = 0
        with (
            system.open_output_stream(posixpath.join(root, name)) as stream,
            zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as archive,
        ):
            with archive.open(RECORDS, "w", force_zip64=True) as member:
                for batch in _chain(first, batches):
                    for page, url, html, digest, refers_to in batch.itertuples(index=False):
                        text_digest = base64.b32encode(bytes.fromhex(digest)).decode()
                        record = warc_record(
                            "" if page is None else page, url or "", html.encode(), text_digest, refers_to, date
                        )
                        packed = gzip.compress(record, 1, mtime=0)
                        member.write(packed)
                        place = json.dumps({"offset": str(offset), "length": str(len(packed)), "filename": "data.warc.gz"})
                        index.append(f"{text_digest} {re.sub('[^0-9]', '', date)} {place}\n")
                        offset += len(packed)
            archive.writestr(INDEX, "".join(index))
        yield pd.DataFrame({"archive": [posixpath.join(folder, name)], "records": [len(index)]})

    return stored(named.mapInPandas(write, "archive string, records long"), "archive-list")


def _chain(first: pd.DataFrame, rest: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield first
    yield from rest


def record_ranges(archives: DataFrame) -> DataFrame:
    """Archive, byte offset and length of every record, from the archives' indexes."""

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive"]:
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    members = zip_members(file)
                    start = stored_start(file, members[RECORDS])
                    file.seek(stored_start(file, members[INDEX]))
                    lines = file.read(members[INDEX]["size"]).decode().splitlines()
                places = [json.loads(line.split(" ", 2)[2]) for line in lines]
                # Every archive holds a page, so no frame is empty.
                yield pd.DataFrame(
                    {
                        "archive": path,
                        "offset": [start + int(place["offset"]) for place in places],
                        "length": [int(place["length"]) for place in places],
                    }
                )

    return archives.select("archive").mapInPandas(locate, "archive string, offset long, length long")


def read_records(ranges: DataFrame) -> DataFrame:
    """The WARC records at the given ranges: page, url, type, what they refer to, payload.

    `payload_bytes` and `payload_digest` (base-32 SHA-1) describe the full payload;
    of a revisit they come from its headers. A payload that doesn't match its digest
    is an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            found = []
            for path, places in batch.groupby("archive", sort=False):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    for offset, length in zip(places["offset"], places["length"], strict=True):
                        file.seek(offset)
                        found.append(record_row(parse_record(file.read(length))))
            yield pd.DataFrame(found, columns=["page", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    columns = "page string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return ranges.mapInPandas(read, columns)


def record_row(record: dict) -> tuple:
    kind, digest, payload = record["warc-type"], record["warc-payload-digest"].removeprefix("sha1:"), record["payload"]
    size = len(payload)
    if kind == "revisit":
        size = int(record["http"].rpartition("Content-Length: ")[2])
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {record['warc-record-id']} doesn't match its digest")
    page, refers_to = (
        record.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None for name in ("warc-record-id", "warc-refers-to")
    )
    return page, record["warc-target-uri"], kind, refers_to, size, digest, payload


def archive_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list every record as read back from the archives."""
    folder = posixpath.join(shared_root(spark), "admitflow", "archives", uuid.uuid4().hex)
    archives = write_archives(read_table(spark, data_dir, "pages"), folder)
    records = read_records(record_ranges(archives))
    return records.select(
        F.col("page").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url",
    )
