"""Web archives as ZIP packages: writing, and reading records by range.

An archive is a ZIP file with two stored members: ``archive/data.warc.gz``, where
each WARC record is a gzip member of its own, and ``indexes/index.cdxj``, with the
place of each record.  The reader takes the members' places from the central
directory, ZIP64 entries included, and reads single records from within the
package; nothing is unpacked to disk.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import tables
from tessera.llm.files import create, open_file

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 8 << 20
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def members(file) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each stored member of an open ZIP file."""
    size = file.size()
    tail = file.read_at(min(size, 65_557), max(0, size - 65_557))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, offset = struct.unpack("<HII", tail[end + 10:end + 20])
    if count == 0xFFFF or 0xFFFFFFFF in (length, offset):
        locator = file.read_at(20, max(0, size - len(tail)) + end - 20)
        if locator[:4] == b"PK\x06\x07":
            record = file.read_at(56, struct.unpack("<Q", locator[8:16])[0])
            count, length, offset = struct.unpack("<QQQ", record[32:56])
    directory, at, found = file.read_at(length, offset), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, n_name, n_extra, n_comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        local, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # the values that did not fit in 32 bits, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + n:]
        if method == zipfile.ZIP_STORED:
            skip = sum(struct.unpack("<HH", file.read_at(4, local + 26)))
            found[name] = local + 30 + skip, packed
        at += 46 + n_name + n_extra + n_comment
    return found


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzipped WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    name = "none" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or f'urn:page:{name}', safe='%/:?#[]@!$&()*+,;=~')}",
            f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}"]
    if revisit:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, date: str, limit: int):
    def archive(rows: Iterator[tuple], first: tuple) -> tuple[str, int]:
        uri, lines, at = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
        with create(uri) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                row = first
                while row is not None:
                    page_id, url, html, refers_to, revisit = row
                    packed = record(page_id, url, (html or "").encode(), refers_to, revisit, date)
                    data.write(packed)
                    place = {"url": url, "filename": DATA.rpartition("/")[2], "offset": at, "length": len(packed)}
                    lines.append(f"page:{page_id} {date} {json.dumps(place)}\n")
                    at += len(packed)
                    row = next(rows, None) if at < limit else None
            package.writestr(INDEX, "".join(lines))
        return uri, len(lines)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        while (first := next(rows, None)) is not None:
            uri, count = archive(rows, first)
            yield pa.RecordBatch.from_pydict({"uri": [uri], "records": [count]})

    return write


def write_archives(pages: DataFrame, date: str = "2024-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; return ``uri`` and ``records`` per archive.

    Of equal payloads the one with the least ``page_id`` is a response and the
    others revisit it.  A null html is an empty payload.  Rows that repeat the
    least id are responses too; a row without an id revisits an equal page with
    an id, and is a response if there is none.
    """
    spark = pages.sparkSession
    folder = tables.new_folder(spark, "archives")
    payload = F.sha2(F.coalesce("html", F.lit("")), 256)
    keyed = pages.select(F.col("page_id").cast("long"), "url", "html", payload.alias("_payload"))
    repeated = tables.store(keyed.groupBy("_payload").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
                            .filter("_n > 1 and _first is not null").select("_payload", "_first"), "payloads")
    revisit = F.col("_first").isNotNull() & ~F.col("_first").eqNullSafe(F.col("page_id"))
    rows = keyed.join(repeated, "_payload", "left").select("page_id", "url", "html", "_first", revisit.alias("revisit"))
    # A retried task writes files of its own; the stored list names those that count.
    return tables.store(rows.mapInArrow(_writer(folder, date, archive_bytes), "uri string, records long"), "archive-list")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch.column(0).to_pylist():
            with open_file(uri) as file:
                found = members(file)
                for name in [n for n in found if n.startswith("indexes/")]:
                    begin, length = found[name]
                    places = [json.loads(line.split(" ", 2)[2]) for line in file.read_at(length, begin).decode().split("\n") if line]
                    yield pa.RecordBatch.from_pydict({
                        "uri": [uri] * len(places), "length": [p["length"] for p in places],
                        "offset": [found[f"archive/{p['filename']}"][0] + p["offset"] for p in places]})


def parse(packed: bytes) -> tuple:
    """Id, URL, type, id referred to, payload length and digest, and payload of a gzipped record."""
    head, _, block = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    stated = dict(line.split(": ", 1) for line in http.decode("latin-1").split("\r\n")[1:])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = headers["WARC-Type"]
    if kind == "response" and sha1_base32(payload) != digest:
        raise ValueError(f"damaged payload of {headers['WARC-Record-ID']}")

    def number(name: str) -> int | None:
        value = headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value.lstrip("-").isdigit() else None

    return (number("WARC-Record-ID"), headers["WARC-Target-URI"], kind, number("WARC-Refers-To"),
            int(stated["Content-Length"]), digest, payload if kind == "response" else None)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        places, i = batch.to_pylist(), 0
        while i < len(places):
            uri, begin = places[i]["uri"], places[i]["offset"]
            j = i + 1  # neighbouring records are read at once
            while j < len(places) and places[j]["uri"] == uri and places[j]["offset"] + places[j]["length"] <= begin + READ_BYTES:
                j += 1
            with open_file(uri) as file:
                part = file.read_at(places[j - 1]["offset"] + places[j - 1]["length"] - begin, begin)
            rows = [parse(part[p["offset"] - begin:p["offset"] - begin + p["length"]]) for p in places[i:j]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            i = j


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives in column ``uri``; a revisit has no ``payload``."""
    places = archives.select("uri").mapInArrow(_ranges, "uri string, length long, offset long")
    spread = places.repartitionByRange("uri", "offset").sortWithinPartitions("uri", "offset")
    return spread.mapInArrow(_read, "page_id long, url string, record_type string, refers_to long, "
                                    "payload_bytes long, payload_digest string, payload binary")


def web_archives(spark: SparkSession, base: str) -> DataFrame:
    """Length, digest and type of each page's record, read back from archives."""
    records = read_archives(write_archives(tables.read(spark, base, "pages").select("page_id", "url", "html")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
