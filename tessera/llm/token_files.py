"""Token ids in files of length-delimited binary records.

A record is ``length`` (8 bytes), the masked checksum of these 8 bytes (4),
``length`` bytes of data, and the masked checksum of the data (4).  The data
are the ids of one document as unsigned 16-bit integers where the vocabulary
allows it, else 32-bit.  All numbers are little-endian; a checksum is a CRC-32,
rotated right by 15 bits plus a constant.  The file ``.index`` beside each data
file has ``INDEX`` rows with the document and place of each record, so records
can be read in any order.
"""

from __future__ import annotations

import struct
import sys
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import tables
from tessera.llm.bpe import BLOCK_BYTES, codec, default_tokenizer
from tessera.llm.files import create, open_file
from tessera.llm.words import blocks

INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "<u8"), ("offset", "<u8"), ("tokens", "<u8")])
READ_BYTES = 8 << 20
END_OF_DOCUMENT = 1


def masked(data: bytes) -> int:
    """The checksum of ``data`` in the form that is stored beside it."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", masked(length)), data, struct.pack("<I", masked(data))])


def unframe(buffer: memoryview, at: int = 0) -> bytes:
    """The data of the record at ``at``; a damaged record is an error."""
    length = bytes(buffer[at:at + 8])
    n = struct.unpack("<Q", length)[0]
    if masked(length) != struct.unpack("<I", buffer[at + 8:at + 12])[0]:
        raise ValueError("damaged record length")
    data = bytes(buffer[at + 12:at + 12 + n])
    if len(data) < n or masked(data) != struct.unpack("<I", buffer[at + 12 + n:at + 16 + n])[0]:
        raise ValueError("damaged record data")
    return data


def read_index(uri: str) -> np.ndarray:
    with open_file(f"{uri}.index") as f:
        return np.frombuffer(f.read(), INDEX)


def read_record(uri: str, offset: int, kind: str) -> np.ndarray:
    """The ids of one record, by its offset in the index."""
    with open_file(uri) as f:
        length = struct.unpack("<Q", f.read_at(8, offset))[0]
        return np.frombuffer(unframe(memoryview(f.read_at(length + 16, offset))), kind)


def _writer(folder: str, tokenizer: str, end: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A retried task writes a file of its own; the stored list names those that count.
        uri = f"{folder}/{uuid.uuid4().hex}.tokens"
        own = codec(tokenizer)
        kind = "<u2" if own.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4"
        at, total, count, first = 0, 0, 0, None
        with create(uri) as data, create(f"{uri}.index") as index:
            for batch in batches:
                keys, text = batch.column(0), batch.column(1)
                for lo, hi in blocks(text, BLOCK_BYTES):
                    ids = own.encode([t or "" for t in text[lo:hi].to_pylist()], sys.maxsize)
                    rows = np.zeros(len(ids), INDEX)
                    for i, (key, x) in enumerate(zip(keys[lo:hi].to_pylist(), ids)):
                        whole = np.append(np.frombuffer(x, "<u4"), end).astype(kind)
                        record = frame(whole.tobytes())
                        data.write(record)
                        rows[i] = key or 0, key is not None, at, len(whole)
                        at += len(record)
                        total += len(whole)
                    index.write(rows.tobytes())
                    count += len(ids)
                    first = batch.column(2)[0].as_py() if first is None else first
        if count:
            yield pa.RecordBatch.from_pydict({"part": [first], "uri": [uri], "kind": [kind], "records": [count], "tokens": [total]})

    return write


def write_tokens(docs: DataFrame, tokenizer: str | None = None, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode all texts into token files in ``doc_id`` order and return the list of files.

    The list has one row per file: its place ``part`` in the order, ``uri``,
    ``kind`` of integer, ``records``, ``tokens`` and ``start``, the tokens in
    earlier files.  Each document ends with the id ``end``; a null text is only
    that.  Rows without an id come first; equal ids are ordered by text hash.
    """
    spark = docs.sparkSession
    folder = tables.new_folder(spark, "tokens")
    order = ["doc_id", "_hash"]
    ranged = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_hash"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("doc_id", "text", F.spark_partition_id().alias("part")))
    written = tables.store(ranged.mapInArrow(_writer(folder, tokenizer or default_tokenizer(), end),
                                             "part long, uri string, kind string, records long, tokens long"), "token-files")
    # One row per file, so the running total over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            index = read_index(file["uri"])
            ends = np.append(index["offset"][1:], np.uint64(2**63)).astype(np.int64)
            starts = file["start"] + np.cumsum(index["tokens"]).astype(np.int64) - index["tokens"].astype(np.int64)
            with open_file(file["uri"]) as f:
                ends[-1] = f.size()
                lo = 0
                while lo < len(index):
                    at = int(index["offset"][lo])
                    hi = max(lo + 1, int(np.searchsorted(ends, at + READ_BYTES, "right")))
                    part = memoryview(f.read_at(int(ends[hi - 1]) - at, at))
                    ids = [np.frombuffer(unframe(part, int(o) - at), file["kind"]).astype("<u4").tobytes()
                           for o in index["offset"][lo:hi]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(index["doc_id"][lo:hi], mask=index["has_id"][lo:hi] == 0), pa.array(starts[lo:hi]),
                         pa.array(index["tokens"][lo:hi].astype(np.int64)), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                    lo = hi


def read_tokens(files: DataFrame) -> DataFrame:
    """Each document's ``start``, ``n_tokens`` and ``ids`` (unsigned 32-bit) from its token file."""
    count = max(1, files.count())
    spread = files.select("uri", "kind", "start").repartition(count)
    return spread.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from token files."""
    tokens = read_tokens(write_tokens(tables.read(spark, base, "documents").select("doc_id", "text")))
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
