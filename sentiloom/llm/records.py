"""Token sequences in files of length-delimited binary records.

A data file is a run of records in ascending ``doc_id`` order:

    length of the payload      8 bytes, little-endian
    masked checksum of those   4 bytes
    payload                    id width (1 byte: 2 or 4), doc_id present (1 byte), doc_id (8 bytes), ids
    masked checksum of it      4 bytes
    line feed                  1 byte

Ids take two bytes each where the vocabulary allows it.  A separate index table names
every record's file, byte offset and running token count, so readers can fetch
records in any order.  Files go through Spark's own writers and readers and may lie
in any store that Spark reaches.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiloom.llm.arrow_batches import text_slices, texts_of
from sentiloom.llm.tokenization import text_encoder

#: Text bytes behind one data file; a reader holds one file in memory.
FILE_TEXT_BYTES = 8 << 20

_LENGTH, _CHECK, _HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<BBq")


def masked_checksum(data: bytes) -> int:
    """CRC-32 rotated and shifted, so a checksum stored among checked data stays a good one."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    payload = _HEAD.pack(width, doc_id is not None, doc_id or 0) + ids.astype(f"<u{width}").tobytes()
    length = _LENGTH.pack(len(payload))
    checks = _CHECK.pack(masked_checksum(length)), _CHECK.pack(masked_checksum(payload))
    return b"".join([length, checks[0], payload, checks[1], b"\n"])


def read_frame(data: memoryview, at: int) -> tuple[int | None, np.ndarray, int]:
    """The record at byte ``at``: its doc_id, its ids and where the next record begins."""
    length = bytes(data[at : at + 8])
    size = _LENGTH.unpack(length)[0] if len(length) == 8 else 0
    payload = data[at + 12 : at + 12 + size]
    tail = data[at + 12 + size : at + 17 + size]
    if len(tail) < 5 or _CHECK.unpack_from(data, at + 8)[0] != masked_checksum(length):
        raise ValueError(f"damaged record length at byte {at}")
    if _CHECK.unpack_from(tail)[0] != masked_checksum(payload):
        raise ValueError(f"damaged record at byte {at}")
    width, present, doc_id = _HEAD.unpack_from(payload)
    return doc_id if present else None, np.frombuffer(payload, f"<u{width}", offset=_HEAD.size), at + 17 + size


def write_records(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Encode every text, close it with ``end_id`` and write data files and index under ``path``.

    A null text counts as empty.  Rows with equal ids follow each other in the order of
    their texts, null ids come first.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    docs = docs.select("doc_id", "text")
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        width = 2 if max(encoder.library.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for batch in text_slices(batches):
            rows = zip(batch.column("doc_id").to_pylist(), encoder.encode_batch(texts_of(batch)))
            frames = [frame(doc_id, np.append(ids, np.uint32(end_id)), width)[:-1] for doc_id, ids in rows]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    framed = (
        docs.repartitionByRange(int(text_bytes // FILE_TEXT_BYTES) + 1, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(run, "frame binary")
    )
    # The text writer puts a value's bytes and a line feed into the file, whatever they are.
    framed.select(F.col("frame").cast("string")).write.text(f"{path}/data")
    _index(docs.sparkSession, path).write.parquet(f"{path}/index")


def _files(spark: SparkSession, path: str) -> DataFrame:
    """The data files with their number, which follows the doc_id order."""
    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("file")
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/data").select(number, "content")


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, memoryview]]:
    for batch in batches:
        for number, content in zip(batch.column("file").to_pylist(), batch.column("content")):
            if len(content.as_buffer()):
                yield number, memoryview(content.as_buffer())


def _index(spark: SparkSession, path: str) -> DataFrame:
    """File, byte offset, doc_id, token count and tokens before it in its file, for each record."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, data in _contents(batches):
            at, before, rows = 0, 0, []
            while at < len(data):
                doc_id, ids, after = read_frame(data, at)
                rows.append((number, at, doc_id, len(ids), before))
                at, before = after, before + len(ids)
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "byte", "doc_id", "n_tokens", "before"])

    files = _files(spark, path)
    return files.mapInArrow(run, "file long, byte long, doc_id long, n_tokens long, before long")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index with ``start``, the number of tokens in all records before this one."""
    index = spark.read.parquet(f"{path}/index")
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    # One row per file.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    return index.join(firsts, "file").select("file", "byte", "doc_id", "n_tokens", (F.col("first") + F.col("before")).alias("start"))


def read_records(spark: SparkSession, path: str, files: list[int] | None = None) -> DataFrame:
    """``file``, ``byte``, ``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every record in ``files``, or in all.

    ``file`` and ``byte`` lead to the record's row in :func:`read_index`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, data in _contents(batches):
            at = 0
            while at < len(data):
                rows = []
                while at < len(data) and len(rows) < 2048:
                    doc_id, ids, after = read_frame(data, at)
                    rows.append((number, at, doc_id, ids.astype("<u4").tobytes()))
                    at = after
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["file", "byte", "doc_id", "ids"])

    found = _files(spark, path)
    found = found if files is None else found.where(F.col("file").isin(files))
    return found.mapInArrow(run, "file long, byte long, doc_id long, ids binary")


def read_chosen(spark: SparkSession, path: str, chosen: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of the records that ``chosen``, rows of :func:`read_index`, names.

    Each file is read once, and only the records asked for are opened.
    """
    wanted = chosen.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("byte", "start"))).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch.column("content"), batch.column("wanted").to_pylist()):
                data = memoryview(content.as_buffer())
                for place in places:
                    doc_id, ids, _ = read_frame(data, place["byte"])
                    row = [doc_id], [place["start"]], [ids.astype("<u4").tobytes()]
                    columns = [pa.array(c, kind) for c, kind in zip(row, (pa.int64(), pa.int64(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])

    return _files(spark, path).join(wanted, "file").mapInArrow(run, "doc_id long, start long, ids binary")
