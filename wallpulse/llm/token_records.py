"""Token sequences as length-delimited binary records, with a separate offset index.

Layout of a record, all numbers little-endian:

========  =====================================================
u32       length of the payload in bytes
u32       masked CRC-32 of those four bytes
payload   u8 bytes per token id (2 or 4), u8 1 if there is a document id,
          i64 document id, then the token ids
u32       masked CRC-32 of the payload
u8        line break, the mark Spark's text writer sets after a row
========  =====================================================

A checksum is masked (rotated by 15 bits, plus a constant) because a checksum over
data that holds checksums is weak. Spark's own writer commits the files, so a lost
or repeated task leaves neither gaps nor copies, on any file system Spark can reach.

Records lie in ascending document order across the files. The index holds a row per
record with its file, byte offset and length, and the number of tokens before it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokenizer import encoder

MASK_DELTA = 0xA282EAD8
HEAD = struct.Struct("<II")
ITEM = struct.Struct("<BBq")
TAIL = struct.Struct("<I")

INDEX = (
    "path string, offset long, length long, doc_id long, n_tokens long, tokens_before long, ids_crc32 long"
)


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """A record without its closing line break. ``ids``: unsigned 32-bit token ids."""
    if width == 2:
        ids = np.frombuffer(ids, "<u4").astype("<u2").tobytes()
    payload = ITEM.pack(width, doc_id is not None, doc_id or 0) + ids
    length = TAIL.pack(len(payload))
    return length + TAIL.pack(masked_crc(length)) + payload + TAIL.pack(masked_crc(payload))


def read_frame(data: bytes | memoryview, at: int) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids (unsigned 32-bit) and the end of the record at an offset."""
    length, crc = HEAD.unpack_from(data, at)
    if masked_crc(data[at : at + 4]) != crc:
        raise ValueError(f"damaged record length at byte {at}")
    body = at + HEAD.size
    payload = data[body : body + length]
    if len(payload) < length or masked_crc(payload) != TAIL.unpack_from(data, body + length)[0]:
        raise ValueError(f"damaged record at byte {at}")
    width, has_id, doc_id = ITEM.unpack_from(payload)
    ids = np.frombuffer(payload[ITEM.size :], f"<u{width}").astype("<u4")
    return (doc_id if has_id else None), ids, body + length + TAIL.size + 1


def _frames(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    enc = encoder(path)
    width, end = (2 if max(enc.tokenizer.get_vocab_size(), end_id + 1) <= 65_536 else 4), TAIL.pack(end_id)
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            rows = zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([frame(i, enc.encode(x.as_py()) + end, width) for i, x in rows], pa.binary())], ["record"]
            )


def write_records(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    records_per_file: int = 20_000,
) -> None:
    """Encode every whole text, close it with ``end_id`` and write the records below ``path``.

    Files hold ascending ranges of the integer document id; NULL ids come first, rows with
    the same id lie in text order. NULL text counts as empty: its record holds ``end_id`` alone.
    An empty table writes no record. The one shuffle carries the texts.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    framed = (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(partial(_frames, path=tokenizer, end_id=end_id), "record binary")
    )
    framed.select(F.col("record").cast("string")).write.option("lineSep", "\n").option(
        "maxRecordsPerFile", records_per_file
    ).option("compression", "none").text(f"{path}/records")


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in INDEX.split(", ")]
    types = [pa.string() if n == "path" else pa.int64() for n in names]
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            data, at, before, rows = memoryview(content.as_buffer()), 0, 0, []
            while at < len(data):
                doc_id, ids, end = read_frame(data, at)
                rows.append((path, at, end - at, doc_id, len(ids), before, zlib.crc32(ids.tobytes())))
                at, before = end, before + len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * len(names), types, strict=True)], names
            )


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/records").select("path", "content")


def write_index(spark: SparkSession, path: str) -> None:
    """Read all records, check them, and write the offset index beside them."""
    entries = _files(spark, path).mapInArrow(_entries, INDEX)
    entries.write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index, with ``start``: the tokens of all records before this one, in all files.

    Only one row per file is put in order to find where each file's tokens begin.
    """
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    part = F.regexp_extract("path", r"part-(\d+)", 1).cast("long")
    piece = F.regexp_extract("path", r"-c(\d+)\.[^/.]*$", 1).cast("long")
    earlier = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        index.groupBy("path")
        .agg(F.sum("n_tokens").alias("file_tokens"))
        .select("path", "file_tokens", part.alias("part"), piece.alias("piece"))
        .select("path", F.coalesce(F.sum("file_tokens").over(earlier), F.lit(0)).alias("file_start"))
    )
    return index.join(files, "path").withColumn("start", F.col("file_start") + F.col("tokens_before")).drop("file_start")


def _picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, offsets in zip(batch.column("content"), batch.column("offsets").to_pylist(), strict=True):
            data = memoryview(content.as_buffer())
            got = [read_frame(data, at)[:2] for at in offsets]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in got], pa.int64()), pa.array([x.astype("i4") for _, x in got], pa.list_(pa.int32()))],
                ["doc_id", "ids"],
            )


def read_records(spark: SparkSession, path: str, chosen: DataFrame | None = None) -> DataFrame:
    """Document ids and token ids of the index rows in ``chosen`` (default: all), for reads in any order."""
    chosen = read_index(spark, path) if chosen is None else chosen
    wanted = chosen.groupBy("path").agg(F.collect_list("offset").alias("offsets"))
    return _files(spark, path).join(wanted, "path").select("content", "offsets").mapInArrow(_picked, "doc_id long, ids array<int>")
