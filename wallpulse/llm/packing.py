"""Packing of documents into training sequences, each filled with related documents.

Every task is a shard: it encodes its own documents, builds a BM25 inverted index over
a bounded block of them, and fills one window after another. A window starts with an
unused document (or the rest of the one that was cut last), which is searched for in
the index; its best unused neighbours fill the window greedily, and the last one is cut
at the window's end. So all windows are full, whatever the documents' lengths. What a
task has left at its end is split into sequences whose lengths are powers of two, which
need no padding either. Nothing is shuffled and no task holds more than a block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokenizer import encoder

K1, B = 1.2, 0.75


class LexicalIndex:
    """BM25 postings of a block of documents, given as arrays of token ids."""

    def __init__(self, docs: list[np.ndarray], query_terms: int) -> None:
        self.query_terms = query_terms
        self.used = np.zeros(len(docs), bool)
        owner = np.repeat(np.arange(len(docs), dtype=np.int64), [len(x) for x in docs])
        pairs, tf = np.unique(np.concatenate(docs).astype(np.int64) | (owner << 32), return_counts=True)
        doc, term = pairs >> 32, pairs & 0xFFFFFFFF
        lengths = np.array([len(x) for x in docs], float)
        df = np.bincount(term)
        idf = np.log1p((len(docs) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[doc] / lengths.mean()))
        weight[df[term] < 2] = 0  # a term of one document finds no neighbour
        self.first = np.searchsorted(doc, np.arange(len(docs) + 1))
        self.term, self.weight = term, weight
        by_term = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[by_term], weight[by_term]
        self.ends = np.concatenate([[0], np.cumsum(df)])

    def neighbours(self, seed: int) -> list[int]:
        """Unused documents that share the seed's heaviest terms, best first, ties by position."""
        a, b = self.first[seed], self.first[seed + 1]
        top = self.term[a:b][np.argsort(-self.weight[a:b], kind="stable")[: self.query_terms]]
        spans = [slice(self.ends[t], self.ends[t + 1]) for t in top.tolist()]
        found = np.concatenate([self.docs[s] for s in spans])
        docs, at = np.unique(found, return_inverse=True)
        score = np.bincount(at, np.concatenate([self.weights[s] for s in spans]))
        keep = (score > 0) & ~self.used[docs]
        docs, score = docs[keep], score[keep]
        return docs[np.argsort(-score, kind="stable")].tolist()


class Packer:
    """Fills windows and keeps the pieces of the open one until it is full."""

    def __init__(self, size: int, first_id: int, query_terms: int) -> None:
        self.size, self.sequence, self.query_terms = size, first_id, query_terms
        self.open: list[tuple] = []
        self.room = size
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, self.sequence, offset, ids))
            offset += len(ids)
        self.sequence += 1

    def place(self, doc_id: object, ids: np.ndarray, start: int = 0) -> int:
        """Put as much of a document from ``start`` on as fits into the open window; the new start."""
        end = min(len(ids), start + self.room)
        self.open.append((doc_id, start, ids[start:end], len(ids)))
        self.room -= end - start
        if not self.room:
            self.close(self.open)
            self.open, self.room = [], self.size
        return end

    def pack(self, docs: list[tuple[object, np.ndarray]]) -> None:
        index = LexicalIndex([ids for _, ids in docs], self.query_terms)
        waiting = iter(range(len(docs)))
        related: Iterator[int] = iter(())
        while True:
            k, seed = next((k for k in related if not index.used[k]), None), False
            if k is None:
                k, seed = next((k for k in waiting if not index.used[k]), None), True
            if k is None:
                return
            index.used[k] = True
            doc_id, ids = docs[k]
            end, window = 0, self.sequence
            while end < len(ids):
                end = self.place(doc_id, ids, end)
            if seed or window != self.sequence:
                related = iter(index.neighbours(k) if self.open else ())

    def finish(self) -> None:
        """Split the open window into sequences whose lengths are powers of two."""
        left = self.size - self.room
        pieces = self.open[::-1]
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            taken = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                taken.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    pieces.append((doc_id, start + room, ids[room:], total))
                room -= len(taken[-1][2])
            self.close(taken)
        self.open, self.room = [], self.size

    def take(self, with_ids: bool) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * 8
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
        if with_ids:
            arrays, names = [*arrays, pa.array([x.astype("i4") for x in columns[7]], pa.list_(pa.int32()))], [*names, "ids"]
        self.rows = []
        return pa.RecordBatch.from_arrays(arrays, names)


def _pack(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int, size: int, block: int, query_terms: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    enc, end = encoder(path), np.array([end_id], "<u4").tobytes()
    packer = Packer(size, TaskContext.get().partitionId() << 40, query_terms)
    docs, tokens = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            ids = np.frombuffer(enc.encode(text.as_py()) + end, "<u4")
            docs.append((doc_id, ids))
            tokens += len(ids)
            if tokens >= block:
                packer.pack(docs)
                docs, tokens = [], 0
                yield packer.take(with_ids)
    if docs:
        packer.pack(docs)
    packer.finish()
    yield packer.take(with_ids)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, id_col: str = "doc_id", text_col: str = "text",
    block: int = 2_000_000, query_terms: int = 16, with_ids: bool = True,
) -> DataFrame:
    """Sequences of at most ``size`` (a power of two) tokens, as one row per piece of a document.

    Columns: doc_id, start (the document's ids before the piece), length, ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset (in the
    sequence, without gaps from 0), and with ``with_ids`` the ids. Each document's ids, closed by
    ``end_id``, lie in exactly one piece each. NULL text counts as empty: ``end_id`` alone. Repeated
    rows and repeated or NULL ids are packed like any other row; an empty table gives no row.
    ``block``: tokens that are indexed together; ``query_terms``: heaviest terms of a seed
    that are searched for.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pack = partial(_pack, path=tokenizer, end_id=end_id, size=size, block=block, query_terms=query_terms, with_ids=with_ids)
    return rows.mapInArrow(pack, schema + ", ids array<int>" * with_ids)
