"""Token counts of whole documents, with huge documents encoded in overlapping chunks.

A document longer than a chunk is encoded chunk by chunk, each chunk reaching back
over the end of the one before. Encoding is resumed at a place where both chunks
cut the text. The earlier chunk began at a true cut and saw the text behind this
place, so the cut is true; what follows a true cut never depends on what lies before
it, so the later chunk's pieces from there on are true as well. If two chunks share
no cut, the overlap is widened, and at last the chunk itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokenizer import Encoder, encoder


def spliced_pieces(enc: Encoder, text: str, chunk: int, overlap: int) -> Iterator[list[str]]:
    """The pieces of a text, found chunk by chunk; joined, they are the text."""
    at, size = 0, chunk
    while at + size < len(text):
        end, width = at + size, overlap
        left = enc.pieces(text[at:end])
        cuts = {at + n: k for k, n in enumerate(accumulate(map(len, left)), 1)}
        del cuts[end]
        common = None
        while common is None and width < size:
            begin = end - width
            later = begin
            for piece in enc.pieces(text[begin : end + overlap]):
                later += len(piece)
                if later in cuts:
                    common = later
                    break
            width *= 2
        if common is None:
            size *= 2
            continue
        yield left[: cuts[common]]
        at, size = common, chunk
    yield enc.pieces(text[at:])


def count_text(enc: Encoder, text: str | None, chunk: int, overlap: int) -> int:
    if not text:
        return 0
    if len(text) <= chunk or not enc.by_piece:
        return len(enc.encode(text)) // 4
    total = 0
    for pieces in spliced_pieces(enc, text, chunk, overlap):
        enc.learn(pieces)
        total += sum(len(enc.known[p]) for p in pieces) // 4
    return total


def _count(batches: Iterator[pa.RecordBatch], path: str, chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda text: len(model.encode(text)) if text else 0
    else:
        count = partial(count_text, encoder(path), chunk=chunk, overlap=overlap)
    for batch in batches:
        counts = [count(x.as_py()) for x in batch.column("text")]
        kept = [batch.column(k) for k in ("id", "n_bytes")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])


def token_counts(
    docs: DataFrame,
    tokenizer: str,
    limit: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = 65_536,
    overlap: int = 256,
) -> DataFrame:
    """Per row of ``docs``: id, n_bytes (UTF-8), n_tokens, and over_limit (n_tokens > limit).

    ``tokenizer`` is a tokenizers file (.json) or a sentencepiece model (.model); begin,
    end and other added tokens are not counted. NULL counts as empty text, with 0 tokens.
    Repeated rows and repeated or NULL ids each keep their row. Other columns of ``docs``
    are not read. No shuffle; a task holds one batch of texts.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(
        partial(_count, path=tokenizer, chunk=chunk, overlap=overlap), f"id {id_type}, n_bytes long, n_tokens long"
    )
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
