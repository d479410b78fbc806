"""Token counts, records and packing against the tokenizer library itself."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wallpulse.llm import packing, token_counts, token_records
from wallpulse.llm.tokenizer import encoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = [
    None, "", " ", "a", "It's  a\n\n test.\r\n", "tab\tand\u00a0space", "Straße öffnen, ça va?", "x<|endoftext|>y", "日本語 text 𝒳",
    "e\u0301 e \u0301", "'.\x1c a!\x1d\x1e x\x1f", "word " * 3000, "z" * 5000,
]
PIECES = st.sampled_from([" ", "  ", "\n", "\t", ".", ",", "'s", "'", "The", "end", "É", "ß", "İ", "7", "42", "\u0301", "\u00a0", "\x1c", "日", "<|endoftext|>", "-"])


def plain_ids(file: str, text: str | None) -> list[int]:
    return encoder(tokenizer_file(file)).tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, "a", "x"), (3, "a", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


@settings(max_examples=300, deadline=None)
@given(st.lists(PIECES, max_size=25).map("".join))
def test_pieces_encode_like_the_whole_text(text):
    for file in FILES:
        assert np.frombuffer(encoder(tokenizer_file(file)).encode(text), "<u4").tolist() == plain_ids(file, text)


@settings(max_examples=200, deadline=None)
@given(st.lists(PIECES, max_size=60).map("".join), st.integers(4, 30), st.integers(1, 4))
def test_chunks_splice_to_the_whole_count(text, chunk, overlap):
    enc = encoder(tokenizer_file(FILES[0]))
    assert token_counts.count_text(enc, text, chunk, overlap) == len(plain_ids(FILES[0], text))


def test_counts(docs):
    out = token_counts.token_counts(docs, tokenizer_file(FILES[0]), limit=1024, chunk=1000, overlap=16).collect()
    want = sorted((len((r.text or "").encode()), len(plain_ids(FILES[0], r.text))) for r in docs.collect())
    assert sorted((r.n_bytes, r.n_tokens) for r in out) == want
    assert all(r.over_limit == (r.n_tokens > 1024) for r in out)


def test_records_come_back_in_order(spark, docs, scratch_dir):
    token_records.write_records(docs, scratch_dir, tokenizer_file(FILES[0]), end_id=2, records_per_file=4)
    token_records.write_index(spark, scratch_dir)
    index = token_records.read_index(spark, scratch_dir).orderBy("start").collect()
    ids = {r.doc_id: [*plain_ids(FILES[0], r.text), 2] for r in docs.collect()}
    assert [r.doc_id for r in index] == [None, 0, 1, 2, 3, 3, 3, *range(4, len(TEXTS))]
    start = 0
    for r in index:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]), crc(ids[r.doc_id]))
        start += r.n_tokens
    some = token_records.read_index(spark, scratch_dir).where("doc_id IN (4, 9)")
    assert {r.doc_id: r.ids for r in token_records.read_records(spark, scratch_dir, some).collect()} == {k: ids[k] for k in (4, 9)}


def test_damaged_record_is_noticed():
    record = bytearray(token_records.frame(7, np.array([1, 2], "<u4").tobytes(), 2) + b"\n")
    assert token_records.read_frame(bytes(record), 0)[1].tolist() == [1, 2]
    record[12] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_records.read_frame(bytes(record), 0)


@pytest.mark.parametrize("block", [50, 1_000_000])
def test_every_token_is_packed_once(docs, block):
    rows = packing.pack_documents(docs.where("doc_id IS NULL OR doc_id <> 3"), tokenizer_file(FILES[1]), 2, size=64, block=block).collect()
    texts = {r.doc_id: [*plain_ids(FILES[1], r.text), 2] for r in docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids == texts[r.doc_id][r.start : r.start + r.length] and r.ids_crc32 == crc(r.ids)
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, found in pieces.items():
        assert sum(n for _, n in found) == len(texts[doc])
    for group in [*pieces.values(), *sequences.values()]:
        end = 0
        for start, length in sorted(group):
            assert start == end
            end += length
    lengths = [sum(n for _, n in s) for s in sequences.values()]
    assert all(n & (n - 1) == 0 and n <= 64 for n in lengths)


def test_related_documents_share_a_sequence():
    packer = packing.Packer(10, 0, 8)
    related, other = np.arange(5, dtype="<u4"), np.arange(100, 105, dtype="<u4")
    packer.pack([("a", related), ("x", other), ("y", other), ("b", related)])
    assert [(r[0], r[5]) for r in packer.rows] == [("a", 0), ("b", 0), ("x", 1), ("y", 1)]


def test_empty_tables(spark, scratch_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.token_counts(none, tokenizer_file(FILES[0]), 10).count() == 0
    assert packing.pack_documents(none, tokenizer_file(FILES[0]), 2).count() == 0
    token_records.write_records(none, scratch_dir, tokenizer_file(FILES[0]), 2)
    token_records.write_index(spark, scratch_dir)
    assert token_records.read_index(spark, scratch_dir).count() == 0
