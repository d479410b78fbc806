"""Encoding of whole texts with a tokenizer file, each distinct piece of text once.

A byte-pair tokenizer first cuts a text into words by a pattern and then merges
inside each word, so a word's ids never depend on its neighbours. ``Encoder``
cuts texts at places where such a pattern always cuts, encodes each piece it has
not met yet with the tokenizers library, and joins the remembered ids. The result
equals one call of the library over the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable

from tokenizers import Tokenizer

#: Letters of the Latin blocks; all of them are letters to every tokenizer pattern. The dotted
#: capital I is left out, as its lower case ends in a mark that is none.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"

#: White space to both Python's patterns and the tokenizers' ones, which disagree on U+001C to U+001F.
SPACE = r" \t\n\r\f\v"

#: Pieces from the start of a text to its end: a word with at most one space before
#: it, closing punctuation, a single line break, or anything else up to the next
#: space that a letter follows.
PIECE = re.compile(
    rf" ?[{LATIN}]+(?=[{SPACE}.,;:!?]|\Z)|[.,;:!?]+(?=[{SPACE}]|\Z)|\n(?=\S)|(?s:.+?)(?= [{LATIN}]|\Z)"
)

#: Split patterns whose words never hold a space behind another character.
WORD_PATTERNS = {
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}

#: Normalizers that change a character by itself, or white space only.
LOCAL_NORMALIZERS = {"NFC", "Lowercase", "Replace"}


def cuts_into_words(spec: dict) -> bool:
    """Whether a tokenizer file's rules allow encoding piece by piece."""
    norm = spec.get("normalizer") or {"type": "Sequence", "normalizers": []}
    steps = norm["normalizers"] if norm["type"] == "Sequence" else [norm]
    for step in steps:
        if step["type"] not in LOCAL_NORMALIZERS:
            return False
        if step["type"] == "Replace" and (step["pattern"], step["content"]) != ({"Regex": "\\s+"}, " "):
            return False
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in spec["added_tokens"]):
        return False
    pre = spec.get("pre_tokenizer") or {}
    if pre.get("type") == "ByteLevel":
        return bool(pre.get("use_regex")) and not pre.get("add_prefix_space")
    if pre.get("type") != "Sequence" or len(pre["pretokenizers"]) != 2:
        return False
    split, level = pre["pretokenizers"]
    return (
        split["type"] == "Split"
        and split["pattern"].get("Regex") in WORD_PATTERNS
        and level["type"] == "ByteLevel"
        and not level["use_regex"]
        and not level["add_prefix_space"]
    )


class Encoder:
    """Ids of whole texts, without begin, end or other added tokens.

    ``remembered`` bounds the pieces kept in memory; when it is reached the memory
    starts afresh, which costs time but never changes a result.
    """

    def __init__(self, path: str, remembered: int = 1_000_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            self.by_piece = cuts_into_words(json.load(f))
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        return PIECE.findall(text) if self.by_piece else [text]

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode the pieces not met yet."""
        new = list(set(pieces).difference(self.known))
        if not new:
            return
        if not self.by_piece or len(self.known) + len(new) > self.remembered:
            self.known = {}
            new = list(set(pieces))
        for piece, got in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[piece] = array("I", got.ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for no text."""
        if not text:
            return b""
        pieces = self.pieces(text)
        self.learn(pieces)
        return b"".join(map(self.known.__getitem__, pieces))


_ENCODERS: dict[str, Encoder] = {}


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> Encoder:
    """This process's encoder of a tokenizer file, loaded once.

    Spark already runs one Python process per core, so the library's own threads stay off.
    """
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
