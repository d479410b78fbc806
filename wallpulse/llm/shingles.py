"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: White space between words: space and the characters from tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII letters in lower case, every other byte as it is.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over all bits of the output, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of a base modulo 2**64, as many as the longest text so far needed."""

    def __init__(self, base: np.uint64) -> None:
        self.base, self.known = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if n > len(self.known):
            steps = np.full(max(n, 1 << 20), self.base, np.uint64)
            steps[0] = 1
            self.known = np.cumprod(steps, dtype=np.uint64)
        return self.known[:n]


UP, DOWN = Powers(BASE), Powers(INVERSE)


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Per UTF-8 text, the sorted distinct hashes of its shingles of so many words.

    A text of fewer words is one shingle; one without words has none.
    """
    if not texts:
        return
    ends = np.cumsum([len(t) + 1 for t in texts])
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = SPACES[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))  # starts and ends of words in turn
    start, end = edge[::2], edge[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum((LOWER[data] + np.uint64(1)) * UP.upto(len(data)), dtype=np.uint64)])
    word = mix((sums[end] - sums[start]) * DOWN.upto(len(data))[start] + (end - start).astype(np.uint64))
    n = max(0, len(word) - words + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(words):
        rolled = rolled * BASE + word[k : k + n]
    rolled = mix(rolled)
    bounds = np.concatenate([[0], np.searchsorted(start, ends)])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= words:
            yield np.unique(rolled[a : b - words + 1])
        elif b > a:
            short = np.zeros(1, np.uint64)
            for w in word[a:b]:
                short = short * BASE + w
            yield mix(short + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


def text_groups(column: pa.Array, most: int = 2_000_000) -> Iterator[list[bytes]]:
    """The column's texts as UTF-8 in groups of about so many bytes; NULL as empty."""
    group, size = [], 0
    for value in column.cast(pa.large_binary()):
        text = value.as_py() or b""
        group.append(text)
        size += len(text)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group
