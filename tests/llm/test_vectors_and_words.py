"""Whitening of embeddings, and spelling variants."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from wallpulse.llm.spelling import spelling_variants, words_of
from wallpulse.llm.whitening import whiten


def test_whitening_equals_a_plain_one(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).tolist()
    rows = [(i, v, "kept") for i, v in enumerate(vectors + vectors[:40] + [vectors[0]] * 100)]
    odd = [(900, None, "a"), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "b"), (902, [float("nan")] * 6, "c"), (903, [float("inf")] * 6, "d"), (904, [1.0], "e")]
    out = whiten(spark.createDataFrame(rows + odd, "id long, v array<double>, n string"), "v").collect()
    assert sorted(r.id for r in out) == [i for i, _, _ in rows]

    x = np.unique(np.floor(np.array(vectors) * 256), axis=0)
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    for r in out:
        assert r.n == n
        assert int(r.deviation) == sum(int(n * a - s) ** 2 for a, s in zip(r.x, sums, strict=True))
        assert np.abs(r.whitened) == pytest.approx(np.abs((np.array(r.x) - sums / n) @ directions / np.sqrt(values)), abs=1e-9)
        assert r.explained == pytest.approx(values / np.cov(x.T, bias=True).trace())
        assert r.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    flat = whiten(spark.createDataFrame([(1, [0.5, 0.0]), (2, [0.5, 1.0]), (3, [0.5, 2.0])], "id long, v array<float>"), "v").collect()
    assert [[w is None for w in r.whitened] for r in flat] == [[False, True]] * 3
    single = whiten(spark.createDataFrame([(1, [0.5, 0.0])], "id long, v array<float>"), "v").first()
    assert single.whitened == [None, None] and single.deviation == 0
    empty = whiten(spark.createDataFrame([(1, None)], "id long, v array<float>"), "v")
    assert empty.count() == 0 and empty.columns == ["id", "v", "x", "n", "deviation", "whitened", "explained", "identity_error"]


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("share", [16384, 7])
def test_variants_equal_a_comparison_of_all_words(spark, share):
    random.seed(3)
    words = ["".join(random.choices("abé", k=random.randint(4, 8))) for _ in range(4000)]
    counts = {w: n for w, n in Counter(words).items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    rows = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(rows, share=share).collect()}
    assert got == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_words_are_runs_of_latin_letters(spark):
    texts = [(1, "Éclair, ÉCLAIR's x2y"), (2, None), (3, ""), (4, "Ж 12")]
    rows = words_of(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [r.word for r in rows] == ["Éclair", "Éclair", "s", "x", "y"]
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
