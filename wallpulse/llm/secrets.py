"""Secrets in texts: known shapes, and strings that pass for random.

Three known shapes are found by pattern: assignments to a name like ``password``, access
keys, and long hexadecimal strings. Other long strings of letters, digits, +, /, - and _ are put to
three tests of randomness over the alphabet of their inferred encoding: whether its symbols are
equally frequent (chi-squared), whether halves of the alphabet alternate as by chance
(runs), and whether neighbours are unrelated (serial correlation). Text written by people
fails one of them. The tests of one document are judged together by the Benjamini-Hochberg
rule, weighted by length as longer strings carry more evidence, so that of the strings
dismissed as ordinary at most a small share was random after all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.computed import computed_once

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RANDOM = r"[A-Za-z0-9+/_-]{20,}"
SHORTEST_VALUE = 6
KINDS = ("assign", "access", "hex", "random")

#: Encodings by name: pattern of a whole string, and alphabet in order. The first that fits is inferred.
ENCODINGS = {
    "hex": ("^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF"),
    "base32": ("^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base36": ("^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    "base64": (
        "^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/]+$",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    ),
    "base64url": (
        "^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9_-]+$",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    ),
}

#: Matches whose lengths are added up at once.
TOGETHER = 128


def _spans(text: Column, pattern: str, name: str) -> dict[str, Column]:
    """The texts between and inside the matches of a pattern, from which positions follow."""
    some = text.rlike(pattern)
    none = F.expr("CAST(array() AS array<string>)")
    return {
        f"{name}_gaps": F.when(some, F.split(text, pattern, -1)).otherwise(none),
        f"{name}_found": F.when(some, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none),
    }


def _sums(name: str) -> dict[str, str]:
    """SQL steps to where each match ends: sums of blocks first, so that many matches take time in proportion."""
    return {
        f"{name}_steps": f"transform({name}_found, (f, i) -> length({name}_gaps[i]) + length(f))",
        f"{name}_blocks": (
            f"transform(sequence(0, CAST(size({name}_steps) div {TOGETHER} AS int)), "
            f"k -> aggregate(slice({name}_steps, k * {TOGETHER} + 1, {TOGETHER}), 0, (t, x) -> t + x))"
        ),
        f"{name}_before": f"aggregate({name}_blocks, array(0), (m, x) -> array_append(m, element_at(m, -1) + x))",
        f"{name}_ends": (
            f"transform({name}_steps, (x, i) -> {name}_before[CAST(i div {TOGETHER} AS int)] + x + "
            f"aggregate(slice({name}_steps, CAST(i div {TOGETHER} AS int) * {TOGETHER} + 1, i % {TOGETHER}), 0, (t, y) -> t + y))"
        ),
    }


def _placed(name: str, rank: int) -> Column:
    """Start, rank of the kind, end and text of each match."""
    return F.expr(f"transform({name}_found, (f, i) -> struct({name}_ends[i] - length(f) AS a, {rank} AS rank, {name}_ends[i] AS b, f AS found))")


def _two_sided(z: str) -> str:
    """A close bound of the normal distribution's two tails beyond z."""
    return f"exp(-0.717 * abs({z}) - 0.416 * pow({z}, 2))"


def _judged(share: float) -> dict[str, str]:
    """SQL steps from ``others`` (spans of long strings) to those that pass for random."""
    code = "CASE " + " ".join(f"WHEN o.found RLIKE '{p}' THEN '{a}'" for p, a in ENCODINGS.values()) + " END"
    n, k = "size(c.codes)", "c.k"
    chi = f"({k} / {n} * aggregate(array_distinct(c.codes), 0D, (t, s) -> t + pow(size(filter(c.codes, x -> x = s)), 2)) - {n})"
    z_chi = f"((pow(greatest({chi}, 0D) / ({k} - 1), 1D / 3) - 1 + 2D / (9 * ({k} - 1))) / sqrt(2D / (9 * ({k} - 1))))"
    pairs = f"sequence(1, {n} - 1)"
    runs = f"(1 + size(filter({pairs}, i -> (2 * c.codes[i] < {k}) != (2 * c.codes[i - 1] < {k}))))"
    z_runs = f"(({runs} - 1 - ({n} - 1) / 2D) / sqrt(({n} - 1) / 4D))"
    centred = lambda i: f"(c.codes[{i}] - ({k} - 1) / 2D)"
    serial = f"aggregate({pairs}, 0D, (t, i) -> t + {centred('i')} * {centred('i - 1')})"
    z_serial = f"({serial} / (({k} * {k} - 1) / 12D) / sqrt({n} - 1))"
    least = f"least(1D, 3 * least({_two_sided(z_chi)}, {_two_sided(z_runs)}, {_two_sided(z_serial)}))"
    return {
        "coded": (
            f"transform(filter(transform(others, o -> struct(o, {code} AS alphabet)), x -> x.alphabet IS NOT NULL), x -> "
            "struct(x.o AS o, length(x.alphabet) AS k, "
            "transform(sequence(1, length(x.o.found)), i -> instr(x.alphabet, substring(x.o.found, i, 1)) - 1) AS codes))"
        ),
        "tested": f"transform(coded, c -> struct({least} AS p, {n} AS n, c.o AS o))",
        "mean_length": "aggregate(tested, 0D, (s, u) -> s + u.n) / greatest(size(tested), 1)",
        "weighed": "transform(tested, t -> struct(t.p * mean_length / t.n AS p, t.o AS o))",
        "dismissed": (
            "coalesce(array_max(transform(array_sort(transform(weighed, w -> w.p)), "
            f"(p, i) -> CASE WHEN p <= {share} * (i + 1) / size(weighed) THEN p ELSE -1D END)), -1D)"
        ),
        "random": "transform(filter(weighed, w -> w.p > dismissed), w -> w.o)",
    }


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", dismissed_share: float = 0.01) -> DataFrame:
    """``docs`` with ``secrets``: start ``a``, end ``b`` (exclusive, in code points), rank in KINDS and text of each.

    Matches of one kind don't overlap; those of different kinds may, but a random string is only
    reported where no known shape lies. An assignment needs a value of 6 characters or more. NULL and
    empty texts have none. A column ``secrets`` of ``docs`` is replaced. Each row is judged by its own text: no shuffle, repeated rows stay.
    """
    kept = docs.drop("secrets")
    body = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    steps = kept.select(F.struct("*").alias("row"), body.alias("body"))
    parts: dict[str, Column] = {}
    for name, pattern in zip(KINDS, (ASSIGN, ACCESS, HEX, RANDOM), strict=True):
        parts |= _spans(F.col("body"), pattern, name)
    steps = computed_once(steps, **parts)
    for level in zip(*[_sums(name).items() for name in KINDS], strict=True):
        steps = computed_once(steps, **{name: F.expr(step) for name, step in level})
    steps = computed_once(steps, **{f"{name}_spans": _placed(name, rank) for rank, name in enumerate(KINDS)})
    long_enough = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= SHORTEST_VALUE
    steps = computed_once(steps, known=F.concat(F.filter("assign_spans", long_enough), "access_spans", "hex_spans"))
    # Strings that are a known shape from end to end go first, as each of the rest is compared with all known spans.
    unknown = F.filter("random_spans", lambda o: ~o["found"].rlike(f"^({ACCESS}|{HEX})$"))
    steps = computed_once(steps, unknown=unknown)
    steps = computed_once(steps, others=F.expr("filter(unknown, o -> NOT exists(known, k -> k.a < o.b AND o.a < k.b))"))
    for name, step in _judged(dismissed_share).items():
        steps = computed_once(steps, **{name: F.expr(step)})
    return steps.select("row.*", F.array_sort(F.concat("known", "random")).alias("secrets"))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in the text replaced by a mark; overlapping ones by one mark."""
    found = find_secrets(docs, text_col=text_col)
    cut = (
        f"aggregate(secrets, struct('' AS done, 0 AS at), (m, s) -> CASE WHEN s.b <= m.at THEN m WHEN s.a < m.at THEN struct(m.done, s.b AS at) "
        f"ELSE struct(concat(m.done, substring({text_col}, m.at + 1, s.a - m.at), '{mark}') AS done, s.b AS at) END, "
        f"m -> concat(m.done, substring({text_col}, m.at + 1)))"
    )
    return found.withColumn(text_col, F.when(F.size("secrets") > 0, F.expr(cut)).otherwise(F.col(text_col))).drop("secrets")
