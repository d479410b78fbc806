"""Quality rules of text collections, kept as a ledger of failure bits.

``rule_ledger`` measures every text once and evaluates every rule once; a rule that
fails sets its bit. What a collection keeps is then a policy: a mask of the rules that
count. A new policy, or the question what a rule costs, reads the ledger and no text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.computed import computed_once

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Rules by name; each holds for texts that fail it. The position is the rule's bit, so new rules go last.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars > 20 * n_words OR word_chars < 2 * n_words",
    "exclamations": "2 * n_exclamations > n_words",
}


def mask(*rules: str) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


BASE = mask("few_words", "repeated_words")

#: Policies by version; a published version never changes.
POLICIES: dict[int, int] = {1: BASE, 2: mask(*RULES)}


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measurements the rules use.

    n_repeat_words counts the words inside five-word windows that occur twice or more in
    the text, the first occurrence included. Each window's hash is packed with its position
    into one number, so that sorting these numbers brings equal windows together.
    """
    spaced = "body"
    for space in (r"\t", r"\n", r"\u000b", r"\u000c", r"\r"):
        spaced = f"replace({spaced}, '{space}', ' ')"
    last = f"size(words) - {WINDOW - 1}"
    window = ", ".join(f"each[i + {k - 1}]" for k in range(WINDOW))
    hashes = f"transform(sequence(1, {last}), i -> xxhash64({window}))"
    packed = "sort_array(transform(hashes, (h, i) -> shiftleft(h, bits) | (i + 1)))"
    again = "shiftright(packed[k - 1], bits)"
    repeated = (
        "transform(filter(sequence(1, size(packed)), k -> "
        f"(k > 1 AND shiftright(packed[greatest(k - 2, 0)], bits) = {again}) OR "
        f"(k < size(packed) AND shiftright(packed[least(k, size(packed) - 1)], bits) = {again})), "
        "k -> packed[k - 1] & (shiftleft(1L, bits) - 1))"
    )
    covered = (
        f"aggregate(sort_array(starts), struct(0L AS n, -{WINDOW}L AS at), "
        f"(a, s) -> struct(a.n + least({WINDOW}L, s - a.at) AS n, s AS at), a -> a.n)"
    )
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    parts = computed_once(
        docs.withColumn("body", text),
        words=F.expr(f"array_remove(split({spaced}, ' '), '')"),
        lines=F.expr(r"filter(split(body, '\n'), l -> l RLIKE '[^\\x20\\x09-\\x0D]')"),
    ).withColumn("bits", F.expr("length(bin(size(words)))"))
    parts = computed_once(parts, each=F.expr("transform(words, w -> xxhash64(w))"))
    hashed = computed_once(parts, hashes=F.expr(f"CASE WHEN {last} > 1 THEN {hashes} ELSE array() END"))
    some_again = "size(array_distinct(hashes)) < size(hashes)"
    sorted_windows = computed_once(hashed, packed=F.expr(f"CASE WHEN {some_again} THEN {packed} ELSE array() END"))
    found = computed_once(sorted_windows, starts=F.expr(f"CASE WHEN size(packed) > 1 THEN {repeated} ELSE array() END"))
    return (
        found
        .withColumns(
            {
                "n_words": F.expr("CAST(size(words) AS LONG)"),
                "word_chars": F.expr(r"CAST(length(replace(array_join(words, ''), ' ', '')) AS LONG)"),
                "n_symbols": F.expr(f"CAST(length(body) - length(translate(body, '{SYMBOLS}', '')) AS LONG)"),
                "n_lines": F.expr("CAST(size(lines) AS LONG)"),
                "n_dup_lines": F.expr("CAST(size(lines) - size(array_distinct(lines)) AS LONG)"),
                "n_repeat_words": F.expr(covered),
                "n_exclamations": F.expr("CAST(length(body) - length(replace(body, '!', '')) AS LONG)"),
            }
        )
        .drop("body", "words", "lines", "bits", "each", "hashes", "packed", "starts")
    )


def _judged(rows: DataFrame, text_col: str) -> DataFrame:
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured(rows, text_col).withColumn("failures", failures.cast("long"))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, the measurements, and ``failures`` with a bit per failed rule.

    NULL counts as empty text: no words, no lines, and few_words fails. Every row is judged
    by its own text alone, so repeated rows and NULL ids keep their rows. No shuffle.
    """
    return _judged(docs.select(F.col(id_col), F.col(text_col).alias("body_text")), "body_text").drop("body_text")


def accepted(docs: DataFrame, policy: int, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that fail none of the policy's rules, with their own columns."""
    judged = _judged(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("body_text")), "body_text")
    return judged.where(passes(policy)).select("row.*")


def passes(policy: int) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy)) == 0


def ablations(ledger: DataFrame, policies: Mapping[int, int] = POLICIES) -> DataFrame:
    """Per policy version and rule in it: rows kept, and rows kept if the rule were dropped.

    The ledger is first counted by its failure bits, of which there are few.
    """
    counts = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    trials = [
        F.struct(
            F.lit(version).alias("version"), F.lit(rule).alias("rule"), F.lit(policy).alias("mask"),
            F.lit(policy & ~(1 << k)).alias("without"),
        )
        for version, policy in policies.items()
        for k, rule in enumerate(RULES)
        if policy >> k & 1
    ]
    kept = lambda m: F.coalesce(F.sum(F.when(F.col("failures").bitwiseAND(F.col(m)) == 0, F.col("n"))), F.lit(0))
    return (
        counts.select("failures", "n", F.explode(F.array(*trials)).alias("t"))
        .select("failures", "n", "t.*")
        .groupBy("version", "rule")
        .agg(kept("mask").alias("kept"), kept("without").alias("kept_without_rule"))
    )
