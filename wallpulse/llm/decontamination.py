"""Benchmark passages in documents, found by a prefix-filtered join of word windows.

A benchmark item is in a document where ten consecutive words of it are. For exact
containment it is enough to look for one word of each window, so each window is joined on
its rarest word alone (its anchor). Where a document has an anchor, the position of the
anchor in the window tells where the window would have to lie, and the words there are
compared. Neighbouring windows mostly share their anchor: the passage that they make up is
compared first, and single windows count only where it is not there as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.computed import computed_once
from .storage import new_folder, written
from .url_rules import LOWER, UPPER

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Anchors beyond this number are not broadcast; the join then shuffles both sides.
MOST_BROADCAST = 200_000


def words_of(text: Column) -> Column:
    """Runs of digits, ASCII letters in lower case and characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(F.regexp_replace(lowered, SEPARATORS, " "), " "), "")


def anchors(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Per item, anchor and stretch of words to compare: item, anchor, ``before`` (the words between the
    stretch's start and the anchor) and ``stretch``; for a single window also the passage it is part of."""
    named = computed_once(
        items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("item_text")),
        item_words=words_of(F.col("item_text")),
    ).drop("item_text").where("size(item_words) > 0").distinct()
    placed = named.select("item", "item_words", F.posexplode("item_words").alias("q", "word"))
    counts = placed.groupBy("word").agg(F.count("*").alias("n"))
    ranked = placed.join(counts, "word").groupBy("item", "item_words").agg(
        F.array_sort(F.collect_list(F.struct("q", F.struct("n", (-F.length("word")).alias("short"), "word", "q").alias("rank")))).alias("ranks")
    )
    span = f"least({window}, size(item_words))"
    windows = ranked.select(
        "item", "item_words", F.expr(span).alias("span"),
        F.explode(F.expr(
            f"transform(sequence(0, size(item_words) - {span}), s -> "
            f"struct(s AS s, array_min(transform(slice(ranks, s + 1, {span}), r -> r.rank)) AS a))"
        )).alias("w"),
    )
    passages = windows.groupBy("item", "item_words", "span", F.col("w.a.word").alias("anchor"), F.col("w.a.q").alias("q")).agg(
        F.min("w.s").alias("first"), F.max("w.s").alias("last")
    )
    whole = "slice(item_words, first + 1, last - first + span)"
    return passages.selectExpr(
        "item", "anchor", "q - first AS before", f"{whole} AS stretch", "-1 AS whole_before", "CAST(array() AS array<string>) AS whole"
    ).unionByName(
        passages.where("last > first")
        .withColumn("s", F.explode(F.sequence("first", "last")))
        .selectExpr(
            "item", "anchor", "q - s AS before", "slice(item_words, s + 1, span) AS stretch", "q - first AS whole_before", f"{whole} AS whole"
        )
    )


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs``: id, n_words, n_hit (words inside a passage), items (ids as sorted strings)
    and spans (start and end of each passage, in words).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter;
    an item without words, or NULL, has none. NULL documents have no words. Repeated rows and
    repeated or NULL ids keep their rows; items with the same id count once.
    """
    wanted = anchors(items, window, item_id_col, item_text_col).cache()
    number = wanted.count()
    # A document's end meets this entry, so that documents without passages stay.
    end = docs.sparkSession.range(1).selectExpr(
        "CAST(NULL AS string) AS item", "'' AS anchor", "0 AS before", "CAST(array() AS array<string>) AS stretch",
        "-1 AS whole_before", "CAST(array() AS array<string>) AS whole",
    )
    looked_for = wanted.unionByName(end)
    if number <= MOST_BROADCAST:
        looked_for = F.broadcast(looked_for)
    rows = computed_once(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("doc_text")),
        words=words_of(F.col("doc_text")),
    ).drop("doc_text")
    there = lambda before, words: f"(p >= {before} AND slice(words, greatest(p - {before}, 0) + 1, size({words})) = {words})"
    found = (
        rows.select("id", "text_key", "words", F.posexplode(F.array_append("words", F.lit(""))).alias("p", "anchor"))
        .join(looked_for, "anchor")
        .where(f"item IS NULL OR ({there('before', 'stretch')} AND (whole_before < 0 OR NOT {there('whole_before', 'whole')}))")
        .selectExpr(
            "id", "text_key", "item", "CASE WHEN item IS NULL THEN p END AS n_words",
            "CASE WHEN item IS NOT NULL THEN struct(p - before AS a, p - before + size(stretch) AS b) END AS hit",
        )
    )
    wider = "array_append(slice(m, 1, size(m) - 1), struct(m[size(m) - 1].a AS a, greatest(m[size(m) - 1].b, h.b) AS b))"
    merged = (
        "aggregate(array_sort(hits), CAST(array() AS array<struct<a:int,b:int>>), "
        f"(m, h) -> CASE WHEN size(m) > 0 AND m[size(m) - 1].b >= h.a THEN {wider} ELSE array_append(m, h) END)"
    )
    whole = found.groupBy("id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set("hit").alias("hits"),
        F.array_sort(F.collect_set("item")).alias("items"),
        F.count("n_words").cast("int").alias("copies"),
    )
    spans = computed_once(whole, spans=F.expr(merged))
    return spans.select(
        F.col("id").alias(id_col), "n_words",
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.b - s.a)").alias("n_hit"), "items", "spans",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of an item, with their own columns."""
    key = F.xxhash64(F.col(text_col))
    found = find_passages(docs.select(key.alias("text_id"), text_col), items, window, id_col="text_id", text_col=text_col)
    leaked = written(
        found.where("n_hit > 0").select("text_id").distinct(), new_folder(docs.sparkSession, "decontamination"), "leaked"
    )
    return docs.join(leaked, key == leaked["text_id"], "left_anti")
