"""Latest row per key, for collapsing repeated documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per ``key``: the greatest by ``order`` (lexicographic).

    Written as ``max(struct(order..., row...))`` per key, a hash aggregate with
    a partial step, so a key with very many versions is reduced inside each
    input task; no sort of a whole key group is needed.  NULL keys form their
    own group.  ``order`` columns must be non-NULL for a total order.
    """
    rest = [c for c in df.columns if c not in key]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest]))
    picked = df.groupBy(*key).agg(best.alias("_best"))
    return picked.select(*[F.col(c) for c in key], *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)
