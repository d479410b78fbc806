"""The cleaned event table that reports can share, and monthly usage read from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallpulse.functions.columns import utc_day
from wallpulse.plans.quality import normalized_brand
from wallpulse.schema import KEY, KNOWN_EVENT_TYPES, POST_CLICK, POST_IMPRESSION, PRODUCT_CLICK, PRODUCT_IMPRESSION, WALL_IMPRESSION

CLEAN_COLUMNS = ["day", *KEY, "event_type", "event_time", "deliveries", "first_arrived_at"]
USAGE = {
    "wall_impressions": WALL_IMPRESSION,
    "product_impressions": PRODUCT_IMPRESSION,
    "product_clicks": PRODUCT_CLICK,
    "post_impressions": POST_IMPRESSION,
    "post_clicks": POST_CLICK,
}


def _spelled(events: DataFrame) -> DataFrame:
    return events.withColumns({c: normalized_brand(F.col(c)) for c in ("brand", "event_type")})


def _fault() -> Column:
    """Why a row can't be used, or NULL."""
    known = F.coalesce(F.col("event_type").isin(*KNOWN_EVENT_TYPES), F.lit(False))
    return F.when(F.col("event_time").isNull(), F.lit("no event time")).when(~known, F.lit("unknown event type"))


def clean_events(events: DataFrame) -> DataFrame:
    """One row per distinct event, with the number of its deliveries and the first arrival.

    Brand and event type lose outer white space and letter case; all else is compared exactly, with
    NULL equal to NULL. Rows that ``unusable_events`` has are left out, so the deliveries and those rows
    add up to the table.
    """
    usable = _spelled(events).where(_fault().isNull())
    folded = usable.groupBy(*KEY, "event_type", "event_time").agg(F.count("*").alias("deliveries"), F.min("arrived_at").alias("first_arrived_at"))
    return folded.withColumn("day", utc_day("event_time")).select(*CLEAN_COLUMNS)


def unusable_events(events: DataFrame) -> DataFrame:
    """Rows without an event time or with an unknown event type, as they came, with the ``reason``."""
    spelled = events.withColumn("_raw", F.struct(*events.columns))
    return _spelled(spelled).withColumn("reason", _fault()).where("reason is not null").select("_raw.*", "reason")


def monthly_usage(clean: DataFrame) -> DataFrame:
    """Deliveries by type per month and brand, counted for the brand that owns the wall.

    A wall belongs to the brand with most events on it (ties: the first in binary order). Events without a wall,
    or on a wall that no brand is named for, count for their own brand. ``moved_in`` counts those that carry another brand.
    """
    counts = [F.sum(F.when(F.col("event_type") == kind, F.col("deliveries")).otherwise(0)).alias(name) for name, kind in USAGE.items()]
    per_wall = clean.groupBy("wall_id", "brand", F.trunc("day", "month").alias("month")).agg(*counts)
    events = sum((F.col(name) for name in USAGE), F.lit(0))
    named = per_wall.where("wall_id is not null and brand is not null").groupBy("wall_id", "brand").agg(F.sum(events).alias("n"))
    owners = named.groupBy("wall_id").agg(F.min(F.struct(-F.col("n"), "brand")).alias("first")).select("wall_id", F.col("first.brand").alias("owner"))
    billed = per_wall.join(owners, "wall_id", "left").withColumn("owner", F.coalesce("owner", "brand"))
    moved = F.when(~F.col("owner").eqNullSafe(F.col("brand")), events).otherwise(0)
    return billed.groupBy(F.col("owner").alias("brand"), "month").agg(*[F.sum(c).alias(c) for c in USAGE], F.sum(moved).alias("moved_in"))
