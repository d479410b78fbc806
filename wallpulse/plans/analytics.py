"""Daily analytics over the event table: summaries, series, rankings and sketches.

Days are UTC calendar days of the event time (the jobs pin the session zone
to UTC).  Text is compared exactly and NULL is an ordinary group value unless
a report says otherwise.  Series that compare a day (or week) with the one
before are built by unioning each count with a copy shifted forward and
aggregating once, so no self-join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallpulse.functions.columns import (
    as_date,
    filed_for_text_day,
    local_day,
    percent_change,
    safe_ratio,
    text_day,
    utc_day,
)
from wallpulse.operators.aggregates import type_counts
from wallpulse.operators.computed import computed_once
from wallpulse.operators.filters import filed_between, happened_between, of_type, on_days, with_event_time
from wallpulse.operators.windows import tumble, window_bounds
from wallpulse.schema import (
    KEY,
    POST_CLICK,
    POST_IMPRESSION,
    PRODUCT_CLICK,
    PRODUCT_IMPRESSION,
    WALL_IMPRESSION,
)

FIVE_TYPES = {
    "wall_impressions": WALL_IMPRESSION,
    "product_impressions": PRODUCT_IMPRESSION,
    "product_clicks": PRODUCT_CLICK,
    "post_impressions": POST_IMPRESSION,
    "post_clicks": POST_CLICK,
}


def _daily(events: DataFrame) -> DataFrame:
    return with_event_time(events).withColumn("day", utc_day("event_time"))


def daily_type_summary(events: DataFrame, by: str) -> DataFrame:
    """Per ``by`` and UTC day: counts of the five known types, product CTR and engagement rate."""
    rows = of_type(_daily(events), *FIVE_TYPES.values())
    out = rows.groupBy(by, "day").agg(*type_counts(FIVE_TYPES))
    return out.select(
        by,
        "day",
        *FIVE_TYPES.keys(),
        safe_ratio("product_clicks", "product_impressions").alias("product_ctr"),
        safe_ratio("post_clicks", "post_impressions").alias("engagement_rate"),
    )


def brand_daily_summary(events: DataFrame) -> DataFrame:
    """Per brand and UTC day: the five type counts, product CTR and engagement rate."""
    return daily_type_summary(events, "brand")


def campaign_daily_summary(events: DataFrame) -> DataFrame:
    """Per campaign and UTC day: the five type counts, product CTR and engagement rate."""
    return daily_type_summary(events, "campaign_id")


def wallgroup_daily_summary(events: DataFrame) -> DataFrame:
    """Per wall group and UTC day: the five type counts, product CTR and engagement rate.

    Wall groups bundle walls across a brand's site; this is the grain at
    which wall placements are compared.
    """
    return daily_type_summary(events, "wallgroup_id")


def wall_funnel_daily(events: DataFrame) -> DataFrame:
    """Per wall and UTC day: wall impression -> product impression -> product click, with step rates."""
    steps = {
        "wall_impressions": WALL_IMPRESSION,
        "product_impressions": PRODUCT_IMPRESSION,
        "product_clicks": PRODUCT_CLICK,
    }
    rows = of_type(_daily(events).where(F.col("wall_id").isNotNull()), *steps.values())
    out = rows.groupBy("wall_id", "day").agg(*type_counts(steps))
    return out.select(
        "wall_id",
        "day",
        *steps.keys(),
        safe_ratio("product_impressions", "wall_impressions").alias("product_view_rate"),
        safe_ratio("product_clicks", "product_impressions").alias("ctr"),
    )


def wall_funnel_weekly(events: DataFrame) -> DataFrame:
    """Per wall group and ISO week (its Monday, UTC): the funnel of ``wall_funnel_daily`` without daily noise."""
    steps = {k: FIVE_TYPES[k] for k in ("wall_impressions", "product_impressions", "product_clicks")}
    rows = of_type(with_event_time(events).where(F.col("wallgroup_id").isNotNull()), *steps.values())
    out = rows.groupBy("wallgroup_id", F.to_date(F.date_trunc("week", "event_time")).alias("week")).agg(*type_counts(steps))
    return out.select(
        "wallgroup_id", "week", *steps,
        safe_ratio("product_impressions", "wall_impressions").alias("product_view_rate"),
        safe_ratio("product_clicks", "product_impressions").alias("ctr"),
    )


def brand_ctr_vs_previous_week(events: DataFrame, days: int = 7) -> DataFrame:
    """Product CTR per brand and UTC day beside the same brand's ``days`` days earlier.

    Daily counts first, then a range window over day numbers, so a missing day counts as zero.
    """
    counts = {"clicks": PRODUCT_CLICK, "impressions": PRODUCT_IMPRESSION}
    daily = of_type(_daily(events), *counts.values()).groupBy("brand", "day").agg(*type_counts(counts))
    earlier = Window.partitionBy("brand").orderBy(F.unix_date("day")).rangeBetween(-days, -days)
    out = daily.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"previous_{c}") for c in counts])
    return out.select(
        "brand", "day", "clicks", "impressions", safe_ratio("clicks", "impressions").alias("ctr"),
        "previous_clicks", "previous_impressions", safe_ratio("previous_clicks", "previous_impressions").alias("previous_ctr"),
    )


def engagement_by_hour_of_week(events: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """Post clicks over impressions per brand, weekday (1 is Monday) and hour on the clock of ``tz``."""
    counts = {"clicks": POST_CLICK, "impressions": POST_IMPRESSION}
    local = F.from_utc_timestamp("event_time", tz)
    rows = of_type(with_event_time(events), *counts.values())
    out = rows.groupBy("brand", (F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour")).agg(*type_counts(counts))
    return out.withColumn("rate", safe_ratio("clicks", "impressions"))


def attribute_product_clicks(events: DataFrame) -> DataFrame:
    """Each instant with product clicks beside the latest product impression of the same KEY up to then.

    An impression that only an earlier day has is found in two steps, so that a KEY with very
    many events is spread over its days: within the day by order, and before it by the last
    impression of each earlier day.
    """
    counts = {"clicks": PRODUCT_CLICK, "impressions": PRODUCT_IMPRESSION}
    instants = of_type(_daily(events), *counts.values()).groupBy(*KEY, "day", "event_time").agg(*type_counts(counts))
    shown = F.when(F.col("impressions") > 0, F.col("event_time"))
    today = Window.partitionBy(*KEY, "day").orderBy("event_time")
    earlier = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = instants.groupBy(*KEY, "day").agg(F.max(shown).alias("_last")).select(
        *[F.col(c).alias(f"_{c}") for c in (*KEY, "day")], F.max("_last").over(earlier).alias("_before")
    )
    clicks = instants.withColumn("_today", F.max(shown).over(today)).where(F.col("clicks") > 0)
    same = F.lit(True)
    for c in (*KEY, "day"):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    found = clicks.join(days, same, "left").withColumn("impression_time", F.coalesce("_today", "_before"))
    delay = (F.unix_micros("event_time") - F.unix_micros("impression_time")) / 1e6
    return found.select(*KEY, F.col("event_time").alias("click_time"), "clicks", "impression_time", delay.alias("delay_seconds"))


def wall_outages(events: DataFrame, hours: int = 24) -> DataFrame:
    """Stretches of more than ``hours`` hours in which a wall had no event, with those still going on.

    A silence so long spans the end of an hour, so the first and last event of each wall and
    hour are enough: the hours of a wall are put in order, not its events.
    """
    rows = with_event_time(events).where(F.col("wall_id").isNotNull())
    active = rows.groupBy("wall_id", F.date_trunc("hour", "event_time").alias("_hour")).agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("silent_from")
    )
    following = F.lead("_first").over(Window.partitionBy("wall_id").orderBy("_hour"))
    end = F.coalesce("silent_until", rows.select(F.max("event_time")).scalar())
    length = (F.unix_micros(end) - F.unix_micros("silent_from")) / 3.6e9
    silences = active.select("wall_id", "silent_from", following.alias("silent_until")).withColumn("hours", length)
    return silences.where(F.col("hours") > hours)


# grouping_id() of rollup(day, brand, wallgroup_id, wall_id, campaign_id) for the
# four grains kept: prefixes of length 2, 3, 4 and 5.
_ROLLUP_GRAIN = {7: 1, 3: 2, 1: 3, 0: 4}


def impressions_rollup(events: DataFrame) -> DataFrame:
    """Daily wall impressions at four grains, from brand down to the full KEY.

    The finest grain is aggregated first; the coarser grains roll up from
    that small result.  ``grouping_id`` tells a rolled-up column from a NULL
    key value.
    """
    rows = of_type(_daily(events), WALL_IMPRESSION)
    dims = ["day", "brand", "wallgroup_id", "wall_id", "campaign_id"]
    fine = rows.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"))
    rolled = fine.rollup(*dims).agg(F.sum("n").alias("impressions"), F.grouping_id().alias("_gid"))
    grain = F.create_map(*[F.lit(x) for kv in _ROLLUP_GRAIN.items() for x in kv])[F.col("_gid")]
    out = rolled.where(F.col("_gid").isin(*_ROLLUP_GRAIN)).withColumn("grain", grain.cast("int"))
    return out.select("grain", "day", "brand", "wallgroup_id", "wall_id", "campaign_id", "impressions")


def top_walls_per_brand(events: DataFrame, day: dt.date | str, k: int = 10) -> DataFrame:
    """The ``k`` walls with most wall impressions per brand on a UTC day.

    Ties go to the smaller wall id.  The rank filter lets Spark apply a
    per-task group limit before the shuffle, so only ``k`` walls per brand
    and task travel.
    """
    d = as_date(day)
    start = F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp")
    end = F.lit(f"{(d + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp")
    rows = of_type(events, WALL_IMPRESSION).where(
        F.col("brand").isNotNull()
        & F.col("wall_id").isNotNull()
        & (F.col("event_time") >= start)
        & (F.col("event_time") < end)
    )
    counts = rows.groupBy("brand", "wall_id").agg(F.count(F.lit(1)).alias("impressions"))
    w = Window.partitionBy("brand").orderBy(F.col("impressions").desc(), F.col("wall_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("brand", F.col("rank").cast("int"), "wall_id", "impressions")


def ctr_rolling_7_day(events: DataFrame, days: int = 7) -> DataFrame:
    """Trailing product CTR over ``days`` calendar days, per KEY and active day.

    Daily counts first (one row per KEY and day), then a range window over
    day numbers, so calendar gaps count as zero days.
    """
    rows = of_type(_daily(events), PRODUCT_CLICK, PRODUCT_IMPRESSION)
    daily = rows.groupBy(*KEY, "day").agg(*type_counts({"clicks": PRODUCT_CLICK, "impressions": PRODUCT_IMPRESSION}))
    w = Window.partitionBy(*KEY).orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    out = daily.select(
        *KEY,
        "day",
        F.sum("clicks").over(w).alias("clicks_7d"),
        F.sum("impressions").over(w).alias("impressions_7d"),
    )
    return out.withColumn("ctr_7d", safe_ratio("clicks_7d", "impressions_7d"))


def _with_previous(counts: DataFrame, by: list[str], period: str, step_days: int, value: str) -> DataFrame:
    """Per ``by`` and period: ``value`` and the previous period's ``value`` (0 if none)."""
    current = counts.select(*by, period, F.col(value).alias("_cur"), F.lit(0).cast("bigint").alias("_prev"))
    shifted = counts.select(
        *by,
        F.date_add(F.col(period), step_days).alias(period),
        F.lit(0).cast("bigint").alias("_cur"),
        F.col(value).alias("_prev"),
    )
    both = current.unionByName(shifted)
    return both.groupBy(*by, period).agg(F.sum("_cur").alias("current"), F.sum("_prev").alias("previous"))


def impressions_week_over_week(events: DataFrame, first_week: dt.date | str, last_week: dt.date | str) -> DataFrame:
    """Weekly wall impressions per KEY beside the week before, for ISO weeks in a range.

    ``week`` is the Monday starting the UTC ISO week.  A KEY gets a row for a
    week when it has impressions in that week or the one before.
    """
    first, last = as_date(first_week), as_date(last_week)
    rows = happened_between(of_type(events, WALL_IMPRESSION), first - dt.timedelta(days=7), last + dt.timedelta(days=6))
    weekly = rows.groupBy(*KEY, F.to_date(F.date_trunc("week", "event_time")).alias("week")).agg(
        F.count(F.lit(1)).alias("n")
    )
    out = _with_previous(weekly, list(KEY), "week", 7, "n")
    out = out.where(F.col("week").between(F.lit(first), F.lit(last)))
    return out.select(
        *KEY,
        "week",
        F.col("current").alias("impressions"),
        "previous",
        percent_change("previous", "current").alias("percent_change"),
    )


def report_days(events: DataFrame, margin_hours: int = 1) -> DataFrame:
    """Add ``report_day``: the one day whose daily report reads the row, or NULL.

    A row belongs to day X when its text time lies between ``'X'`` and
    ``'X 24:00:00'`` and it was filed in a folder of X or within
    ``margin_hours`` of it.  Text ranges of different days are disjoint, so
    every day's report is computed from one pass over the table.
    """
    with_cand = computed_once(events, _cand=text_day("presto_ts"))
    day = F.when(filed_for_text_day("source_file", "_cand", margin_hours), F.col("_cand"))
    return computed_once(with_cand, report_day=day).drop("_cand")


def wall_change_daily_series(
    events: DataFrame, first_day: dt.date | str, last_day: dt.date | str, margin_hours: int = 1
) -> DataFrame:
    """Day-over-day percent change of wall impressions per KEY, for every day in a range.

    Each day's rows follow that day's own folder scan and day filter.
    """
    first, last = as_date(first_day), as_date(last_day)
    before = first - dt.timedelta(days=1)
    near = filed_between(on_days(of_type(events, WALL_IMPRESSION), before, last), before, last, margin_hours)
    rows = report_days(near, margin_hours).where(F.col("report_day").between(F.lit(before), F.lit(last)))
    daily = rows.groupBy(*KEY, F.col("report_day").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    out = _with_previous(daily, list(KEY), "day", 1, "n").where(F.col("day").between(F.lit(first), F.lit(last)))
    return out.select(
        "day", *KEY, "previous", "current", percent_change("previous", "current").alias("percent_change")
    )


def impression_share_by_wall(events: DataFrame) -> DataFrame:
    """Each wall's share of its brand's wall impressions per UTC day.

    The brand-day totals are a small aggregate joined back; with adaptive
    execution they are broadcast once their measured size is known to fit.
    """
    rows = of_type(_daily(events), WALL_IMPRESSION).where(F.col("brand").isNotNull() & F.col("wall_id").isNotNull())
    per_wall = rows.groupBy("brand", "day", "wall_id").agg(F.count(F.lit(1)).alias("impressions"))
    totals = per_wall.groupBy("brand", "day").agg(F.sum("impressions").alias("_total"))
    out = per_wall.join(totals, ["brand", "day"], "inner")
    return out.select("brand", "day", "wall_id", "impressions", (F.col("impressions") / F.col("_total")).alias("share"))


def window_global_daily(events: DataFrame) -> DataFrame:
    """All events per UTC day window, any type, no key."""
    out = with_event_time(events).groupBy(tumble("event_time", "1 day").alias("window")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return window_bounds(out).select("window_start", "window_end", "events")


def window_local_day(events: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """Wall impressions per KEY and local calendar day in zone ``tz``."""
    rows = with_event_time(of_type(events, WALL_IMPRESSION))
    return rows.groupBy(*KEY, local_day("event_time", tz).alias("local_day")).agg(
        F.count(F.lit(1)).alias("impressions")
    )


def campaign_activity_span(events: DataFrame) -> DataFrame:
    """Per campaign: first and last event, active days, events and distinct brands."""
    rows = events.where(F.col("campaign_id").isNotNull())
    return rows.groupBy("campaign_id").agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct(utc_day("event_time")).alias("active_days"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("brand").alias("brands"),
    )


def new_walls_per_day(events: DataFrame) -> DataFrame:
    """Walls seen for the first time on each UTC day, and their events that day.

    Per wall and day first, then per wall the first day and its count
    (``min_by``), then per first day: two aggregations, no join.
    """
    rows = _daily(events).where(F.col("wall_id").isNotNull())
    per_day = rows.groupBy("wall_id", "day").agg(F.count(F.lit(1)).alias("n"))
    first = per_day.groupBy("wall_id").agg(F.min("day").alias("day"), F.min_by("n", "day").alias("n"))
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("new_walls"), F.sum("n").alias("new_wall_events"))


def arrival_lag_percentiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of arrival lag per brand and arrival day.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot brand
    is summarised inside each task; ``accuracy`` 10000 bounds the rank error
    at 1/10000 of the group size.
    """
    rows = with_event_time(events)
    lag = (F.unix_millis("arrived_at") - F.unix_millis("event_time")).cast("double") / 1000.0
    pct = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy("brand", utc_day("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), pct.alias("_p")
    )
    return out.select(
        "brand",
        "day",
        "events",
        F.col("_p")[0].alias("p50_lag_seconds"),
        F.col("_p")[1].alias("p95_lag_seconds"),
        F.col("_p")[2].alias("p99_lag_seconds"),
    )


def heavy_hitter_walls(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Walls taking at least ``share`` of all wall impressions, with their counts.

    Counts are exact (a partial hash aggregate per wall), which is within any
    approximate error bound; the total is a scalar subquery.
    """
    rows = of_type(events, WALL_IMPRESSION).where(F.col("wall_id").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("wall_id").agg(F.count(F.lit(1)).alias("estimated_impressions"))
    return counts.where(F.col("estimated_impressions") >= F.lit(share) * total)


def distinct_walls_per_brand(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct walls per brand and UTC day (HyperLogLog++)."""
    rows = _daily(events).where(F.col("brand").isNotNull() & F.col("wall_id").isNotNull())
    return rows.groupBy("brand", "day").agg(F.approx_count_distinct("wall_id", rsd).alias("walls_estimate"))


def daily_wall_counts(events: DataFrame) -> DataFrame:
    """``c(w, d)``: wall impressions per wall and UTC day (only days with impressions)."""
    rows = of_type(_daily(events), WALL_IMPRESSION).where(F.col("wall_id").isNotNull())
    return rows.groupBy("wall_id", "day").agg(F.count(F.lit(1)).alias("c"))


def impression_anomalies(
    events: DataFrame, first_day: dt.date | str, last_day: dt.date | str, history: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Wall-days whose impressions lie ``threshold`` or more standard deviations from the prior days.

    Mean and population deviation cover the ``history`` days before, zeros
    included.  Each daily count is copied forward to the ``history`` days it
    is history for, and one aggregation gives every (wall, day) its sum and
    sum of squares; days with no history have zero deviation and never flag,
    so no dense wall x day grid is built.  The flag test runs on exact
    integers.
    """
    first, last = as_date(first_day), as_date(last_day)
    daily = daily_wall_counts(happened_between(events, first - dt.timedelta(days=history), last))
    own = daily.select("wall_id", "day", F.col("c").alias("cur"), F.lit(0).cast("bigint").alias("c1"), F.lit(0).cast("bigint").alias("c2"))
    ahead = daily.select(
        "wall_id",
        "day",
        F.explode(F.sequence(F.lit(1), F.lit(history))).alias("_k"),
        "c",
    ).select(
        "wall_id",
        F.date_add("day", F.col("_k")).alias("day"),
        F.lit(0).cast("bigint").alias("cur"),
        F.col("c").alias("c1"),
        (F.col("c") * F.col("c")).alias("c2"),
    )
    both = own.unionByName(ahead).where(F.col("day").between(F.lit(first), F.lit(last)))
    g = both.groupBy("wall_id", "day").agg(F.sum("cur").alias("c"), F.sum("c1").alias("s"), F.sum("c2").alias("q"))
    n = F.lit(history).cast("decimal(38,0)")
    s, q, c = (F.col(x).cast("decimal(38,0)") for x in ("s", "q", "c"))
    var_num = n * q - s * s  # history**2 * variance
    dev_num = n * c - s  # history * (c - mean)
    flagged = g.where((var_num > 0) & (dev_num * dev_num >= F.lit(threshold * threshold) * var_num))
    mean = F.col("s").cast("double") / history
    std = F.sqrt(var_num.cast("double")) / history
    return flagged.select(
        "wall_id",
        "day",
        F.col("c").alias("impressions"),
        mean.alias("mean_7d"),
        std.alias("std_7d"),
        ((F.col("c") - mean) / std).alias("z"),
    )


def impressions_forecast(
    events: DataFrame, day: dt.date | str, history: int = 14, min_active: int = 7, recent: int = 7
) -> DataFrame:
    """Forecast each established wall's wall impressions for ``day``.

    A wall is established when it had impressions on at least ``min_active``
    of the ``history`` days before ``day``.  The forecast is the mean of the
    last ``recent`` days moved along the wall's least-squares trend over the
    ``history`` days by one day, never below zero: a damped trend that follows
    growing and shrinking walls without chasing one-day spikes.  Only counts
    of days before ``day`` are used.

    Mean and slope need only sums over days with impressions (days without
    count zero), so no dense wall x day grid is built.
    """
    target = as_date(day)
    daily = daily_wall_counts(happened_between(events, target - dt.timedelta(days=history), target - dt.timedelta(days=1)))
    age = F.datediff(F.lit(target), F.col("day"))  # 1 .. history
    per_wall = daily.groupBy("wall_id").agg(
        F.count(F.lit(1)).alias("active"),
        F.sum("c").alias("sy"),
        F.sum(age * F.col("c")).alias("sxy"),
        F.sum(F.when(age <= recent, F.col("c")).otherwise(0)).alias("recent_sum"),
    ).where(F.col("active") >= min_active)
    n = float(history)
    sx = n * (n + 1) / 2.0
    sxx = n * (n + 1) * (2 * n + 1) / 6.0
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)  # per day of age
    level = F.col("recent_sum") / F.lit(float(recent))
    predicted = F.greatest(level - slope, F.lit(0.0))
    return per_wall.select("wall_id", predicted.alias("predicted"))


def campaign_click_lift(events: DataFrame) -> DataFrame:
    """Product clicks of each campaign against those the same walls would have earned without it.

    On every wall where both the campaign and others had product impressions, the others' click rate gives the
    clicks to expect. ``lift`` is the campaign's clicks over the expected ones, NULL if none are expected.
    """
    rows = of_type(events, PRODUCT_IMPRESSION, PRODUCT_CLICK).where("wall_id is not null")
    shown, clicked = (F.count_if(F.col("event_type") == kind) for kind in (PRODUCT_IMPRESSION, PRODUCT_CLICK))
    own = rows.groupBy("wall_id", "campaign_id").agg(shown.alias("impressions"), clicked.alias("clicks"))
    walls = own.groupBy("wall_id").agg(F.sum("impressions").alias("all_impressions"), F.sum("clicks").alias("all_clicks"))
    both = own.where("campaign_id is not null and impressions > 0").join(walls, "wall_id").where("all_impressions > impressions")
    expected = F.col("impressions") * (F.col("all_clicks") - F.col("clicks")) / (F.col("all_impressions") - F.col("impressions"))
    out = both.groupBy("campaign_id").agg(
        F.count("*").alias("walls"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum(expected).alias("expected_clicks")
    )
    return out.withColumn("lift", F.try_divide("clicks", "expected_clicks"))
