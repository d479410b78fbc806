"""Event schema, result key and event-type vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

# The four dimensions every report is keyed by.
KEY = ("brand", "wall_id", "wallgroup_id", "campaign_id")

# Event types the reports count.  Matching is exact: case and spaces matter.
WALL_IMPRESSION = "wall-impression"
PRODUCT_IMPRESSION = "product-impression"
PRODUCT_CLICK = "product-click"
POST_IMPRESSION = "post-impression"
POST_CLICK = "post-click"
KNOWN_EVENT_TYPES = (WALL_IMPRESSION, PRODUCT_IMPRESSION, PRODUCT_CLICK, POST_IMPRESSION, POST_CLICK)

# JSON field names of the wire format, in wire order, and the column each becomes.
JSON_FIELDS = (
    ("BRAND", "brand"),
    ("WALL_ID", "wall_id"),
    ("WALLGROUP_ID", "wallgroup_id"),
    ("CAMPAIGN_ID", "campaign_id"),
    ("EVENT_TYPE", "event_type"),
    ("ISOTIMESTAMP", "event_time"),
    ("PRESTOTIMESTAMP", "presto_ts"),
)

# Typed event: the seven decoded fields.  Every field is nullable and there is
# no event id, so identical rows are separate deliveries.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("wall_id", T.StringType()),
        T.StructField("wallgroup_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("presto_ts", T.StringType()),
    ]
)
EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)

# Events as filed in the lake: the typed fields plus where and when they landed.
FILED_EVENT_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Raw feed: one row per line of a lake file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Stored 20-minute impression documents.
IMPRESSION_DOC_KEY = KEY + ("window_start",)
