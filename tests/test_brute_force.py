"""Reports without reference SQL, checked against brute-force Python or exact round trips."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from tests.compare import spark_rows
from wallpulse import jobs

TEXT_FIELDS = ["BRAND", "WALL_ID", "WALLGROUP_ID", "CAMPAIGN_ID", "EVENT_TYPE", "PRESTOTIMESTAMP"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$")
UNQUOTED = re.compile(r"([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:")


def _decode(value: str):
    """The decoding rules, one line at a time in plain Python."""
    text = value.strip()
    if text == "":
        return "blank", None
    try:
        doc = json.loads(text)
    except ValueError:
        try:
            doc = json.loads(UNQUOTED.sub(r'\1"\2":', text))
        except ValueError:
            return "bad", None
    if not isinstance(doc, dict):
        return "bad", None
    out = {}
    for name in TEXT_FIELDS:
        v = doc.get(name)
        if isinstance(v, bool) or isinstance(v, (dict, list)):
            return "bad", None
        out[name] = None if v is None else (v if isinstance(v, str) else json.dumps(v))
    iso = doc.get("ISOTIMESTAMP")
    if iso is None:
        out["ISOTIMESTAMP"] = None
    elif not isinstance(iso, str) or not ISO.match(iso):
        return "bad", None
    else:
        frac = re.search(r"\.(\d+)", iso)
        norm = iso
        if frac and len(frac.group(1)) > 6:
            norm = iso.replace(frac.group(0), "." + frac.group(1)[:6])
        try:
            t = dt.datetime.fromisoformat(norm.replace("Z", "+00:00"))
        except ValueError:
            return "bad", None
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out["ISOTIMESTAMP"] = t.replace(microsecond=t.microsecond // 1000 * 1000).isoformat(sep=" ")
    return "event", out


@pytest.mark.parametrize("root_name", ["sf0.001", "sf0.01", "odd"])
def test_decoding_matches_plain_python(spark, roots, root_name):
    root = roots[root_name]
    table = pq.read_table(f"{root}/feed_lines.parquet", columns=["source_file", "line_no", "value"]).to_pylist()
    want_events, want_bad = [], []
    for row in table:
        status, doc = _decode(row["value"])
        if status == "event":
            want_events.append((row["source_file"], row["line_no"], *[doc[f] for f in TEXT_FIELDS[:5]], doc["ISOTIMESTAMP"], doc["PRESTOTIMESTAMP"]))
        elif status == "bad":
            want_bad.append((row["source_file"], row["line_no"]))
    cols = ["source_file", "line_no", "brand", "wall_id", "wallgroup_id", "campaign_id", "event_type", "event_time", "presto_ts"]
    from collections import Counter

    got_events = spark_rows(jobs.decode_events(spark, root), cols)
    assert got_events == Counter(want_events)
    got_bad = spark_rows(jobs.quarantine_feed_lines(spark, root), ["source_file", "line_no"])
    assert got_bad == Counter(want_bad)
