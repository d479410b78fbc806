"""Decoding rules for raw lines; every line here is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from wallpulse.functions.columns import on_day

CASES = [
    ('{"BRAND":12,"x":1}', "event", "12"),
    ('{"BRAND":12.50}', "event", "12.50"),
    ('{"BRAND":1e3}', "event", "1e3"),
    ('{"BRAND":100.0}', "event", "100.0"),
    ('{"BRAND":"a"} {"BRAND":"b"}', "bad", None),
    ('{"BRAND":"a"} x }', "bad", None),
    ('{"BRAND":"a } \\" {","x":{"y":{"z":1}}}', "event", 'a } " {'),
    ('{"brand":"a"}', "event", None),
    ('{"BRAND":{"a":1}}', "bad", None),
    ('{BRAND:"a"}', "event", "a"),
    ('{"BRAND":', "bad", None),
    ("", "blank", None),
    ("   \r", "blank", None),
    ("null", "bad", None),
    ('{"BRAND":"a","ISOTIMESTAMP":"nope"}', "bad", None),
    ('{"ISOTIMESTAMP":1625047200000}', "bad", None),
    ('  {"BRAND":"a"}\r', "event", "a"),
    ('[{"BRAND":"a"}]', "bad", None),
    ('{"BRAND":"x","E":{"a":{"b":{"c":{"d":[{}]}}}}}', "event", "x"),
    ('{"E":{"a":{"b":{"c":1}}}} {"BRAND":"x","E":{}}', "bad", None),
    ("{'BRAND':'x'}", "bad", None),
    ('{"BRAND":"x","ISOTIMESTAMP":"2021-06-30T10:00:00+02"}', "event", "x"),
]


MOMENT = dt.datetime(2021, 6, 30, 10, 0, 0, 123000)
FOREIGN = [
    ('{"brand":"a","Wall_Id":"w","isotimestamp":"2021-06-30T12:00:00.123456+02:00"}', ("a", "w", MOMENT)),
    ('{"BRAND":1.50,"WALL_ID":{"id":"w","v":2},"ISOTIMESTAMP":1625047200123}', ("1.50", "w", MOMENT)),
    ('{"ISOTIMESTAMP":1625047200123,"x":{"BRAND":"b"}}', (None, None, MOMENT)),
    ('{"brand":"a","BRAND":null}', None),
    ('{"brand":"a","brand":"b"}', None),
    ('{"BRAND":{"id":"a"}}', None),
    ('{"WALL_ID":{"v":2}}', None),
    ('{"BRAND":"a","ISOTIMESTAMP":1625047200123.5}', None),
    ('{"BRAND":"a","ISOTIMESTAMP":"1625047200123"}', None),
    ('{"BRAND":true}', None),
    ('{"other":"a"}', None),
    ('{"brand":null}', None),
    ('{"BRAND":"decoded already"}', None),
    ('{"brand":"a"} {"brand":"b"}', None),
    ("{}", None),
    ("null", None),
    ("", None),
    ('{"brand":', None),
]


@pytest.mark.parametrize(
    "text,kept",
    [
        ("2021-06-30", True),
        ("2021-06-30 23:59:59.999", True),
        ("2021-06-30 24:00:00", True),
        ("2021-06-30T10:00:00", False),
        ("2021-07-01 00:00:00", False),
    ],
)
def test_day_filter_compares_text(spark, text, kept):
    df = spark.createDataFrame([(text,)], "presto_ts string")
    assert df.where(on_day("presto_ts", "2021-06-30")).count() == (1 if kept else 0)
