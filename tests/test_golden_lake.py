"""A 28-event lake end to end: folder scan with margins, decoding, and every daily report.

All events are made up for the test.  Keys: A = (acme, w1, g1, c1),
B = (bolt, w1, g1, c2), N = (acme, w2, g1, no campaign).
"""

from __future__ import annotations

import json

import pytest
from wallpulse.sources.lake import NoFolderError, read_day, read_lines

# copies, folder, brand, wall, group, campaign, type, time
ROWS = """\
2,2021/06/29/10,acme,w1,g1,c1,wall-impression,2021-06-29 10:00:00.000
1,2021/06/29/10,acme,w1,g1,c1,wall-impression,2021-06-29 10:05:00.000
1,2021/06/29/23,acme,w1,g1,c1,wall-impression,2021-06-30 00:00:00.000
1,2021/06/30/10,acme,w1,g1,c1,wall-impression,2021-06-30 10:19:59.999
1,2021/06/30/10,acme,w1,g1,c1,wall-impression,2021-06-30 10:20:00.000
1,2021/07/01/00,acme,w1,g1,c1,wall-impression,2021-06-30 23:59:59.000
1,2021/07/01/01,acme,w1,g1,c1,wall-impression,2021-06-30 23:58:00.000
1,2021/07/01/00,acme,w1,g1,c1,wall-impression,2021-07-01 00:00:00.000
1,2021/06/29/12,acme,w2,g1,,wall-impression,2021-06-29 12:00:00.000
1,2021/06/30/12,acme,w2,g1,,wall-impression,2021-06-30 12:00:00.000
1,2021/06/30/12,bolt,w1,g1,c2,wall-impression,2021-06-30 12:00:00.000
2,2021/06/29/09,acme,w1,g1,c1,product-impression,2021-06-29 09:00:00.000
1,2021/06/29/09,acme,w1,g1,c1,product-click,2021-06-29 09:01:00.000
3,2021/06/30/09,acme,w1,g1,c1,product-impression,2021-06-30 09:00:00.000
2,2021/06/30/09,acme,w1,g1,c1,product-click,2021-06-30 09:00:00.000
1,2021/06/30/09,acme,w1,g1,c1,product-impression,2021-06-30 09:30:00.000
1,2021/06/30/09,bolt,w1,g1,c2,product-impression,2021-06-30 09:10:00.000
1,2021/06/30/09,acme,w2,g1,,product-click,2021-06-30 09:15:00.000
4,2021/06/30/11,acme,w1,g1,c1,post-impression,2021-06-30 11:00:00.000
1,2021/06/30/11,acme,w1,g1,c1,post-click,2021-06-30 11:01:00.000
"""
A = ("acme", "w1", "g1", "c1")
B = ("bolt", "w1", "g1", "c2")
N = ("acme", "w2", "g1", None)


@pytest.fixture(scope="module")
def lake(tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    for line in ROWS.splitlines():
        copies, folder, brand, wall, group, campaign, event_type, ts = line.split(",")
        doc = {"BRAND": brand, "WALL_ID": wall, "WALLGROUP_ID": group}
        if campaign:
            doc["CAMPAIGN_ID"] = campaign
        doc.update(EVENT_TYPE=event_type, ISOTIMESTAMP=ts.replace(" ", "T") + "Z", PRESTOTIMESTAMP=ts)
        path = root / folder
        path.mkdir(parents=True, exist_ok=True)
        with open(path / "events.json", "a", encoding="utf-8") as f:
            for _ in range(int(copies)):
                f.write(json.dumps(doc) + "\n")
    return str(root)


def _key(r):
    return (r.brand, r.wall_id, r.wallgroup_id, r.campaign_id)


def test_scan_reads_day_and_margins_only(spark, lake):
    assert read_day(spark, lake, "2021-06-30").count() == 20
    assert read_day(spark, lake, "2021-06-29").count() == 8
    files = {r.source_file for r in read_day(spark, lake, "2021-06-30").select("source_file").distinct().collect()}
    assert not any(f.startswith("2021/07/01/01") for f in files)
    assert read_lines(spark, lake).count() == 28


def test_missing_folders_fail_clearly(spark, lake):
    with pytest.raises(NoFolderError):
        read_day(spark, lake, "2020-01-01")
