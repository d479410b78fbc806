"""Small event lakes built file by file, for stream tests.

All events here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
_SCHEMA = pa.schema(
    [
        ("brand", pa.string()),
        ("wall_id", pa.string()),
        ("wallgroup_id", pa.string()),
        ("campaign_id", pa.string()),
        ("event_type", pa.string()),
        ("event_time", pa.timestamp("us", tz="UTC")),
        ("presto_ts", pa.string()),
        ("arrived_at", pa.timestamp("us", tz="UTC")),
        ("source_file", pa.string()),
    ]
)


def event(t: dt.datetime, key=("acme", "w1", "g1", "c1"), event_type="wall-impression", arrived=None, source="f"):
    t = t.replace(tzinfo=UTC)
    return {
        "brand": key[0],
        "wall_id": key[1],
        "wallgroup_id": key[2],
        "campaign_id": key[3],
        "event_type": event_type,
        "event_time": t,
        "presto_ts": t.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3],
        "arrived_at": (arrived or t).replace(tzinfo=UTC),
        "source_file": source,
    }


def write_files(folder: str, files: list[list[dict]], start_index: int = 0) -> list[str]:
    """Write one Parquet file per list of events, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    base = 1_600_000_000
    for i, rows in enumerate(files, start=start_index):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=_SCHEMA), path)
        os.utime(path, (base + 10 * i, base + 10 * i))
        paths.append(path)
    return paths
