"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``<report>.sql`` file computes one report's result over the tables
registered as views under their own names (``wall_events``, ``feed_lines``,
``impression_docs``).  The tests run it in DuckDB and compare it with the
Spark result.  Timestamps are returned as UTC wall-clock values.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
