"""Scalar column expressions: lake folders, report days, times and arithmetic.

Everything here builds a ``Column`` from built-in functions, so it stays inside
whole-stage code generation.  Timestamps are read in the session time zone,
which the jobs pin to UTC.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Lake folder of one arrival hour, and of one day.
HOUR_FOLDER_FORMAT = "%Y/%m/%d/%H"
DAY_FOLDER_FORMAT = "%Y/%m/%d"
# Length of "yyyy/MM/dd/HH".
HOUR_FOLDER_LENGTH = 13


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def day_folder(day_col: ColumnOrName, offset: int = 0) -> Column:
    """Lake folder ``yyyy/MM/dd`` of a date column shifted by ``offset`` days."""
    return F.date_format(F.date_add(_col(day_col), offset), "yyyy/MM/dd")


def hour_folder_of(source_file: ColumnOrName, prefix: str = "") -> Column:
    """Arrival hour folder ``yyyy/MM/dd/HH`` of a lake path.

    ``prefix`` is the lake root the paths start with (for example
    ``"data-json/"``); the folder is the 13 characters after it.
    """
    path = _col(source_file)
    if not prefix:
        return F.substring(path, 1, HOUR_FOLDER_LENGTH)
    start = F.instr(path, prefix) + len(prefix)
    return F.substring(path, start, F.lit(HOUR_FOLDER_LENGTH))


def hour_folder_start(folder: ColumnOrName) -> Column:
    """Start instant of an hour folder ``yyyy/MM/dd/HH`` (NULL if malformed)."""
    f = _col(folder)

    def part(start: int, n: int) -> Column:
        return F.substring(f, start, n).try_cast("int")

    ok = f.rlike(r"^\d{4}/\d{2}/\d{2}/\d{2}$")
    return F.when(ok, F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), F.lit(0), F.lit(0)))


def hour_index(t: Column) -> Column:
    """Whole hours since the epoch of a timestamp (floor)."""
    return F.floor(F.unix_seconds(t) / 3600)


def margin_folders(day: dt.date | str, margin_hours: int = 1) -> list[str]:
    """Folder prefixes a daily scan reads: the day plus ``margin_hours`` on each side.

    Whole days are given as ``yyyy/MM/dd/`` and margin hours as
    ``yyyy/MM/dd/HH/``, so every entry is a path prefix.
    """
    d = as_date(day)
    start = dt.datetime(d.year, d.month, d.day)
    out = [f"{start:{DAY_FOLDER_FORMAT}}/"]
    for h in range(1, margin_hours + 1):
        out.append(f"{start - dt.timedelta(hours=h):{HOUR_FOLDER_FORMAT}}/")
        out.append(f"{start + dt.timedelta(days=1, hours=h - 1):{HOUR_FOLDER_FORMAT}}/")
    return out


def filed_in(source_file: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """True when the path starts with one of the prefixes.

    Written as ``startswith`` terms joined by OR, which Spark pushes into the
    Parquet reader as row-group filters.
    """
    path = _col(source_file)
    cond = None
    for p in prefixes:
        term = path.startswith(p)
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)


def filed_for_day(source_file: ColumnOrName, day: dt.date | str, margin_hours: int = 1, prefix: str = "") -> Column:
    """True for rows filed in the folders a daily scan of ``day`` reads."""
    return filed_in(source_file, [prefix + p for p in margin_folders(day, margin_hours)])


def day_text_range(day: dt.date | str) -> tuple[str, str]:
    """Inclusive bounds of the day filter on the text time: ``'D'`` to ``'D 24:00:00'``."""
    d = as_date(day).isoformat()
    return d, f"{d} 24:00:00"


def on_day(presto_ts: ColumnOrName, day: dt.date | str) -> Column:
    """Day filter on the text time, compared as binary strings.

    ``'2021-06-30T10:00:00'`` falls outside 2021-06-30 because ``T`` sorts
    after the space; the upper bound keeps ``'D 24:00:00'`` itself.
    """
    lo, hi = day_text_range(day)
    return _col(presto_ts).between(lo, hi)


def text_day(presto_ts: ColumnOrName) -> Column:
    """The one report day whose day filter a text time can pass, or NULL.

    A text ``s`` lies between ``'X'`` and ``'X 24:00:00'`` only if it starts
    with ``X``; so the candidate is its first ten characters when they are a
    valid ``yyyy-MM-dd`` date and ``s`` does not pass ``'X 24:00:00'``.
    """
    s = _col(presto_ts)
    head = F.substring(s, 1, 10)
    cand = head.try_cast("date")
    ok = head.rlike(r"^\d{4}-\d{2}-\d{2}$") & cand.isNotNull() & (s <= F.concat(head, F.lit(" 24:00:00")))
    return F.when(ok, cand)


def filed_for_text_day(source_file: ColumnOrName, day_col: ColumnOrName, margin_hours: int = 1, prefix: str = "") -> Column:
    """True when a row's arrival folder is one the daily scan of ``day_col`` reads.

    The scan reads the day's 24 hour folders and ``margin_hours`` on each
    side, i.e. folders whose hour starts in
    ``[day - margin, day + 1 day + margin)``; compared as whole hours since
    the epoch.
    """
    folder_hour = hour_index(hour_folder_start(hour_folder_of(source_file, prefix)))
    day_hour = F.unix_date(_col(day_col)).cast("long") * 24
    return (folder_hour >= day_hour - margin_hours) & (folder_hour < day_hour + 24 + margin_hours)


def epoch_millis(t: ColumnOrName) -> Column:
    """Event time as epoch milliseconds."""
    return F.unix_millis(_col(t))


def iso_text(t: ColumnOrName) -> Column:
    """UTC text ``yyyy-MM-ddTHH:mm:ss.SSSZ`` with exactly three fraction digits."""
    return F.date_format(_col(t), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def utc_day(t: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(_col(t))


def local_day(t: ColumnOrName, tz: str) -> Column:
    """Calendar date of a timestamp in the zone ``tz``, daylight saving applied."""
    return F.to_date(F.from_utc_timestamp(_col(t), tz))


def int_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer division truncating toward zero, NULL on a zero divisor.

    Operands are widened to ``decimal(38,0)`` first, so products of large
    counts cannot overflow a long.  The remainder has the sign of the
    dividend, so ``(a - a % b) / b`` is the exact quotient rounded toward
    zero (``-400 div 12`` is -33, not -34).
    """
    num = _col(a).cast("decimal(38,0)")
    den = _col(b).cast("decimal(38,0)")
    return F.when(den != 0, ((num - num % den) / den).cast("bigint"))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    d = _col(den)
    return F.when(d != 0, _col(num).cast("double") / d.cast("double"))


def percent_change(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """``100 * (current - previous) / previous`` as a double, NULL when previous is 0."""
    p = _col(previous)
    return F.when(p != 0, F.lit(100.0) * (_col(current) - p).cast("double") / p.cast("double"))
