"""Plain-Python versions of the query rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
_Z = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?Z", re.ASCII)
_SPACE = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", re.ASCII)
_OFFSET = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})([+-])(\d{2}):(\d{2})", re.ASCII)


def parse_time(text):
    """UTC datetime (naive) of an accepted measurement-time text, else None."""
    if text is None:
        return None
    for pattern in (_Z, _SPACE, _OFFSET):
        m = pattern.fullmatch(text)
        if not m:
            continue
        g = m.groups()
        try:
            base = dt.datetime(*(int(x) for x in g[:6]))
        except ValueError:
            return None
        if pattern is _Z and g[6]:
            base += dt.timedelta(microseconds=int(g[6].ljust(6, "0")))
        if pattern is _OFFSET:
            hours, minutes = int(g[7]), int(g[8])
            if hours > 23 or minutes > 59:
                return None
            delta = dt.timedelta(hours=hours, minutes=minutes)
            try:
                base = base - delta if g[6] == "+" else base + delta
            except OverflowError:
                return None
        return base
    return None


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def is_finite(v) -> bool:
    return v is not None and not math.isnan(v)


def spark_max(values):
    """max with Spark's rules: nulls skipped, NaN above every number, None when empty."""
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    if any(math.isnan(v) for v in vals):
        return float("nan")
    return max(vals)


def group(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out
