"""Plain-Python versions of the jobs' rules, used as independent checks.

Each function reads the Parquet tables with pyarrow and applies the rule
row by row, the slow and obvious way, so the Spark jobs can be compared
with it on small tables.
"""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
EDGE = "".join(chr(i) for i in range(0x21))
KEYWORDS = ("timeout", "retry", "denied")


def rows(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def us(ts):
    """Microseconds since the epoch for an aware or naive-UTC datetime."""
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    d = ts - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def text_of(payload):
    return "" if payload is None else bytes(payload).decode("utf-8", "replace")


def key_of(text):
    return text.split(",", 1)[0].strip(EDGE)


def floor_to(v, step):
    return v - v % step


def fmt(t_us):
    dt = datetime.fromtimestamp(t_us // 1_000_000, tz=timezone.utc)
    return dt.strftime("%Y-%m-%dT%H:%M:%S") + ".%03dZ" % ((t_us % 1_000_000) // 1000)


def java_split(line, sep=","):
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def strict_long(s):
    if s is None:
        return None
    body = s[1:] if s and s[0] in "+-" else s
    if not (1 <= len(body) <= 19) or not all("0" <= c <= "9" for c in body):
        return None
    v = int(s)
    return v if -(1 << 63) <= v < (1 << 63) else None


def ascii_long(s):
    if s is None:
        return None
    body = s[1:] if s and s[0] in "+-" else s
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    v = int(s)
    return v if -(1 << 63) <= v < (1 << 63) else None


def label_of(line):
    for k in KEYWORDS:
        if k in line:
            return k
    return "Unknown"


def keyed(data_dir):
    out = []
    for r in rows(data_dir, "messages"):
        if r["topic"] == "keyed-readings":
            r = dict(r)
            r["text"] = text_of(r["payload"])
            r["key"] = key_of(r["text"])
            r["t"] = us(r["publish_time"])
            r["r"] = us(r["received_at"])
            out.append(r)
    return out


def late_judgement(keyed_rows, delay_us=120_000_000, size_us=300_000_000):
    """(row, window_start, watermark or None, late?) in arrival order."""
    minute_max = defaultdict(lambda: None)
    for r in keyed_rows:
        m = floor_to(r["r"], 60_000_000)
        minute_max[m] = r["t"] if minute_max[m] is None else max(minute_max[m], r["t"])
    marks = {}
    running = None
    for m in sorted(minute_max):
        marks[m] = None if running is None else running - delay_us
        running = minute_max[m] if running is None else max(running, minute_max[m])
    out = []
    for r in keyed_rows:
        w = marks[floor_to(r["r"], 60_000_000)]
        ws = floor_to(r["t"], size_us)
        out.append((r, ws, w, w is not None and ws + size_us <= w))
    return out


def parse_ts_attr(attrs):
    if not attrs:
        return None
    d = dict(attrs) if not isinstance(attrs, dict) else attrs
    t = d.get("ts")
    if t is None:
        return None
    try:
        if len(t) != 24 or t[10] != "T" or t[-1] != "Z" or t[19] != ".":
            return None
        if not (t[:4] + t[5:7] + t[8:10] + t[11:13] + t[14:16] + t[17:19] + t[20:23]).isdigit() or not t.isascii():
            return None
        dt = datetime.strptime(t[:-1], "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=timezone.utc)
        return us(dt)
    except ValueError:
        return None


def attr_map(attrs):
    if attrs is None:
        return None
    return dict(attrs) if not isinstance(attrs, dict) else attrs


def fold(s):
    return unicodedata.normalize("NFKC", s).casefold()


def words(line):
    return len(java_split(line, " "))


def int32_lenient(field):
    if field is None:
        return None
    s = field
    sign = ""
    if s and s[0] in "+-":
        sign, s = s[0], s[1:]
    if not s or not all(unicodedata.category(c) == "Nd" for c in s):
        return None
    v = int(sign + "".join(str(unicodedata.decimal(c)) for c in s))
    return v if -(1 << 31) <= v < (1 << 31) else None


def quantile_exact(values, q):
    v = sorted(values)
    n = len(v)
    need = math.ceil(q * n - 1e-9)
    return v[max(need, 1) - 1]


__all__ = [
    "Counter",
    "attr_map",
    "floor_to",
    "fmt",
    "fold",
    "int32_lenient",
    "java_split",
    "key_of",
    "keyed",
    "label_of",
    "late_judgement",
    "parse_ts_attr",
    "quantile_exact",
    "rows",
    "strict_long",
    "text_of",
    "us",
    "words",
]
