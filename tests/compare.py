"""Row comparison helpers: normalise Spark rows and compare multisets."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from tests.brute import us


def norm(v, ndigits=6):
    if isinstance(v, datetime):
        return us(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, ndigits)
    if isinstance(v, list):
        return tuple(norm(x, ndigits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, ndigits)) for k, x in v.items()))
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def assert_same(df, expected, cols=None):
    got = spark_rows(df, cols)
    exp = Counter(tuple(norm(x) for x in t) for t in expected)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]} (got {sum(got.values())}, expected {sum(exp.values())})"
