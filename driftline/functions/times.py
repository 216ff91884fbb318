"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_DAY_US = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_text(ts) -> Column:
    """Format a timestamp as UTC text yyyy-MM-ddTHH:mm:ss.SSSZ, whatever the session zone.

    Built from epoch microseconds: the date by day arithmetic (dates carry
    no zone) and the time of day by integer arithmetic, so no wall-clock
    conversion happens and instants in a daylight-saving overlap stay apart.
    """
    us = F.unix_micros(_col(ts))
    day = F.floor(us / F.lit(_DAY_US))
    tod = us - day * F.lit(_DAY_US)
    date = F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int"))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(date, "yyyy-MM-dd"),
        F.lit("T"),
        two(F.floor(tod / F.lit(3_600_000_000))),
        F.lit(":"),
        two(F.floor(F.pmod(tod, F.lit(3_600_000_000)) / F.lit(60_000_000))),
        F.lit(":"),
        two(F.floor(F.pmod(tod, F.lit(60_000_000)) / F.lit(1_000_000))),
        F.lit("."),
        F.lpad(F.floor(F.pmod(tod, F.lit(1_000_000)) / F.lit(1000)).cast("string"), 3, "0"),
        F.lit("Z"),
    )


def epoch_floor(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (UTC, zone-free)."""
    micros = F.unix_micros(_col(ts))
    step = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def minus_millis(ts, millis: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) - F.lit(int(millis) * 1000))


def parse_utc_millis_text(text) -> Column:
    """Read text of the exact form yyyy-MM-ddTHH:mm:ss.SSSZ as a UTC instant; else null."""
    t = _col(text)
    shape = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
    return F.when(t.rlike(shape), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
