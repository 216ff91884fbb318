"""Text helpers that reproduce the exact splitting, trimming and number rules
of the message and contact formats, all as built-in Spark expressions."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java-style trim removes at both ends.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_text(payload) -> Column:
    """Payload bytes as UTF-8 text: invalid sequences become U+FFFD, null becomes ''."""
    return F.coalesce(F.make_valid_utf8(_col(payload).cast("string")), F.lit(""))


def is_utf8(payload) -> Column:
    """True when the payload is non-null and valid UTF-8 (an empty payload is valid)."""
    return F.coalesce(F.is_valid_utf8(_col(payload).cast("string")), F.lit(False))


def java_trim(text) -> Column:
    """Remove every character from U+0000 to U+0020 at both ends."""
    return F.regexp_replace(_col(text), _EDGE_CONTROL, "")


def first_field_key(text) -> Column:
    """The text before the first comma (or all of it), trimmed of U+0000..U+0020."""
    return java_trim(F.substring_index(_col(text), ",", 1))


def second_field(text) -> Column:
    """Text between the first and second comma (or to the end), trimmed; null without a comma."""
    t = _col(text)
    return F.when(F.instr(t, ",") > 0, java_trim(F.get(F.split(t, ",", 3), 1)))


def java_split(line, sep: str = ",") -> Column:
    """Split at every ``sep`` and drop trailing empty fields.

    An empty line gives one empty field; a line made only of separators gives
    none. ``sep`` is a single literal character.
    """
    s = _col(line)
    pattern = "\\Q" + sep + "\\E"
    stripped = F.regexp_replace(s, "(?:" + pattern + ")+\\z", "")
    return (
        F.when(s.isNull(), F.lit(None).cast("array<string>"))
        .when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def word_count(line) -> Column:
    """Number of fields when a line is split at every U+0020, trailing empty fields removed."""
    return F.size(java_split(line, " ")).cast("int")


def _decimal_digit_maps() -> tuple[str, str]:
    """All Unicode decimal digits (category Nd) beyond ASCII, with their ASCII values."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_NON_ASCII_DIGITS, _ASCII_VALUES = _decimal_digit_maps()


def ascii_digits(text) -> Column:
    """Replace every decimal digit of any script by its ASCII digit."""
    return F.translate(_col(text), _NON_ASCII_DIGITS, _ASCII_VALUES)


def parse_int32_lenient(text) -> Column:
    """Optional sign and one or more decimal digits of any script, within 32 bits; else null."""
    t = ascii_digits(text)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("int"))


def parse_long_ascii(text) -> Column:
    """Optional sign and any number of ASCII digits whose value fits in 64 bits; else null."""
    t = _col(text)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("bigint"))


def parse_long_strict(text) -> Column:
    """Optional sign and 1 to 19 ASCII digits within the signed 64-bit range; else null."""
    t = _col(text)
    return F.when(t.rlike(r"\A[+-]?[0-9]{1,19}\z"), t.try_cast("bigint"))
