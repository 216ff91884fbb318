"""Column helpers: small, JVM-side expressions shared by all operators."""

from driftline.functions.text import (
    ascii_digits,
    first_field_key,
    is_utf8,
    java_split,
    java_trim,
    message_text,
    parse_int32_lenient,
    parse_long_ascii,
    parse_long_strict,
    second_field,
    word_count,
)
from driftline.functions.times import epoch_floor, minus_millis, parse_utc_millis_text, utc_text
from driftline.functions.keywords import contained_keywords, first_keyword_label

__all__ = [
    "ascii_digits",
    "contained_keywords",
    "epoch_floor",
    "first_field_key",
    "first_keyword_label",
    "is_utf8",
    "java_split",
    "java_trim",
    "message_text",
    "minus_millis",
    "parse_int32_lenient",
    "parse_long_ascii",
    "parse_long_strict",
    "parse_utc_millis_text",
    "second_field",
    "utc_text",
    "word_count",
]
