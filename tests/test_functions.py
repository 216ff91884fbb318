"""Column helpers on small made-up rows, odd cases included."""

import pytest
from pyspark.sql import functions as F

from driftline.functions import (
    first_field_key,
    is_utf8,
    java_split,
    java_trim,
    message_text,
    parse_int32_lenient,
    parse_long_strict,
    second_field,
    utc_text,
    word_count,
)
from driftline.functions.times import epoch_floor, parse_utc_millis_text


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a,b,1", ["a", "b", "1"]),
        ("a,b,", ["a", "b"]),
        ("a,,1", ["a", "", "1"]),
        (",a", ["", "a"]),
        ("a,b,1,,", ["a", "b", "1"]),
        (",,,", []),
        ("", [""]),
        ("a,b,1,x", ["a", "b", "1", "x"]),
        ('"a,b",c,1', ['"a', 'b"', "c", "1"]),
        ("x\n,", ["x\n"]),
    ],
)
def test_java_split(spark, line, fields):
    assert one_col(spark, [line], "string").select(java_split("v")).first()[0] == fields


def test_word_count(spark):
    df = one_col(spark, ["", "   ", "a b", " a  b ", "a\tb", "one"], "string")
    assert [r[0] for r in df.select(word_count("v")).collect()] == [1, 0, 2, 4, 1, 1]


def test_trim_and_key(spark):
    df = one_col(spark, ["\t cedar-12 ,5", "amber-00", ",,,", " \x00x\x1f ", "Mésange-04 , 3", "a ,1"], "string")
    assert [r[0] for r in df.select(first_field_key("v")).collect()] == ["cedar-12", "amber-00", "", "x", "Mésange-04", "a "]
    assert df.select(java_trim(F.lit("\n\t x \r"))).first()[0] == "x"


def test_second_field_and_int(spark):
    vals = ["k, 7", "k,+7", "k,-3", "k,5.0", "k,n/a", "k,", "k", "k,٣٤", "k,99999999999", "k,2147483647", "k, 12 ,x"]
    df = one_col(spark, vals, "string").select(parse_int32_lenient(second_field("v")).alias("n"))
    assert [r[0] for r in df.collect()] == [7, 7, -3, None, None, None, None, 34, None, 2147483647, 12]


def test_strict_long(spark):
    vals = ["7", "+7", "-4", " 7", "7 ", "x", "12.5", "1e3", "9223372036854775807", "9223372036854775808", "٣", "", None]
    got = [r[0] for r in one_col(spark, vals, "string").select(parse_long_strict("v")).collect()]
    assert got == [7, 7, -4, None, None, None, None, None, 9223372036854775807, None, None, None, None]


def test_ascii_long(spark):
    from driftline.functions import parse_long_ascii

    vals = ["00000000000000000001", "+0", "-9223372036854775808", "9223372036854775808", "1 ", "١", ""]
    got = [r[0] for r in one_col(spark, vals, "string").select(parse_long_ascii("v")).collect()]
    assert got == [1, 0, -9223372036854775808, None, None, None, None]


def test_payload_decoding(spark):
    # Made-up payloads: valid, truncated multi-byte, stray continuation bytes, empty, null.
    vals = [b"ok", b"a\xe2\x82", b"\xff\xfe", b"", None]
    df = one_col(spark, vals, "binary").select(message_text("v").alias("t"), is_utf8("v").alias("ok"))
    assert [tuple(r) for r in df.collect()] == [("ok", True), ("a�", False), ("��", False), ("", True), ("", False)]


def test_times_are_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2025-06-02T00:07:30.123Z",)], "s string").select(
            parse_utc_millis_text("s").alias("t")
        )
        row = df.select(utc_text("t"), utc_text(epoch_floor("t", 3600)), utc_text(epoch_floor("t", 300))).first()
        assert tuple(row) == ("2025-06-02T00:07:30.123Z", "2025-06-02T00:00:00.000Z", "2025-06-02T00:05:00.000Z")
        bad = ["2025-06-02T00:07:30Z", "2025-06-02T00:07:30.123+01:00", "2025-02-30T00:00:00.000Z", "junk", None]
        assert [r[0] for r in one_col(spark, bad, "string").select(parse_utc_millis_text("v")).collect()] == [None] * 5
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utc_text_in_a_daylight_saving_overlap(spark):
    # Made-up instants one hour apart that share the wall-clock time 01:30 in New York.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.range(1).select(
            F.timestamp_micros(F.lit(1730611800000000)).alias("a"), F.timestamp_micros(F.lit(1730615400000000)).alias("b")
        )
        row = df.select(utc_text("a"), utc_text("b")).first()
        assert tuple(row) == ("2024-11-03T05:30:00.000Z", "2024-11-03T06:30:00.000Z")
        old = spark.range(1).select(utc_text(F.timestamp_micros(F.lit(-1)))).first()[0]
        assert old == "1969-12-31T23:59:59.999Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
