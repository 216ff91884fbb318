"""Contact lines: positional split into name, email and count, and validation.

A contact line is ``name,email,count`` with no header and no quoting. Fields
are split at every comma with trailing empty fields removed, so ``a,b,``
has two fields and a line made only of commas has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.text import java_split, parse_long_strict

TOO_MANY_FIELDS = "too_many_fields"
BAD_COUNT = "bad_count"
REJECT_REASONS = (TOO_MANY_FIELDS, BAD_COUNT)

CONTACT_COLUMNS = ("name", "email", "count")


def split_contact_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``n_fields`` and the raw ``name``, ``email``, ``count_text`` (null when missing)."""
    fields = java_split(line_col, ",")
    return df.withColumn("_fields", fields).withColumns(
        {
            "n_fields": F.size("_fields").cast("int"),
            "name": F.get("_fields", 0),
            "email": F.get("_fields", 1),
            "count_text": F.get("_fields", 2),
        }
    ).drop("_fields")


def classify_contacts(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add parsed fields, typed ``count`` and ``reason`` (null for a good line).

    A line is rejected with ``too_many_fields`` for more than three fields,
    else ``bad_count`` when a count is present but is not an optional sign and
    1 to 19 ASCII digits within 64 bits.
    """
    split = split_contact_fields(df, line_col)
    parsed = parse_long_strict("count_text")
    return split.withColumn("count", parsed).withColumn(
        "reason",
        F.when(F.col("n_fields") > 3, F.lit(TOO_MANY_FIELDS))
        .when(F.col("count_text").isNotNull() & parsed.isNull(), F.lit(BAD_COUNT)),
    )


def reject_malformed(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with ``status`` good or rejected and its ``reason``; rejected rows carry no fields.

    Good plus rejected equals the input; split them with ``good_rows`` and
    ``rejected_rows`` (two filters over one classified frame).
    """
    c = classify_contacts(df, line_col)
    rejected = F.col("reason").isNotNull()
    return c.withColumns(
        {
            "status": F.when(rejected, F.lit("rejected")).otherwise(F.lit("good")),
            "name": F.when(~rejected, F.col("name")),
            "email": F.when(~rejected, F.col("email")),
            "count": F.when(~rejected, F.col("count")),
        }
    )


def good_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def is_blank(line_col: str = "line"):
    """A line holding nothing or only characters U+0000 to U+0020."""
    return F.col(line_col).rlike(r"\A[\x00-\x20]*\z")


def first_bad_line(classified: DataFrame, line_col: str = "line") -> DataFrame:
    """At most one line that makes a strict load fail: too many fields, a bad count, or empty."""
    bad = F.col("reason").isNotNull() | (F.col(line_col) == "")
    return classified.where(bad).limit(1)
