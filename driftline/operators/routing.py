"""Keyword routing of text lines and the per-label groupings built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.functions.literals import literal_rows

from driftline.functions.keywords import DEFAULT_LABEL, ROUTING_KEYWORDS, contained_keywords, first_keyword_label


def route_by_keyword(
    df: DataFrame,
    line_col: str = "line",
    keywords: Sequence[str] = ROUTING_KEYWORDS,
    default: str = DEFAULT_LABEL,
    label_col: str = "label",
) -> DataFrame:
    """Add the label of each line; every line gets exactly one label, none is dropped."""
    return df.withColumn(label_col, first_keyword_label(line_col, keywords, default))


def keyword_hits(df: DataFrame, line_col: str = "line", keywords: Sequence[str] = ROUTING_KEYWORDS) -> DataFrame:
    """Add ``keywords``: every listed keyword the line contains, in list order."""
    return df.withColumn("keywords", contained_keywords(line_col, keywords))


def label_counts(labeled: DataFrame, labels: Sequence[str], label_col: str = "label") -> DataFrame:
    """Lines per label, with a zero row for each listed label that has none."""
    spark = labeled.sparkSession
    wanted = literal_rows(spark, [(lab, i) for i, lab in enumerate(labels)], T.StructType([T.StructField("label", T.StringType()), T.StructField("_order", T.IntegerType())]))
    counts = labeled.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return (
        wanted.join(counts, "label", "left")
        .select("label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def group_lines(labeled: DataFrame, line_col: str = "line", label_col: str = "label") -> DataFrame:
    """All lines of each label in one list (a multiset; order open), with its size.

    ``collect_list`` is combined on the map side, so the shuffle carries one
    partial list per label and task. The list of one label still ends in one
    row, as the output shape requires: for labels of unbounded size, write
    them with ``write_file_per_key`` instead.
    """
    return labeled.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_list(line_col).alias("lines"),
    )


def collect_matches(lines: DataFrame, terms: Sequence[str] = ROUTING_KEYWORDS, line_col: str = "line") -> DataFrame:
    """One row per search term in list order with every line whose first contained term it is.

    Lines matching no term are dropped; a term without lines keeps a row with
    an empty list; empty input gives no rows.
    """
    spark = lines.sparkSession
    labeled = lines.withColumn("label", first_keyword_label(line_col, terms, default=None))
    matched = labeled.where(F.col("label").isNotNull())
    grouped = group_lines(matched, line_col=line_col)
    wanted = literal_rows(spark, [(i + 1, t) for i, t in enumerate(terms)], T.StructType([T.StructField("position", T.IntegerType()), T.StructField("term", T.StringType())]))
    has_input = lines.limit(1).agg(F.count(F.lit(1))).scalar() > 0
    return (
        wanted.where(has_input)
        .join(grouped, wanted.term == grouped.label, "left")
        .select(
            "position",
            "term",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.coalesce("lines", F.array().cast("array<string>")).alias("lines"),
        )
        .orderBy("position")
    )
