"""Wide-column cells: one cell per line, current value per cell, keyed merges.

A cell is ``(row_key binary, family, qualifier, value binary, version)``. Its
current value is the one with the largest version; ties go to the larger
value in unsigned byte order (Spark orders binary values unsigned).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_KEY = ("row_key", "family", "qualifier")
CELL_COLUMNS = ("row_key", "family", "qualifier", "value", "version")


def to_cells(
    df: DataFrame,
    value: bytes,
    version: int,
    line_col: str = "line",
    family: str = "cf",
    qualifier: str = "qualifier",
) -> DataFrame:
    """One cell per non-empty line, keyed by the line's UTF-8 bytes.

    ``value`` and ``version`` are the run marker and write time, given by the
    caller so that a run is repeatable. Empty lines are not valid row keys and
    give no cell.
    """
    return df.where(F.col(line_col) != "").select(
        F.encode(F.col(line_col), "UTF-8").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.lit(bytearray(value)).cast("binary").alias("value"),
        F.lit(int(version)).cast("bigint").alias("version"),
    )


def current_cells(cells: DataFrame, with_versions: bool = False) -> DataFrame:
    """The current value and version of every cell (partial aggregation per key)."""
    aggs = [F.max(F.struct("version", "value")).alias("_top")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    out = cells.groupBy(*CELL_KEY).agg(*aggs)
    cols = [*CELL_KEY, F.col("_top.value").alias("value"), F.col("_top.version").alias("version")]
    if with_versions:
        cols.append("versions")
    return out.select(*cols)


def version_history(cells: DataFrame, limit: int = 3) -> DataFrame:
    """Every version of each cell, newest first by ``rank``, and whether a limit of ``limit`` versions retains it.

    Rows with one version number are one version, with the largest of their values.
    """
    versions = cells.groupBy(*CELL_KEY, "version").agg(F.max("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy(*CELL_KEY).orderBy(F.desc("version")))
    return versions.withColumn("rank", rank).withColumn("retained", F.col("rank") <= max(limit, 1))


def merge_cells(store: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Upsert: the union of store and new cells collapsed to one current row per cell.

    Idempotent: merging the same cells again changes nothing.
    """
    return current_cells(store.select(*CELL_COLUMNS).unionByName(new_cells.select(*CELL_COLUMNS)))


def changed_cells(store: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Cells whose current value a merge of ``new_cells`` creates or changes.

    Only the cells the load touches are compared, so the store is read once
    and joined on the touched keys.
    """
    incoming = new_cells.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("_new"))
    before = store.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("_old"))
    joined = incoming.join(before, list(CELL_KEY), "left")
    after = F.when(F.col("_old").isNull(), F.col("_new")).otherwise(F.greatest("_old", "_new"))
    return (
        joined.withColumn("_after", after)
        .where(F.col("_old").isNull() | (F.col("_after.value") != F.col("_old.value")))
        .select(
            *CELL_KEY,
            F.col("_old.value").alias("old_value"),
            F.col("_after.value").alias("new_value"),
            F.when(F.col("_old").isNull(), F.lit("new")).otherwise(F.lit("updated")).alias("change"),
        )
    )
