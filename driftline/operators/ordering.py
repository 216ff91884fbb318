"""Global sequence numbers without funnelling rows through one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.storage import new_run_dir


def sequence_numbers(df: DataFrame, order_cols: Sequence[str], seq_col: str = "seq", start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the order of ``order_cols``.

    The rows are dealt to partitions by ranges of their order, sorted there
    and stored once with their place. A table with one row per partition then
    says how many rows lie before it, which gives every stored row its number.
    Rows with equal order columns (exact copies) are told apart by their
    position in the input, so even a large group of them is spread.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*order_cols, "_position"]
    ranged = df.withColumn("_position", F.monotonically_increasing_id()).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    run = new_run_dir(spark, "ordered")
    ranged.drop("_position").withColumns({"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}).write.parquet(run)

    stored = spark.read.parquet(run)
    parts = stored.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    # A row per partition: the table does not grow with the rows.
    offsets = parts.select("_part", (before - F.col("_first") + start).alias("_shift"))
    return stored.join(F.broadcast(offsets), "_part").select(*df.columns, (F.col("_place") + F.col("_shift")).alias(seq_col))
