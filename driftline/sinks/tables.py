"""Catalog tables backed by Parquet folders.

``append_table`` creates a table from a declared schema when it is missing.
``replace_table`` never overwrites in place: it writes the new contents to a
fresh folder and then points the table at it, so a failed write leaves the
old rows readable. The same swap publishes a merged cell store, which may
read the very table it replaces.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableMissingError(RuntimeError):
    """The target of a replace does not exist."""


def run_table(prefix: str, run: str) -> str:
    """Catalog name of a run's table: the same for every restart of that run folder."""
    return f"{prefix}_{hashlib.sha1(run.encode('utf-8')).hexdigest()[:12]}"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table_if_missing(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the table's columns by name and cast them to its declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_table(df: DataFrame, name: str, schema: T.StructType, location: str) -> None:
    """Append rows, creating the table with ``schema`` at ``location`` if it is missing."""
    spark = df.sparkSession
    create_table_if_missing(spark, name, schema, location)
    conform(df, spark.table(name).schema).write.insertInto(name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise TableMissingError(name)


def write_version(df: DataFrame, name: str) -> str:
    """Write the next contents of an existing table to a new folder; readers still see the old ones.

    The rows are cast to the table's declared schema. Returns the folder for
    ``switch_tables``. Old version folders are left for the owner to expire.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        raise TableMissingError(f"table {name} does not exist")
    root = table_location(spark, name).rstrip("/") + "-versions"
    target = f"{root}/v-{uuid.uuid4().hex[:16]}"
    conform(df, spark.table(name).schema).write.mode("errorifexists").parquet(target)
    return target


def switch_tables(spark: SparkSession, versions: dict[str, str]) -> None:
    """Point each table at its new folder; if one cannot switch, those before it switch back."""
    before: dict[str, str] = {}
    try:
        for name, target in versions.items():
            old = table_location(spark, name)
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
            before[name] = old
            spark.sql(f"REFRESH TABLE {name}")
    except Exception:
        for name, old in before.items():
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{old}'")
            spark.sql(f"REFRESH TABLE {name}")
        raise


def replace_table(df: DataFrame, name: str) -> str:
    """Atomically replace a table's contents; fails if the table does not exist. Returns the new location."""
    target = write_version(df, name)
    switch_tables(df.sparkSession, {name: target})
    return target


def save_side_table(df: DataFrame, prefix: str, run: str, schema: T.StructType) -> str:
    """Store a run's side output as a catalog table; another attempt of the run replaces it. Returns its name."""
    name = run_table(prefix, run)
    create_table_if_missing(df.sparkSession, name, schema, f"{run}/{prefix}")
    replace_table(df, name)
    return name


def fan_out(df: DataFrame, branches) -> None:
    """Feed one input to several independent writes, computing it once.

    ``branches`` are callables taking the DataFrame. The input is persisted
    (spilling to disk when large) for the duration of the writes; nothing
    coordinates the branches, so one may commit while another fails.
    """
    from pyspark import StorageLevel

    shared = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for branch in branches:
            branch(shared)
    finally:
        shared.unpersist()


def register_folder_table(spark: SparkSession, name: str, schema: T.StructType, folder: str) -> None:
    """Create, if missing, a catalog table with ``schema`` over a folder written batch by batch.

    Every Parquet file below the folder is part of the table (per-batch
    sub-folders included, read recursively rather than as partitions), so
    exactly-once per-batch writes show up as appended rows.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{folder}'"
    )
    # A session remembers the files of a table that it has read before.
    spark.sql(f"REFRESH TABLE {name}")
