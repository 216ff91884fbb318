"""Text-file sinks: one file per key, and one unsharded file.

Spark writes part files in parallel into a staging folder inside the
output folder; the driver then renames finished part files to their final
names with the Hadoop FileSystem API (metadata only, no data through the
driver).
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.storage import hadoop_fs


def _part_files(fs, folder_path):
    out = []
    for st in fs.listStatus(folder_path):
        name = st.getPath().getName()
        if st.isFile() and name.startswith("part-"):
            out.append(st.getPath())
    return sorted(out, key=lambda p: p.getName())


def _move_into_place(spark, fs, src, target: str, overwrite: bool) -> None:
    jvm = spark._jvm
    dst = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dst) and not overwrite:
        raise FileExistsError(target)
    # Replaces an earlier run's file in one step, so readers always find one.
    how = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    how[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(src, fs.makeQualified(dst), how)
    # A checksumming file system moves the part file's checksum sidecar along;
    # it was written by this run, so drop it to leave exactly the named file.
    sidecar = jvm.org.apache.hadoop.fs.Path(dst.getParent(), f".{dst.getName()}.crc")
    if fs.exists(sidecar):
        fs.delete(sidecar, False)


def write_file_per_key(
    df: DataFrame,
    key_col: str,
    line_col: str,
    out_dir: str,
    suffix: str = ".txt",
    overwrite: bool = False,
) -> list[str]:
    """Write one UTF-8 file ``<key><suffix>`` per key holding its lines, each followed by ``\\n``.

    Keys without lines get no file; files of other keys already in
    ``out_dir`` are kept. Empty keys are rejected. All lines of one key pass
    through one writer task, as one file requires; the rest of the plan stays
    parallel. Returns the written paths.
    """
    spark = df.sparkSession
    stage = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (
        df.select(F.col(key_col).alias("_key"), F.col(line_col).alias("value"))
        .repartition("_key")
        .write.partitionBy("_key")
        .text(stage)
    )
    fs, stage_path = hadoop_fs(spark, stage)
    names = [st.getPath().getName() for st in fs.listStatus(stage_path)]
    if "_key=__HIVE_DEFAULT_PARTITION__" in names:
        fs.delete(stage_path, True)
        raise ValueError("empty or null key: no file name for it")
    written = []
    for st in fs.listStatus(stage_path):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("_key=")):
            continue
        parts = _part_files(fs, st.getPath())
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {name}, found {len(parts)}")
        key = unquote(name[len("_key="):])
        target = f"{out_dir.rstrip('/')}/{name[len('_key='):]}{suffix}"
        _move_into_place(spark, fs, parts[0], target, overwrite)
        written.append((key, target))
    fs.delete(stage_path, True)
    return [t for _, t in sorted(written)]


def write_sharded_per_key(
    df: DataFrame,
    key_col: str,
    line_col: str,
    out_dir: str,
    shards: int,
) -> str:
    """Write each key's lines as up to ``shards`` text files under ``<out_dir>/<key>/``.

    For keys too large for one writer: rows of a key are spread over
    ``shards`` tasks by a hash of the line and its position, so a key holding
    most of the input is written in parallel. Every line is written once,
    followed by ``\n``. Returns ``out_dir``.
    """
    salt = F.pmod(F.xxhash64(F.col("value"), F.monotonically_increasing_id()), F.lit(int(shards)))
    (
        df.select(F.col(key_col).alias(key_col), F.col(line_col).alias("value"))
        .withColumn("_shard", salt)
        .repartition(key_col, "_shard")
        .drop("_shard")
        .write.partitionBy(key_col)
        .mode("errorifexists")
        .text(out_dir)
    )
    return out_dir


def write_single_file(
    df: DataFrame,
    line_col: str,
    out_dir: str,
    prefix: str,
    suffix: str = ".txt",
    keep_order: bool = False,
    overwrite: bool = False,
) -> str:
    """Write every row's ``line_col`` to one unsharded file ``<prefix><suffix>``, each line ending in ``\\n``.

    Upstream work stays parallel; only the final write is one task. With
    ``keep_order`` a globally sorted input keeps its order (its sorted
    partitions are concatenated, not re-sorted).
    """
    spark = df.sparkSession
    stage = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    lines = df.select(F.col(line_col).alias("value"))
    lines = lines.coalesce(1) if keep_order else lines.repartition(1)
    lines.write.text(stage)
    fs, stage_path = hadoop_fs(spark, stage)
    parts = _part_files(fs, stage_path)
    target = f"{out_dir.rstrip('/')}/{prefix}{suffix}"
    if not parts:
        fs.create(spark._jvm.org.apache.hadoop.fs.Path(f"{stage}/part-00000.txt")).close()
        parts = _part_files(fs, stage_path)
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file, found {len(parts)}")
    _move_into_place(spark, fs, parts[0], target, overwrite)
    fs.delete(stage_path, True)
    return target
