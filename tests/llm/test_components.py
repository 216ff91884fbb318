import gc
import re
import time

from driftline.llm.components import checkpoint_root, stored


def _shuffles(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return set(re.findall(r"shuffle_\d+_", disk.getAllFiles().mkString(" ")))


def test_stored_rows_leave_no_shuffle_files(spark):
    checkpoint_root(spark)
    before = _shuffles(spark)
    rows = spark.range(1000).repartition(3, "id")
    kept = stored(rows)
    until = time.time() + 20
    while _shuffles(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffles(spark) - before
    assert kept.count() == rows.count() == 1000


def test_shuffle_files_go_before_python_collects_its_garbage(spark):
    checkpoint_root(spark)
    before = _shuffles(spark)
    gc.disable()
    try:
        rows = spark.range(1000).repartition(3, "id")
        kept = stored(rows.groupBy("id").count())
        until = time.time() + 20
        while _shuffles(spark) - before and time.time() < until:
            time.sleep(0.2)
        assert not _shuffles(spark) - before
    finally:
        gc.enable()
    assert kept.count() == rows.count() == 1000
