"""A SparkSession configured the way the jobs are designed to run.

Adaptive execution coalesces small shuffle partitions and splits skewed
join partitions at run time; file splits and shuffle partitions are sized
to about 128 MB so tasks fit in executor memory at any data size. The web
UI is off for batch and test runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "driftline", master: str | None = None, shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the defaults above, plus ``conf`` overrides.

    ``shuffle_partitions`` is the initial partition count AQE coalesces
    from: on a cluster, a few times the total executor cores.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(int(shuffle_partitions))
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
