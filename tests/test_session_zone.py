"""Results do not depend on the session time zone."""

import pytest

from driftline.plans import messages as M
from driftline.plans import streams as S
from tests.compare import spark_rows

JOBS = [
    M.windowed_counts_batch,
    M.hot_key_share,
    M.event_ts_skew,
    M.play_event_kind_counts,
    M.key_rate_anomalies,
    M.windowed_counts_by_ts_attribute,
    M.delivery_latency_quantiles,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_any_zone(spark, sf01, job):
    utc = spark_rows(job(spark, sf01))
    for zone in ("America/Los_Angeles", "Asia/Kathmandu"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert spark_rows(job(spark, sf01)) == utc
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_replay_day_in_any_zone(spark, sf01, scratch):
    utc = spark_rows(S.message_replay(spark, sf01, topic_dir=f"{scratch}/a"))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        assert spark_rows(S.message_replay(spark, sf01, topic_dir=f"{scratch}/b")) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
