"""Every stream job returns the same rows from one run as from two runs with new data in between."""

import os
import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from driftline.plans import streams as S
from tests.compare import assert_same


@pytest.fixture(scope="module")
def halves(sf01, tmp_path_factory):
    """Table folders with the first half of the rows, and the files that hold the second."""
    root = tmp_path_factory.mktemp("halves")
    for name, order in (("messages", "received_at"), ("contact_lines", "line_no"), ("text_lines", "line_no")):
        table = pq.read_table(f"{sf01}/{name}.parquet").sort_by(order)
        os.makedirs(root / "first" / f"{name}.parquet")
        middle = table.num_rows // 2
        pq.write_table(table.slice(0, middle), root / "first" / f"{name}.parquet" / "a.parquet")
        pq.write_table(table.slice(middle), root / f"{name}-b.parquet")
    return root


JOBS = {
    "windowed_counts": ["event_timestamp", "message"],
    "windowed_counts_dedup": None,
    "late_rows": None,
    "land_and_count": ["event_timestamp", "message"],
    "land_messages": None,
    "land_messages_by_topic": None,
    "tap_metrics": None,
    "topic_minute_volume": None,
    "decode_messages": None,
    "contacts_file_stream": None,
    "grep_files_stream": None,
}


@pytest.mark.parametrize("job", JOBS)
def test_restart_with_new_data(spark, halves, sf01, tmp_path, job):
    run, tables = getattr(S, job), str(tmp_path / "tables")
    shutil.copytree(halves / "first", tables)
    first = run(spark, tables, run_dir=str(tmp_path / "twice")).count()
    for name in ("messages", "contact_lines", "text_lines"):
        shutil.copy(halves / f"{name}-b.parquet", f"{tables}/{name}.parquet/b.parquet")
    twice = run(spark, tables, run_dir=str(tmp_path / "twice"))
    once = run(spark, sf01, run_dir=str(tmp_path / "once"))
    columns = JOBS[job] or once.columns
    assert first
    assert_same(twice.select(*columns), [tuple(r) for r in once.select(*columns).collect()])
    if job == "land_and_count":
        assert S.landed_rows(spark, str(tmp_path / "twice")).count() == S.landed_rows(spark, str(tmp_path / "once")).count()


def test_very_late_rows_still_count_in_minute_volumes(spark, halves, tmp_path):
    tables, run = str(tmp_path / "tables"), str(tmp_path / "run")
    shutil.copytree(halves / "first", tables)
    before = {(r["minute"], r["topic"]): r["rows"] for r in S.topic_minute_volume(spark, tables, run_dir=run).collect()}
    # Made up for the test: one more message for the first minute, received last of all.
    late = pq.read_table(f"{tables}/messages.parquet/a.parquet").slice(0, 1)
    pq.write_table(late, f"{tables}/messages.parquet/late.parquet")
    after = {(r["minute"], r["topic"]): r["rows"] for r in S.topic_minute_volume(spark, tables, run_dir=run).collect()}
    assert sum(after.values()) == sum(before.values()) + 1
    assert max(m for m, _ in after) - min(m for m, _ in after) > timedelta(hours=5)
