"""What jobs write beside their result, and what a failed or repeated run leaves behind."""

import os

import pytest
from pyspark.sql import functions as F

from driftline.plans import contacts as C
from driftline.plans import messages as M
from driftline.plans import stores as T
from driftline.sinks.tables import TableMissingError, create_table_if_missing, run_table
from tests import brute as B
from tests.compare import assert_same


@pytest.fixture()
def stores(spark, tmp_path):
    names = [run_table(kind, str(tmp_path)) for kind in ("contacts", "enriched", "cells", "rejects")]
    for name, schema in zip(names, (C.CONTACTS_SCHEMA, C.ENRICHED_SCHEMA, C.CELL_SCHEMA)):
        create_table_if_missing(spark, name, schema, str(tmp_path / name))
    return names


def lines_of(spark, *lines):
    return spark.createDataFrame([("f", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no long, line string")


def test_failed_cell_write_keeps_both_stores(spark, stores, monkeypatch, tmp_path):
    contacts, enriched, cells, rejects = stores
    C.load_two_stores(lines_of(spark, "a,b,1"), contacts, cells)
    replies = spark.createDataFrame([], "request_key string, status_code int, body string, elapsed_ms int")
    load = lambda: C.enrich_and_load(lines_of(spark, "c,d,2", "e,f,x"), replies, enriched, cells, rejects, str(tmp_path / rejects))
    merge = C.merge_cells
    monkeypatch.setattr(C, "merge_cells", lambda *a: merge(*a).withColumn("version", F.raise_error(F.lit("disk full")).cast("long")))
    with pytest.raises(Exception, match="disk full"):
        C.load_two_stores(lines_of(spark, "c,d,2"), contacts, cells)
    with pytest.raises(Exception, match="disk full"):
        load()
    assert [r["name"] for r in spark.table(contacts).collect()] == ["a"]
    assert [bytes(r["row_key"]) for r in spark.table(cells).collect()] == [b"a,b,1"]
    assert spark.table(enriched).isEmpty() and spark.table(rejects).isEmpty()
    monkeypatch.undo()
    load()
    load()
    assert [r["line"] for r in spark.table(rejects).collect()] == ["e,f,x"]
    assert [r["name"] for r in spark.table(enriched).collect()] == ["c"]
    with pytest.raises(TableMissingError):
        C.load_two_stores(lines_of(spark, "a,b,1"), "no_such_table", cells)


def test_rejects_and_quarantine_tables(spark, tables, tmp_path):
    for _ in range(2):
        rows = C.reject_malformed(spark, tables, run_dir=str(tmp_path / "r"))
        checked = M.payload_quarantine(spark, tables, run_dir=str(tmp_path / "q"))
    assert spark.table(run_table("rejects", str(tmp_path / "r"))).count() == rows.where("status = 'rejected'").count() > 0
    assert spark.table(run_table("quarantine", str(tmp_path / "q"))).count() == checked.where("reason is not null").count() > 0


def test_cell_history(spark, tables):
    versions = {}
    for r in B.rows(tables, "cell_versions"):
        cell = versions.setdefault((r["row_key"], r["family"], r["qualifier"]), {})
        cell[r["version"]] = max(cell.get(r["version"], b""), r["value"])
    expected = [(*key, v, cell[v], n, n <= 3) for key, cell in versions.items() for n, v in enumerate(sorted(cell, reverse=True), 1)]
    assert_same(T.cells_history(spark, tables), expected)
