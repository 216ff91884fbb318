"""Queries whose target tables must exist before the job runs.

Each function first registers the tables the job writes into (an empty
contacts table with its declared schema, and a cell store table over the
current cell_versions rows), then runs the library job and reads back the
result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators.cells import version_history
from driftline.plans import contacts as C
from driftline.sinks.tables import create_table_if_missing, replace_table
from driftline.sources.tables import read_table
from driftline.storage import new_run_dir


def _names(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def _contacts_table(spark: SparkSession, run: str, schema=C.CONTACTS_SCHEMA) -> str:
    name = _names("contacts")
    create_table_if_missing(spark, name, schema, f"{run}/{name}")
    return name


def _cell_store(spark: SparkSession, data_dir: str, run: str) -> str:
    name = _names("cells")
    create_table_if_missing(spark, name, C.CELL_SCHEMA, f"{run}/{name}")
    replace_table(read_table(spark, data_dir, "cell_versions").select(*C.CELL_SCHEMA.fieldNames()), name)
    return name


def replace_contacts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "replace_contacts_table")
    table = _contacts_table(spark, run)
    C.replace_contacts(C.contact_lines(spark, data_dir), table)
    return spark.table(table)


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "upsert_cells")
    store = _cell_store(spark, data_dir, run)
    C.upsert_cells(C.contact_lines(spark, data_dir), store)
    return spark.table(store)


def cells_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each cell; the store is replaced by the versions that its limit of three retains."""
    store = _cell_store(spark, data_dir, new_run_dir(spark, "cells_history"))
    history = version_history(read_table(spark, data_dir, "cell_versions"))
    replace_table(history.where("retained"), store)
    return history


def load_two_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "load_two_stores")
    contacts = _contacts_table(spark, run)
    cells = _cell_store(spark, data_dir, run)
    try:
        C.load_two_stores(C.contact_lines(spark, data_dir), contacts, cells)
    except C.LoadRejectedError:
        pass
    return spark.table(contacts)


def enrich_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "enrich_and_load")
    enriched = _contacts_table(spark, run, C.ENRICHED_SCHEMA)
    cells = _cell_store(spark, data_dir, run)
    rejects = _names("rejects")
    C.enrich_and_load(
        C.contact_lines(spark, data_dir),
        read_table(spark, data_dir, "lookup_replies"),
        enriched,
        cells,
        rejects,
        f"{run}/{rejects}",
    )
    return spark.table(enriched)
