"""Jobs over landed contact lines: parsing, rejects, enrichment and the two stores.

The contacts table holds ``name, email, count``; the cell store holds one
wide-column cell per loaded line. Loads replace the contacts table with an
atomic swap and merge cells into the store, so a failed run leaves both
readable as they were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.functions.literals import literal_rows
from driftline.operators.cells import CELL_COLUMNS, changed_cells, current_cells, merge_cells, to_cells as _to_cells
from driftline.operators.contacts import (
    REJECT_REASONS,
    classify_contacts,
    first_bad_line,
    good_rows,
    is_blank,
    reject_malformed as _reject_malformed,
    rejected_rows,
    split_contact_fields,
)
from driftline.operators.enrich import enrich_from_replies, reply_outcome
from driftline.operators.lookup import RECORDED, enrich_with_service, replay, with_recording
from driftline.sinks.tables import (
    TableMissingError,
    create_table_if_missing,
    fan_out,
    replace_table,
    save_side_table,
    switch_tables,
    write_version,
)
from driftline.sources.tables import read_table
from driftline.storage import new_run_dir

# Marker and write time of the cells a load writes (value bytes and microseconds).
RUN_VALUE = b"run_new"
RUN_VERSION = 1749427200000000

CONTACTS_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("email", T.StringType()), T.StructField("count", T.LongType())]
)
ENRICHED_SCHEMA = T.StructType([T.StructField("UUID", T.StringType()), *CONTACTS_SCHEMA.fields])
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("version", T.LongType()),
    ]
)


class LoadRejectedError(RuntimeError):
    """A strict load found a bad line and changed nothing."""


def contact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_lines")


def split_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = split_contact_fields(contact_lines(spark, data_dir))
    return s.select("file_name", "line_no", "n_fields", "name", "email", "count_text")


def reject_malformed(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every contact line as good or rejected; the run's rejects table holds the rejected ones with their reasons."""
    lines = contact_lines(spark, data_dir)
    rejects = rejected_rows(classify_contacts(lines)).select(*REJECTS_SCHEMA.fieldNames())
    save_side_table(rejects, "rejects", run_dir or new_run_dir(spark, "reject_malformed"), REJECTS_SCHEMA)
    return _reject_malformed(lines).select("file_name", "line_no", "status", "reason", "name", "email", "count")


def contacts_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct lines per reject reason, each reason listed even at zero."""
    c = classify_contacts(contact_lines(spark, data_dir)).where(F.col("reason").isNotNull())
    per = c.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("line").alias("distinct_lines"))
    wanted = literal_rows(spark, [(r,) for r in REJECT_REASONS], T.StructType([T.StructField("reason", T.StringType())]))
    return wanted.join(per, "reason", "left").select(
        "reason",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
    )


def contacts_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, blank, rejected and good lines, and a leading byte-order mark."""
    c = classify_contacts(contact_lines(spark, data_dir))
    blank = is_blank("line")
    rejected = F.col("reason").isNotNull()
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(~blank & ~rejected).alias("good"),
        F.coalesce(F.bool_or((F.col("line_no") == 1) & F.startswith("line", F.lit("\ufeff"))), F.lit(False)).alias("bom"),
    )


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_replies")


def lookup_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the service answered for the lines a load would send, per outcome."""
    sent = good_rows(classify_contacts(contact_lines(spark, data_dir))).select("line")
    r = _replies(spark, data_dir)
    j = sent.join(r, sent.line == r.request_key, "left")
    outcome = reply_outcome(F.col("status_code"), F.col("elapsed_ms"), F.col("body"))
    return j.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("line").alias("keys"))


def enrich_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contact line with the ID the service answered for the whole line, or ERROR."""
    lines = contact_lines(spark, data_dir)
    return enrich_from_replies(lines, _replies(spark, data_dir)).select("file_name", "line_no", "line", "UUID")


def enrich_lookup_live(spark: SparkSession, data_dir: str, max_attempts: int = 3) -> DataFrame:
    """Ask the lookup service about every contact line, with up to three calls each, and report the calls made.

    The service is a recording of its answers to first and repeated calls.
    """
    first = _replies(spark, data_dir).withColumn("attempt", F.lit(1))
    recording = first.unionByName(read_table(spark, data_dir, "lookup_retries"))
    lines = contact_lines(spark, data_dir).select("file_name", "line_no", "line")
    asked = with_recording(lines, recording, max_attempts=max_attempts)
    return enrich_with_service(asked, replay, transport_cols=(RECORDED,), max_attempts=max_attempts)


ENRICH_LOOKUP_LIVE_SQL = """
WITH attempts AS (
    SELECT request_key, 1 AS attempt, status_code, body, elapsed_ms FROM lookup_replies
    UNION ALL SELECT request_key, attempt, status_code, body, elapsed_ms FROM lookup_retries WHERE attempt <= 3
), answers AS (
    SELECT request_key, arg_min(body, attempt) AS body, min(attempt) AS attempt
    FROM attempts
    WHERE status_code BETWEEN 200 AND 299 AND elapsed_ms < 10000 AND body IS NOT NULL
    GROUP BY request_key
)
SELECT file_name, line_no, line, coalesce(body, 'ERROR') AS "UUID", coalesce(attempt, 3)::INTEGER AS calls
FROM contact_lines LEFT JOIN answers ON line = request_key
"""


def enrich_lookup_distinct(spark: SparkSession, data_dir: str, answers_dir: str | None = None) -> DataFrame:
    """Call the service once per distinct line, store the answers, then join them back.

    The stored answers are what every consumer reads, so the service is asked
    once per key even when several jobs use them.
    """
    lines = contact_lines(spark, data_dir)
    keys = lines.select("line").distinct()
    answers = enrich_from_replies(keys, _replies(spark, data_dir)).groupBy("line").agg(
        F.first("UUID").alias("UUID"), F.count(F.lit(1)).cast("int").alias("calls")
    )
    path = answers_dir or new_run_dir(spark, "lookup_answers")
    answers.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    return lines.join(stored, "line", "left").select("file_name", "line_no", "line", "UUID", "calls")


def two_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact lines without a cell and cells without a contact line, compared byte by byte.

    Each side is counted per key first, so a line repeated many times is one row in the comparison.
    """
    lines = contact_lines(spark, data_dir).where("line != ''").groupBy(F.encode("line", "UTF-8").alias("row_key"))
    loaded = (F.col("family") == "cf") & (F.col("qualifier") == "qualifier")
    cells = read_table(spark, data_dir, "cell_versions").where(loaded).groupBy("row_key")
    sides = lines.agg(F.count("*").alias("lines")).join(cells.agg(F.count("*").alias("cells")), "row_key", "full")
    missing = F.when(F.col("cells").isNull(), "cells").when(F.col("lines").isNull(), "lines")
    return sides.select("row_key", missing.alias("missing_from"), F.coalesce("lines", "cells").alias("n")).where("missing_from IS NOT NULL")


TWO_STORE_AUDIT_SQL = """
WITH lines AS (SELECT encode(line) AS row_key, count(*) AS n FROM contact_lines WHERE line != '' GROUP BY ALL),
cells AS (SELECT row_key, count(*) AS n FROM cell_versions WHERE family = 'cf' AND qualifier = 'qualifier' GROUP BY ALL)
SELECT row_key, 'cells' AS missing_from, n FROM lines WHERE row_key NOT IN (SELECT row_key FROM cells)
UNION ALL SELECT row_key, 'lines', n FROM cells WHERE row_key NOT IN (SELECT row_key FROM lines)
"""


def duplicate_contact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact lines that occur more than once across the landed files.

    A repeated line becomes repeated contacts rows and collapses into one
    cell, so loaders report them: the line, its occurrences, the number of
    files holding it, and its first occurrence by (file_name, line_no).
    """
    lines = contact_lines(spark, data_dir)
    return (
        lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.countDistinct("file_name").alias("files"),
            F.min(F.struct("file_name", "line_no")).alias("_first"),
        )
        .where(F.col("occurrences") > 1)
        .select("line", "occurrences", "files", F.col("_first.file_name").alias("first_file"), F.col("_first.line_no").alias("first_line_no"))
    )


def to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _to_cells(contact_lines(spark, data_dir), RUN_VALUE, RUN_VERSION)


def cells_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_cells(read_table(spark, data_dir, "cell_versions"), with_versions=True)


def cells_changed_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    new = _to_cells(contact_lines(spark, data_dir), RUN_VALUE, RUN_VERSION)
    return changed_cells(read_table(spark, data_dir, "cell_versions"), new)


def _merged_store(lines: DataFrame, store_table: str, value: bytes, version: int) -> DataFrame:
    return merge_cells(lines.sparkSession.table(store_table), _to_cells(lines, value, version)).select(*CELL_COLUMNS)


def upsert_cells(lines: DataFrame, store_table: str, value: bytes = RUN_VALUE, version: int = RUN_VERSION) -> str:
    """Merge one cell per non-empty line into the cell store table and publish it atomically.

    The merged store is written to a new folder before the table switches to
    it, so the merge may read the table it replaces and a failure keeps the
    old store. Re-running with the same value and version changes nothing.
    """
    return replace_table(_merged_store(lines, store_table, value, version), store_table)


def replace_contacts(lines: DataFrame, table: str) -> str:
    """Replace ``table`` with the good rows parsed from ``lines`` (atomic swap)."""
    good = good_rows(classify_contacts(lines)).select("name", "email", "count")
    return replace_table(good, table)


def load_two_stores(lines: DataFrame, contacts_table: str, cell_table: str) -> None:
    """Strict load: validate every line, then replace contacts and upsert cells.

    Any line with too many fields, an invalid count or no text fails the job
    before either store is touched; the error names one such line. Both new
    versions are written before either table switches to its own.
    """
    spark = lines.sparkSession
    for t in (contacts_table, cell_table):
        if not spark.catalog.tableExists(t):
            raise TableMissingError(f"table {t} does not exist")
    classified = classify_contacts(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = first_bad_line(classified).select("file_name", "line_no", "line", "reason").collect()
        if bad:
            b = bad[0]
            why = b["reason"] or "empty_line"
            raise LoadRejectedError(f"bad line {b['file_name']}:{b['line_no']} ({why}): {b['line']!r}")
        contacts = write_version(classified.select("name", "email", "count"), contacts_table)
        cells = write_version(_merged_store(classified, cell_table, RUN_VALUE, RUN_VERSION), cell_table)
        switch_tables(spark, {contacts_table: contacts, cell_table: cells})
    finally:
        classified.unpersist()


def enrich_and_load(lines: DataFrame, replies: DataFrame, enriched_table: str, cell_table: str, rejects_table: str, rejects_location: str) -> None:
    """Parse, set aside malformed lines, enrich good ones, replace the table, upsert cells.

    One read of the lines feeds three writes (rejects, enriched table,
    cells), so it is persisted for their duration. Rejected lines are never
    looked up; every non-empty raw line, rejected or not, gets its cell. The
    tables switch to their new contents only after all three are written, and
    the rejects are those of this load, so a retry repeats none.
    """
    spark = lines.sparkSession
    create_table_if_missing(spark, rejects_table, REJECTS_SCHEMA, rejects_location)
    versions: dict[str, str] = {}

    def save(table: str, rows: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], None]:
        return lambda c: versions.update({table: write_version(rows(c), table)})

    fan_out(
        classify_contacts(lines),
        [
            save(rejects_table, lambda c: rejected_rows(c)),
            save(enriched_table, lambda c: enrich_from_replies(good_rows(c), replies)),
            save(cell_table, lambda c: _merged_store(c, cell_table, RUN_VALUE, RUN_VERSION)),
        ],
    )
    switch_tables(spark, versions)


# Reference SQL (DuckDB dialect) over views of the input tables, used to check the jobs above.
CONTACT_FIELDS_SQL = """
SELECT *, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
               ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
FROM contact_lines
"""

CONTACT_REASONS_SQL = f"""
SELECT *, CASE WHEN len(f) > 3 THEN 'too_many_fields'
               WHEN f[3] IS NOT NULL AND NOT (regexp_full_match(f[3], '[+-]?[0-9]{{1,19}}') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL) THEN 'bad_count'
          END AS reason,
          CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]{{1,19}}') THEN TRY_CAST(f[3] AS BIGINT) END AS cnt
FROM ({CONTACT_FIELDS_SQL})
"""

SPLIT_CONTACTS_SQL = f"SELECT file_name, line_no, len(f)::INT AS n_fields, f[1] AS name, f[2] AS email, f[3] AS count_text FROM ({CONTACT_FIELDS_SQL})"

REJECT_MALFORMED_SQL = f"""
SELECT file_name, line_no, CASE WHEN reason IS NULL THEN 'good' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN f[1] END AS name, CASE WHEN reason IS NULL THEN f[2] END AS email,
       CASE WHEN reason IS NULL THEN cnt END AS count
FROM ({CONTACT_REASONS_SQL})
"""

CONTACTS_REJECT_SUMMARY_SQL = f"""
SELECT r.reason, count(c.line)::BIGINT AS lines, count(DISTINCT c.line)::BIGINT AS distinct_lines
FROM (VALUES ('too_many_fields'), ('bad_count')) AS r(reason) LEFT JOIN ({CONTACT_REASONS_SQL}) c ON c.reason = r.reason
GROUP BY r.reason
"""

CONTACTS_FILE_REPORT_SQL = f"""
SELECT file_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[\\x00-\\x20]*'))::BIGINT AS blank,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND NOT regexp_full_match(line, '[\\x00-\\x20]*'))::BIGINT AS good,
       coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS bom
FROM ({CONTACT_REASONS_SQL}) GROUP BY file_name
"""

LOOKUP_FAILURE_REPORT_SQL = f"""
SELECT CASE WHEN r.request_key IS NULL THEN 'no_reply' WHEN r.status_code NOT BETWEEN 200 AND 299 THEN 'bad_status'
            WHEN r.elapsed_ms >= 10000 THEN 'slow' WHEN r.body IS NULL THEN 'null_body' ELSE 'ok' END AS outcome,
       count(*)::BIGINT AS rows, count(DISTINCT c.line)::BIGINT AS keys
FROM ({CONTACT_REASONS_SQL}) c LEFT JOIN lookup_replies r ON r.request_key = c.line
WHERE c.reason IS NULL GROUP BY 1
"""

ENRICH_LOOKUP_SQL = """
SELECT c.file_name, c.line_no, c.line,
       CASE WHEN r.status_code BETWEEN 200 AND 299 AND r.elapsed_ms < 10000 AND r.body IS NOT NULL THEN r.body ELSE 'ERROR' END AS UUID
FROM contact_lines c LEFT JOIN lookup_replies r ON r.request_key = c.line
"""

TO_CELLS_SQL = """
SELECT encode(line) AS row_key, 'cf' AS family, 'qualifier' AS qualifier, encode('run_new') AS value, 1749427200000000::BIGINT AS version
FROM contact_lines WHERE line <> ''
"""

DUPLICATE_CONTACT_LINES_SQL = """
SELECT line, count(*)::BIGINT AS occurrences, count(DISTINCT file_name)::BIGINT AS files,
       min({'f': file_name, 'n': line_no}).f AS first_file, min({'f': file_name, 'n': line_no}).n AS first_line_no
FROM contact_lines GROUP BY line HAVING count(*) > 1
"""

CELLS_CURRENT_SQL = """
SELECT row_key, family, qualifier, value, version, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn,
         count(*) OVER (PARTITION BY row_key, family, qualifier)::BIGINT AS versions
  FROM cell_versions) WHERE rn = 1
"""

CELLS_CHANGED_BY_LOAD_SQL = f"""
WITH before AS (
  SELECT row_key, family, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn FROM cell_versions) WHERE rn = 1),
incoming AS (SELECT DISTINCT * FROM ({TO_CELLS_SQL})),
after AS (
  SELECT row_key, family, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
    FROM (SELECT * FROM before UNION ALL SELECT * FROM incoming)) WHERE rn = 1)
SELECT i.row_key, i.family, i.qualifier, b.value AS old_value, a.value AS new_value,
       CASE WHEN b.value IS NULL THEN 'new' ELSE 'updated' END AS change
FROM incoming i JOIN after a USING (row_key, family, qualifier) LEFT JOIN before b USING (row_key, family, qualifier)
WHERE b.value IS NULL OR b.value <> a.value
"""
