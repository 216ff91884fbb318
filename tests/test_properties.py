"""Property tests on generated inputs (each example is one small DataFrame)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftline.functions import java_split, word_count
from driftline.operators.cells import merge_cells
from driftline.operators.contacts import classify_contacts, good_rows, rejected_rows
from driftline.operators.routing import route_by_keyword
from tests import brute as B

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
PIECE = st.sampled_from(list("ab ,\"7+-\té") + ["timeout", "retry", "denied", "Timeout"])
TEXT = st.lists(PIECE, max_size=10).map("".join)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_split_and_words_match_a_plain_splitter(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: (list(r.f), r.w) for r in df.select("i", java_split("line").alias("f"), word_count("line").alias("w")).collect()}
    assert got == {i: (B.java_split(s), B.words(s)) for i, s in enumerate(lines)}


@SETTINGS
@given(st.lists(TEXT, min_size=0, max_size=30))
def test_routing_keeps_every_line_once(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = [(r.i, r.label) for r in route_by_keyword(df).collect()]
    assert sorted(got) == [(i, B.label_of(s)) for i, s in enumerate(lines)]


@SETTINGS
@given(st.lists(TEXT, min_size=0, max_size=30))
def test_good_plus_rejected_is_the_input(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    c = classify_contacts(df)
    good = [r.i for r in good_rows(c).collect()]
    bad = [r.i for r in rejected_rows(c).collect()]
    assert sorted(good + bad) == list(range(len(lines)))
    assert not set(good) & set(bad)


CELL = st.tuples(st.sampled_from([b"a", b"b", b"\x80"]), st.sampled_from(["cf", "meta"]), st.binary(max_size=2), st.integers(0, 3))


@SETTINGS
@given(st.lists(CELL, max_size=15), st.lists(CELL, max_size=15))
def test_upsert_is_idempotent_and_keeps_the_newest(spark, store_rows, new_rows):
    schema = "row_key binary, family string, qualifier string, value binary, version bigint"
    store = spark.createDataFrame([(k, f, "q", v, n) for k, f, v, n in store_rows], schema)
    new = spark.createDataFrame([(k, f, "q", v, n) for k, f, v, n in new_rows], schema)
    once = merge_cells(store, new)
    twice = merge_cells(once, new)
    key = lambda r: (bytes(r.row_key), r.family, r.qualifier, bytes(r.value), r.version)
    a, b = sorted(map(key, once.collect())), sorted(map(key, twice.collect()))
    assert a == b
    best = {}
    for k, f, v, n in store_rows + new_rows:
        cur = best.get((k, f))
        if cur is None or (n, v) > cur:
            best[(k, f)] = (n, v)
    assert a == sorted((k, f, "q", v, n) for (k, f), (n, v) in best.items())
