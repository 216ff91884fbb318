"""Text-line jobs against plain-Python versions of their rules."""

import os

import pytest
from tests import brute as B
from tests.compare import assert_same


@pytest.fixture(scope="module")
def lines(tables):
    return B.rows(tables, "text_lines")


def test_routing_edge_cases(spark):
    from driftline.operators.routing import route_by_keyword

    df = spark.createDataFrame(
        [("ring then red",), ("a string",), ("RED",), ("",), ("timeouts and retry",), ("Timeout",)], "line string"
    )
    got = [r["label"] for r in route_by_keyword(df, keywords=("red", "ring")).collect()]
    assert got == ["red", "ring", "Unknown", "Unknown", "Unknown", "Unknown"]
    got = [r["label"] for r in route_by_keyword(df).collect()]
    assert got == ["Unknown", "Unknown", "Unknown", "Unknown", "timeout", "Unknown"]


def test_sharded_layout_writes_every_line_once(spark, tables, lines, scratch):
    from driftline.operators.routing import route_by_keyword
    from driftline.sinks.files import write_sharded_per_key
    from driftline.sources.tables import read_table

    out = write_sharded_per_key(route_by_keyword(read_table(spark, tables, "text_lines")), "label", "line", os.path.join(scratch, "sharded"), shards=4)
    back = spark.read.text(out)
    assert_same(back, [(r["line"], B.label_of(r["line"])) for r in lines], ["value", "label"])
