"""Distributed union-find: the smallest id that each id of an edge list can reach.

Every task first joins its own edges, which leaves at most one edge per id and task. Then large
and small stars alternate: each id hands its smallest neighbour to its other neighbours, until
every id points straight at the smallest of its component. An id with very many edges costs a
partial minimum and a join on a unique key, which Spark can split; its edges are never gathered.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.storage import checkpoint_root

# Edges that a task joins together before it hands them on: 16 MB.
EDGES_AT_ONCE = 1_000_000
# Spark's setting to delete the shuffle files of a query when it ends.
FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """`rows` as a checkpoint, without the shuffle files that led to it.

    By itself, Spark keeps shuffle files until Python and the JVM have both collected all that refers
    to them, which long jobs rarely see before they end. What runs here is a copy of the plan, made
    while a setting tells Spark to drop its shuffle files once the checkpoint is written; no other
    query is touched. Earlier checkpoints that nothing refers to any more can only go with the
    garbage. Python's goes first, since the JVM hears of it with a delay.
    """
    gc.collect()
    conf = rows.sparkSession.conf
    before = conf.get(FILE_CLEANUP, None)
    conf.set(FILE_CLEANUP, "true")
    rows = rows.select("*")
    if before is None:
        conf.unset(FILE_CLEANUP)
    else:
        conf.set(FILE_CLEANUP, before)
    rows = rows.checkpoint()
    rows.sparkSession._jvm.System.gc()
    return rows


def joined_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 the smallest node that each reaches over the edges a[i] - b[i]."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def _join_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def joined(edges: np.ndarray) -> pd.DataFrame:
        ids, places = np.unique(edges, return_inverse=True)
        places = places.reshape(-1, 2)
        roots = ids[joined_labels(len(ids), places[:, 0], places[:, 1])]
        moved = roots != ids
        return pd.DataFrame({"u": ids[moved], "v": roots[moved]})

    held: list[np.ndarray] = []
    for edges in batches:
        held.append(edges[["u", "v"]].to_numpy(np.int64))
        if sum(map(len, held)) >= EDGES_AT_ONCE:
            yield joined(np.concatenate(held))
            held = []
    if held:
        yield joined(np.concatenate(held))


def _are_stars(edges: DataFrame) -> bool:
    """Whether each id has at most one edge down, and none if others point at it."""
    ends = edges.select("u", F.lit(1).alias("down"), F.lit(0).alias("up"))
    ends = ends.union(edges.select("v", F.lit(0), F.lit(1))).groupBy("u").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return ends.filter("down > 1 or down = 1 and up = 1").isEmpty()


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Edges run from the larger id u to the smaller v, before and after."""
    near = edges.union(edges.select("v", "u")) if large else edges
    lowest = near.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    handed = near.join(lowest, "u")
    if large:
        handed = handed.filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        handed = handed.select(F.explode(F.array(F.struct("v", "low"), F.struct(F.col("u").alias("v"), "low")))).select(
            F.col("col.v").alias("u"), F.col("col.low").alias("v")
        )
    return handed.filter("u > v").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Columns id and component, for every id of `edges` (two columns of longs) but the smallest ones."""
    checkpoint_root(edges.sparkSession)
    edges = edges.toDF("u", "v").mapInPandas(_join_locally, "u long, v long").distinct()
    edges = stored(edges)
    while not _are_stars(edges):
        edges = stored(_stars(_stars(edges, large=True), large=False))
    return edges.toDF("id", "component")
