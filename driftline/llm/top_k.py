"""Exact top-k search by inner product with the threshold algorithm over sorted lists.

Vectors lie in blocks. Each block keeps, for every dimension, its vectors sorted by that
component. A query reads all lists from their favourable ends at once, scores each vector it
meets, and stops when the best score that an unseen vector could still have, the threshold, is
below the k-th score so far. The best of all blocks are merged, ties going to the smaller id.

Components are scaled to integers first, so scores are exact. Vectors that are null, or hold a
null or non-finite component, take no part. Shorter vectors count as if filled up with zeros.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.sources.tables import read_table
from driftline.storage import checkpoint_root

K = 10
SCALE = 1024
# Vectors per block and queries per task: with 64 dimensions, 8 MB of lists and 1 MB of queries.
BLOCK = 8192
QUERY_BLOCK = 2048
# List entries that a query reads before it looks at the threshold again.
STEP = 64


class SortedLists:
    """One block of vectors with its per-dimension orders."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.orders = np.argsort(self.vectors, axis=0, kind="stable").T.copy()

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the block's k best vectors other than the query's own."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        ends = query[used] > 0
        seen = self.ids == query_id
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, STEP
        while depth < n:
            until = min(n, depth + step)
            lists = np.where(ends[:, None], self.orders[used, n - until : n - depth][:, ::-1], self.orders[used, depth:until])
            met = np.zeros(n, bool)
            met[lists.ravel() if len(used) else slice(None)] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            best = np.concatenate([best, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
            if not len(used) or seen.all():
                break
            threshold = self.vectors[lists[:, -1], used] @ query[used]
            if len(best) == k and threshold < scores[-1]:
                break
            depth, step = until, 2 * step
        return self.ids[best], scores


def top_k(vectors: DataFrame, is_query: F.Column, k: int = K) -> DataFrame:
    """Columns query_id, rank, vec_id, score for each row of `vectors` (vec_id, embedding) that is a query."""
    checkpoint_root(vectors.sparkSession)
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE))
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    vectors = vectors.filter(F.col("embedding").isNotNull() & fine).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))
    n, n_queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = -(-n // BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1

    def every(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    lists = vectors.select("vec_id", "x", dealt(blocks).alias("block"), every(query_blocks).alias("queries"))
    queries = vectors.filter(is_query).select("vec_id", "x", dealt(query_blocks).alias("queries"), every(blocks).alias("block"))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asked):
            width = max(rows["x"].map(len).max(), asked["x"].map(len).max())
            block = SortedLists(rows["vec_id"].to_numpy(), _matrix(rows["x"], width))
            for query_id, query in zip(asked["vec_id"], _matrix(asked["x"], width)):
                ids, scores = block.search(query_id, query, k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    key = ("block", "queries")
    found = lists.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(rows), width), np.int64)
    for k, row in enumerate(rows):
        matrix[k, : len(row)] = row
    return matrix


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.pmod("vec_id", F.lit(100)) == 0)
