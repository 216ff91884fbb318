"""Links documents with nearly the same words, by a set similarity join along chosen paths.

A document's set are its distinct runs of consecutive words. Equal sets are joined first. Each
tree then deals the remaining sets to nodes by one minwise token after another, until nodes are
small enough to compare their members' signatures. Independent trees make up for pairs that one
tree separates: two levels keep a pair with a similarity of 0.8 together with probability 0.64,
so 12 trees miss it once in 200,000 times. Groups of likely pairs are confirmed on full sets.

Words are separated by ASCII white space, after lower-casing A-Z. A text with fewer words than a
run is one run; a null, empty or blank text has an empty set and is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.minwise import branch, candidate_groups, confirmed_groups, signatures
from driftline.llm.words import in_pieces, mix, shingles, white_space_words
from driftline.sources.tables import read_table
from driftline.storage import checkpoint_root

SIMILARITY = 0.8
TREES = 12


def _fingerprints(elements: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set, which do not depend on the order of its elements."""
    return tuple(np.add.reduceat(mix(elements ^ np.uint64(seed)), starts).view(np.int64) for seed in (1, 2))


def link_documents(docs: DataFrame, words: int = 5, similarity: float = SIMILARITY, trees: int = TREES) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable)."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = white_space_words()
        for batch in batches:
            for piece in in_pieces(batch["text"]):
                rows = batch.iloc[piece]
                sets = shingles(split(rows["text"].tolist()), words)
                sizes = np.array([len(s) for s in sets])
                filled = sizes > 0
                ids = rows["doc_id"].to_numpy()
                first, second, signed = ids.copy(), np.zeros_like(ids), np.full(len(ids), None)
                if filled.any():
                    elements, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled]
                    first[filled], second[filled] = _fingerprints(elements, starts)
                    signed[filled] = signatures(elements, starts)
                yield pd.DataFrame({"doc_id": ids, "n_shingles": sizes, "first": first, "second": second, "signature": signed})

    described = docs.mapInPandas(
        describe, "doc_id long, n_shingles long, first long, second long, signature binary"
    ).checkpoint()
    key = ["n_shingles", "first", "second"]
    distinct = described.groupBy(*key).agg(F.min("doc_id").alias("id"))
    signed = described.filter("n_shingles > 0").join(distinct.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    signed = signed.select(F.col("doc_id").alias("id"), "signature", "n_shingles").checkpoint()

    roots = signed.select(F.explode(F.array(*[F.xxhash64(F.lit(t)) for t in range(trees)])).alias("node"), "id", "signature")
    nodes = branch(branch(roots, similarity), similarity)
    groups = candidate_groups(signed.select("id", "signature"), nodes, similarity)
    rows = signed.select("id", F.col("n_shingles").alias("size")).join(docs.withColumnRenamed("doc_id", "id"), "id")

    def to_sets(texts: list[str]) -> list[np.ndarray]:
        split = white_space_words()
        return [s for piece in in_pieces(texts) for s in shingles(split(texts[piece]), words)]

    linked = confirmed_groups(rows, groups, to_sets, similarity)
    components = distinct.join(linked, "id", "left").select(*key, F.coalesce("component", "id").alias("component_id"))
    return described.select("doc_id", *key).join(components, key).select("doc_id", "n_shingles", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to, by its runs of two words."""
    linked = link_documents(read_table(spark, data_dir, "documents"), words=2)
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))
