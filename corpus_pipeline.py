"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a table that is written as Parquet and read
back as the next stage's documents. All stages but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.decontaminate import without_contaminated_documents
from driftline.llm.line_duplicates import without_repeated_lines
from driftline.llm.near_duplicates import link_documents
from driftline.llm.packing import pack, tokenizer_file
from driftline.llm.quality import fit_quality, score_quality
from driftline.sources.tables import read_table
from driftline.storage import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels of the documents given."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    good = score_quality(docs, fit_quality(docs, labels)).filter("predicted = 1")
    return docs.join(good, "doc_id", "left_semi")


def without_line_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat earlier ones; documents that lose all their text go."""
    left = without_repeated_lines(docs).filter("n_removed = 0 or text != ''")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by runs of five words."""
    return docs.join(link_documents(docs).filter("doc_id = component_id"), "doc_id", "left_semi").select(docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    clean = without_contaminated_documents(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(clean, "doc_id", "left_semi").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4,096."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_line_repeats),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`; each stage's table is written before the next one starts."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
