import numpy as np
import pytest
from pyspark.sql import functions as F

from driftline.llm.labelled import balanced_rows, held_out
from driftline.llm.quality import document_quality, fit_quality, score_quality
from driftline.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity


@pytest.mark.parametrize("query,label,size", [(document_quality, "quality", "sf0.1"), (document_toxicity, "toxic", "sf0.1"), (document_toxicity, "toxic", "sf0.01")])
def test_held_out_documents_are_ranked_well(spark, data_root, query, label, size):
    folder = f"{data_root}/{size}"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = query(spark, folder).filter("held_out").join(labels, "doc_id").filter(F.col(label).isNotNull()).toPandas()
    ranks = rows["score"].rank().to_numpy()
    good = rows[label].to_numpy() == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    print(label, len(rows), good.mean(), "area", area, "accuracy", (rows["predicted"] == rows[label]).mean())
    assert area > 0.9


@pytest.mark.parametrize("fit,score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_odd_texts_and_empty_tables(spark, fit, score):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "?", "x"), (3, "?", "x"), (4, "a word " * 50_000, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, 1), (4, 0), (5, None), (None, 1)], "doc_id long, label int")
    rows = score(docs, fit(docs, labels)).collect()
    assert len(rows) == 5 and all(0 <= r["score"] <= 1 and np.isfinite(r["score"]) for r in rows)
    assert len({r["score"] for r in rows if r["doc_id"] in (1, 2)}) == 1
    assert score(docs, fit(docs, labels.limit(0))).count() == 5
    assert score(docs.limit(0), fit(docs.limit(0), labels)).isEmpty()


def test_rare_labels_fill_up_to_half_of_the_rows(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 50 == 0).cast("int").alias("label"))
    usable = labels.filter(~held_out(F.col("doc_id")))
    toxic, clean = usable.filter("label = 1").count(), usable.filter("label = 0").count()
    for most, expected in [(20, (10, 10)), (200, (200 - toxic, toxic)), (5000, (clean, toxic))]:
        rows, shift = balanced_rows(docs, labels, most)
        counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        assert (counts[0], counts[1]) == expected
        assert np.isclose(shift + np.log(counts[1] / counts[0]), np.log(toxic / clean))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_threshold_parts_good_from_bad_documents(spark, data_root, size):
    folder = f"{data_root}/{size}"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null")
    rows = document_quality(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    right = (rows["predicted"] == rows["quality"]).groupby(rows["quality"]).mean()
    assert right[0] >= 0.8 and right[1] >= 0.95
