import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from driftline.llm.languages import LONGEST, ContextTree, document_languages, learn_languages, predict_languages, runs


def code_length(training, text):
    """Bits for `text`, byte by byte, from plain dictionaries."""
    after = defaultdict(Counter)
    for t in training:
        data = bytes(LONGEST) + t.encode().lower()
        for i in range(LONGEST, len(data)):
            for k in range(LONGEST + 1):
                after[data[i - k : i]][data[i]] += 1
    bits, data = 0.0, bytes(LONGEST) + text.encode().lower()
    for i in range(LONGEST, len(data)):
        for k in range(LONGEST, -1, -1):
            seen = after.get(data[i - k : i])
            if not seen:
                continue
            total = seen.total() + len(seen)
            if data[i] in seen:
                bits -= math.log2(seen[data[i]] / total)
                break
            bits -= math.log2(len(seen) / total)
        else:
            bits += 8
    return bits


def test_code_lengths_equal_the_direct_rule():
    training = ["the cat sat on the mat", "the dog", "", "A hat, a cap"]
    tree = ContextTree(*np.unique(runs(training)[0], return_counts=True))
    texts = ["the cat", "", "zzz 漢字", "a", "at the DOG " * 30]
    found, starts = runs(texts)
    bits = tree.bits(found)
    for text, a, b in zip(texts, starts[:-1], starts[1:]):
        assert math.isclose(bits[a:b].sum(), code_length(training, text), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_held_out_documents_get_their_language(spark, data_root, size):
    folder = f"{data_root}/{size}"
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text").distinct()
    rows = document_languages(spark, folder).filter("held_out").join(langs, "doc_id").filter("lang is not null and lang_pred != 'und'").toPandas()
    wrong = rows[rows["lang"] != rows["lang_pred"]]
    print(len(rows), len(wrong), wrong[["lang", "lang_pred", "score"]].head(10), wrong["text"].str[:80].tolist()[:10])
    assert len(wrong) <= 0.02 * len(rows)


def test_odd_texts_and_empty_tables(spark):
    # Made-up rows: no text, no letters, a long text, repeated ids and rows.
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 - 7!", "x"), (4, "hello there", "x"), (4, "hello there", "x"), (5, "bonjour " * 40_000, "y"), (None, "é", None)]
    docs = spark.createDataFrame(rows + [(k, ("hello", "bonjour")[k % 2], "xy"[k % 2]) for k in range(10, 40)], "doc_id long, text string, lang string")
    found = predict_languages(docs, learn_languages(docs)).collect()
    assert len(found) == docs.count() and all(0 <= r["score"] <= 1 for r in found)
    by_id = {r["doc_id"]: r["lang_pred"] for r in found}
    assert [by_id[k] for k in (1, 2, 3, 5)] == ["und", "und", "und", "y"] and by_id[None] in ("x", "y")
    assert {r["lang_pred"] for r in predict_languages(docs, learn_languages(docs.limit(0))).collect()} == {"und"}
    assert predict_languages(docs.limit(0), learn_languages(docs)).isEmpty()
