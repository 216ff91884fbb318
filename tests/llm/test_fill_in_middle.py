import re
from hashlib import sha256

from driftline.llm import fill_in_middle as fim


def expected(doc_id, text):
    """The output stated directly: cut the whole text, join the parts."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    assert "".join(units) == text
    h = [int(sha256(f"42:{doc_id}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_restored_texts(spark):
    # Made-up texts: odd white space, marks as text, non-ASCII letters, long ones and one unbroken word.
    texts = [None, "", " ", "a", "  a  b ", "x\ty\r\nz \x0b\x0c", "has <P> in it", "< P> <M", "é ü  漢字 😀 end", "word " * 30_000, "q" * 100_000, "a\n" * 9000]
    rows = [(k, texts[k % len(texts)], "other") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(5)
    full = {r["doc_id"]: r for r in fim.fill_in_middle(docs).collect()}
    short = {r["doc_id"]: r for r in fim.output_digests(docs).collect()}
    assert len(full) == len(short) == len(rows)
    forms = set()
    for doc_id, text, _ in rows:
        want = expected(doc_id, text)
        assert tuple(full[doc_id])[1:] == want
        digests = sha256(want[4].encode()).hexdigest(), sha256((text or "").encode()).hexdigest()
        assert tuple(short[doc_id])[1:] == (*want[:4], *digests)
        forms.add(want[1])
    assert forms == {"plain", "psm", "spm"}


def test_repeated_and_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "one two"), (7, "one two"), (7, "three"), (None, "four five"), (None, None)], "doc_id long, text string")
    restored = sorted(r["restored_sha256"] for r in fim.output_digests(docs).collect())
    assert restored == sorted(sha256(t.encode()).hexdigest() for t in ("one two", "one two", "three", "four five", ""))
    assert fim.output_digests(docs.limit(0)).isEmpty()


def test_restoring_sorts_without_a_second_shuffle(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    lineage = fim.source_pieces(fim.output_pieces(docs)).toDebugString().decode()
    assert lineage.count("PairwiseRDD") == 1
