from collections import defaultdict

import numpy as np

from driftline.llm import packing
from driftline.llm.packing import pack, tokenizer_file


def test_round_trip_and_little_padding(spark, sf01):
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").limit(300)
    # Made-up odd rows: null, empty, special tokens as text, and an unbroken long one.
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "a </s> b <s>"), (-4, "ab" * 30_000), (-5, "don't — stop…  now\r\n")], docs.schema)
    docs = docs.union(odd).cache()
    pieces = pack(docs.repartition(3), tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for doc_id, text in docs.collect():
        own = sorted(by_doc.pop(doc_id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    assert not by_doc
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        size = sum(p["length"] for p in own)
        assert size <= 4096 and size & (size - 1) == 0  # full, or a power of two: no padding
    assert pack(docs.limit(0), tokenizer_file()).isEmpty()


def test_word_ids_stay_right_when_the_memory_is_full(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "MOST_WORDS", 40)
    known, plain = packing.WordTokenizer(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    # Made-up words, some of which come back after they were forgotten.
    for k in range(12):
        texts = [" ".join(f"word{'abcdefg'[i % 7]}{chr(97 + i)} it's" for i in range(k, k + 9)), "", "the same words"]
        assert [ids.tolist() for ids in known.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(known._known) <= 40


def test_new_words_are_encoded_many_at_a_time(monkeypatch):
    from tokenizers import Tokenizer

    words, plain = packing.WordTokenizer(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    encode, given = words._encode, []
    monkeypatch.setattr(words, "_encode", lambda texts: given.extend(texts) or encode(texts))
    # Made-up words; the last text has letters that become two characters in lower case, marks and digits.
    texts = [" ".join(f"{a}{b}word" for a in "abcdefghijklmnopqrst" for b in "éuvwxyßσжあ"), "İstanbul ΟΔΟΣ it's e\u0301te\u0301 a1b2 … 한국어"]
    assert [ids.tolist() for ids in words.encode(texts[:1])] == [plain.encode(texts[0], add_special_tokens=False).ids]
    assert len(given) <= 200 // packing.WORDS_AT_ONCE + 1
    assert [ids.tolist() for ids in words.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_the_rest_of_a_long_document_does_not_hold_all_its_ids():
    packer = packing.SumOfSquaresPacker(length=8)
    packer.add(packing.Piece(1, 0, np.arange(803, dtype=np.uint32), 803))
    (window,) = [w for level in packer.windows for w in level]
    assert window[0].ids.tolist() == [800, 801, 802] and window[0].ids.base is None
