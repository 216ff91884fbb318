import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from driftline.llm.alignment import align_documents


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_text_tokens(files, texts):
    """Each text encoded whole by both tokenizers, as lists of (id, start, end) in bytes; no tokens where bytes differ."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    # The byte behind each character of byte-level entries, from the tokenizer's own encoding of single bytes.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in plain)}
    found = {}
    for text in texts:
        if not text:
            found[text] = [], []
            continue
        sides = []
        for ids, entry in ((a.encode(" " + text, add_special_tokens=False).ids, a.id_to_token), (b.encode(text), b.id_to_piece)):
            side, at = [], 0
            for k in ids:
                piece = entry(k)
                if entry == a.id_to_token:
                    data = bytes(alphabet[c] for c in piece)
                elif len(piece) == 6 and piece.startswith("<0x"):
                    data = bytes([int(piece[3:5], 16)])
                else:
                    data = piece.replace("\u2581", " ").encode()
                side.append((k, at, at + len(data), data))
                at += len(data)
            sides.append(side)
        same = all(b"".join(x[3] for x in side) == (" " + text).encode() for side in sides)
        found[text] = tuple([x[:3] for x in side] for side in sides) if same else ([], [])
    return found


def expected(files, docs):
    tokens = whole_text_tokens(files, {t for _, t in docs})
    links, groups = {}, {}
    for text, (a, b) in tokens.items():
        by_start = 0
        links[text] = []
        for x, start, end in a:
            while by_start and b[by_start - 1][2] > start:
                by_start -= 1
            while b[by_start][2] <= start:
                by_start += 1
            k = by_start
            while k < len(b) and b[k][1] < end:
                links[text].append((x, b[k][0]))
                k += 1
        ends = sorted({x[2] for x in a} & {x[2] for x in b})
        parts = defaultdict(lambda: ([], []))
        for side, own in enumerate((a, b)):
            cut = 0
            for x, _, end in own:
                while ends[cut] < end:
                    cut += 1
                parts[cut][side].append(str(x))
        groups[text] = ";".join("|".join(map(",".join, parts[k])) for k in range(len(ends)))
    counts = Counter(pair for _, text in docs for pair in links[text])
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for doc_id, text in docs:
        a, b = tokens[text]
        own = [counts[p] for p in links[text]]
        best = sum(counts[p] == highest[p[1]] for p in links[text])
        yield doc_id, len(a), len(b), len(groups[text].split(";")) if a else 0, len(own), best, sum(own), sha256(groups[text].encode()).hexdigest() if a else ""


COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.mark.parametrize("most_broadcast", [10**6, 0])
def test_equals_whole_texts_aligned_directly(spark, data_root, files, most_broadcast):
    # Made-up texts: white space of all kinds, special tokens and bytes as text, marks that a tokenizer changes.
    texts = [None, "", " ", "  ", "x ", "x  ", " x", "a\n  b\n \n c ", "a\t b\r\n", "a\u00a0 b \u3000c\u2003 d", "\x1c x\x1f y\x85 z", "\u2581 mark", "a \u2581b", "<s> </s><|endoftext|> <0x41>", "caf\u00e9 cafe\u0301 \u6f22\u5b57 \U0001f600\U0001f469\u200d\U0001f4bb", "it's we'll 'tis  've", "\x00 a\x00", "....   ----\n\n\n    if x:\n\t\treturn", "1234567 890", "q" * 5000, "word and  " * 4000]
    rows = [(k, t) for k, t in enumerate(texts * 2)]
    rows += [(100 + r["doc_id"], r["text"]) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(250).collect()]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_a int")
    found = [tuple(r) for r in align_documents(docs, *files, most_broadcast).select(COLUMNS).collect()]
    assert sorted(found) == sorted(expected(files, rows))


def test_empty_table(spark, files):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *files).isEmpty()
