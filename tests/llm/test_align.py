"""Token alignment compared with its definition, on texts made up for the test."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from meterflow.llm import align
from meterflow.llm.packing import _byte_of_symbol

TEXTS = [
    "Plain words, and  two blanks.",
    "",
    None,
    "<|endoftext|> and </s> written out",
    "漢字 and é ü\n\n\ttabs   ",
    "a ▁ mark that one side reads as a blank",
    "Plain words again",
    "x" * 500 + "=" * 700,
]


def plain_alignment(texts, folder):
    """Groups of each text by their definition, then the counts over all texts."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    symbols = _byte_of_symbol()
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(symbols[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        groups = []
        if text and b"".join(x for _, x in a) == whole == b"".join(x for _, x in b):
            ends = []
            for side in (a, b):
                at, own = 0, []
                for i, x in side:
                    at += len(x)
                    own.append((at, i))
                ends.append(own)
            low = 0
            for high in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
                groups.append([[i for e, i in own if low < e <= high] for own in ends])
                low = high
        found.append((len(a) if groups else 0, len(b) if groups else 0, groups))
    held = Counter(p for _, _, groups in found for p in {(x, y) for g in groups for x in g[0] for y in g[1]})
    top = Counter()
    for (x, _), n in held.items():
        top[x] = max(top[x], n)
    for n_a, n_b, groups in found:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        best = sum(held[p] == top[p[0]] for p in links)
        yield n_a, n_b, len(groups), len(links), best, sum(held[p] for p in links), shown


def test_alignment_equals_its_definition(spark, monkeypatch):
    monkeypatch.setattr(align, "PLAIN_PAIRS", 6)
    pick = random.Random(2)
    texts = TEXTS + ["".join(pick.choice("ab 漢é.\n1the ") for _ in range(pick.randrange(80))) for _ in range(60)]
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS n_a").repartition(3)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    got = {r.doc_id: tuple(r[c] for c in names) for r in align.align_documents(docs, *files).collect()}
    wanted = dict(enumerate(plain_alignment(texts, folder)))
    assert got == wanted
    digests = {r.doc_id: r.groups for r in align.align_documents(docs, *files, digest=True).collect()}
    assert digests == {i: hashlib.sha256(w[-1].encode()).hexdigest() if w[-1] else "" for i, w in wanted.items()}


def test_alignment_takes_an_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert align.align_documents(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
