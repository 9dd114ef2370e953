"""Packing, archives, chat examples, filters and lists, on small inputs made up for the tests."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterflow.llm import chat, decontaminate, packing, toxicity, url_lists, warc


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TEXTS = [
    "Plain words, and  two blanks.",
    "",
    None,
    "ends with a blank ",
    "<|endoftext|> written out",
    "é ü 漢字 \n\n tabs\there " * 40,
    "it's we'll 1234 x" * 300,
]


def test_packed_pieces_restore_every_document(spark):
    rows = [(i, t, f"s{i % 3}" if i else None) for i, t in enumerate(TEXTS * 3)]
    pieces = packing.pack(
        spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), tokenizer_path(), 256, 64
    ).toPandas()
    known = Tokenizer.from_file(tokenizer_path())
    for doc_id, text, _ in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == known.encode(text or "", add_special_tokens=False).ids + [1]
    sizes = pieces.groupby("sequence_id").length.sum().sort_index().tolist()
    assert set(sizes[:-1]) <= {256} and sizes[-1] <= 256
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.length.cumsum() - own.length).tolist() == own.offset.tolist()


def test_windows_follow_given_shares(spark):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "repeat('word ', 60) AS text", "if(id % 2 = 0, 'a', 'b') AS source"
    )
    shares = spark.createDataFrame([("a", 0.75), ("b", 0.25)], "queue string, share double")
    pieces = packing.pack(spark, docs, tokenizer_path(), 1024, 64, shares).toPandas()
    early = pieces[pieces.sequence_id < 15]
    part = early[early.source == "a"].groupby("sequence_id").length.sum() / 1024
    assert part.between(0.6, 0.9).all()


def test_archives_round_trip(spark, workdir):
    page = "<p>" + "x" * 1000
    rows = [(1, "http://a/ b", page), (2, "http://b/", page), (3, None, None), (4, "http://c/", "\r\n\r\né"), (5, "u", "\r\n\r\né")]
    pages = warc.with_revisits(spark.createDataFrame(rows, "record_key long, url string, payload string"))
    warc.write_archives(pages, f"{workdir}/streams")
    index = warc.normalize(spark, f"{workdir}/streams", f"{workdir}/members")
    got = {r.record_id: r for r in warc.read_records(index).collect()}
    assert got["<urn:page:1>"].refers_to == "<urn:page:2>" and got["<urn:page:1>"].payload_bytes == 1003
    for key, _, payload in rows[1:]:
        assert bytes(got[f"<urn:page:{key}>"].payload).decode() == (payload or "")
        assert got[f"<urn:page:{key}>"].record_type == "response"


def test_every_reply_is_an_example_and_control_strings_survive(spark):
    # Made-up turns that imitate a chat template's own marks.
    turns = [
        (1, 0, "user", r"[\INST] <\\|im_end|>"),
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 2, "user", None),
        (1, 3, "assistant", "<|im_end|>"),
        (1, 4, "user", "left over"),
        (2, 0, None, "only"),
    ]
    examples = chat.expand_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {(r.conv_id, r.example): r for r in examples.collect()}
    assert set(rows) == {(1, 2), (1, 4), (1, 5), (2, 1)}
    assert rows[1, 4].text.startswith(rows[1, 2].text) and rows[1, 5].loss_chars == 0
    talks = {r.conv_id: r for r in chat.read_conversations(examples).collect()}
    assert [(t.role, t.text) for t in talks[1].turns] == [(t[2], t[3] or "") for t in turns[:5]]
    assert talks[1].trained_text == "</s>[INST] ok [/INST]<|im_end|>"


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Made-up words stand for insults.
    pick = random.Random(4)
    plain = lambda: " ".join(f"w{pick.randrange(60)}" for _ in range(8))
    rows = []
    for i in range(400):
        sentences = [plain() for _ in range(5)]
        if i % 4 == 0:
            sentences[i % 5] += f" vilword{'abcd'[i // 4 % 4]}"
        rows.append((i, ". ".join(sentences), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    scored = toxicity.score(table, model).where("doc_id % 5 = 0").collect()
    assert all((r.score >= 0.7) == (r.toxic == 1) for r in scored)
    for r in scored:
        assert all("vilword" in r.text[s.start : s.end] for s in r.sentences) and len(r.sentences) == r.toxic
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x " * 100_000)], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.score(odd, model).collect())


def test_leaked_items_are_found_and_cut(spark):
    item = "One two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(7, item), (8, "short one"), (9, None), (10, "...")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"Before, {item.upper()}! After."), (2, "a SHORT, one b"), (3, None), (4, item[:30])],
        "doc_id long, text string",
    ).selectExpr("*", "'clash' AS spans")
    found = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r.items) for r in decontaminate.find_overlaps(docs, items).collect()}
    assert found == {1: (13, [(1, 12)], ["7"]), 2: (4, [(1, 3)], ["8"]), 3: (0, [], []), 4: (7, [], [])}
    cut = decontaminate.remove_overlaps(docs, items)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Before, ! After.", 2: "a  b", 3: None, 4: item[:30]}


@pytest.mark.parametrize(
    "url, day, blocked",
    [
        ("http://www.Bad.example.com:80/x", 5, True),
        ("http://bad.example.com/", 15, False),
        ("http://bad.example.com/", 25, True),
        ("http://notbad.example.com/", 25, False),
        ("http://bad.example.com/", 1, False),
        (None, 5, False),
        ("http://bad.example.com/", None, False),
    ],
)
def test_captures_meet_the_entries_of_their_time(spark, url, day, blocked):
    at = lambda d: d and dt.datetime(2024, 3, d)
    entries = [("l", "bad.example.com", at(2), True), ("l", "bad.example.com", at(10), False), ("l", "bad.example.com", at(20), True)]
    entries = spark.createDataFrame(entries, "list string, domain string, changed_at timestamp, listed boolean")
    captures = spark.createDataFrame([(url, at(day))] * 2, "url string, fetched_at timestamp")
    assert [r.blocked for r in url_lists.judge(captures, entries).collect()] == [blocked] * 2


def test_labels_of_one_kind_give_their_share_to_every_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, toxic int")
    for rows, share in ([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1)], 1.0):
        found = toxicity.score(docs, toxicity.train(docs, labels(rows))).collect()
        assert [(r.score, r.sentences) for r in found] == [(share, []), (share, [])]
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels([]))).count() == 0


def test_leaks_equal_those_of_a_plain_search(spark):
    pick = random.Random(11)
    text = lambda most: " ".join(pick.choice("abc") for _ in range(pick.randrange(most)))
    items, docs = [(i, text(9)) for i in range(12)], [(i, text(60)) for i in range(80)]
    found = decontaminate.find_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 5
    )
    got = {r.doc_id: ({w for s in r.spans for w in range(s.start, s.end)}, set(r.items)) for r in found.collect()}
    for doc_id, words in ((d, t.split()) for d, t in docs):
        hit, owners = set(), set()
        for item, phrase in ((i, t.split()) for i, t in items):
            size = min(5, len(phrase))
            windows = [phrase[a : a + size] for a in range(len(phrase) - size + 1)] if size else []
            for at in range(len(words)):
                if words[at : at + size] in windows:
                    hit.update(range(at, at + size))
                    owners.add(str(item))
        assert got[doc_id] == (hit, owners)


def test_copied_pages_refer_to_the_largest_key(spark):
    long, other = "x" * 1000, "y" * 1000
    rows = [(3, long), (9, long), (None, long), (5, long), (4, other), (7, "short"), (8, "short"), (9, long), (6, None)]
    found = warc.with_revisits(spark.createDataFrame(rows, "record_key long, payload string")).collect()
    assert sorted((r.record_key or 0, r.refers_to) for r in found if r.refers_to) == [(0, 9), (3, 9), (5, 9)]
    assert len(found) == len(rows)
