"""Ranked search and document quality, on small texts made up for the tests."""

import math
import random
import re

from meterflow.llm import quality, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, most):
    """The ranking by its definition, every document scored for every item."""
    own = {d: terms(t) for d, t in docs if terms(t)}
    n, words = len(own), sum(map(len, own.values()))
    for item, text in items:
        scores = []
        for doc, found in own.items():
            m = 50 + 50 * len(found) * n // words
            score = 0
            for t in set(terms(text)):
                df = sum(t in x for x in own.values())
                tf = found.count(t)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:most], 1):
            yield item, rank, doc, -score


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "BUCKET", 40)
    monkeypatch.setattr(search, "FIRST_BUCKET", 5)
    pick = random.Random(5)
    word = lambda: f"w{int(pick.paretovariate(0.6)) % 90}"
    docs = [(i, " ".join(word() for _ in range(pick.choice([3, 20, 60])))) for i in range(500)]
    docs += [(i, "Same TEXT, w3 w4 É!") for i in range(500, 580)] + [(580, None), (581, ""), (582, "...")]
    items = [(i, " ".join(word() for _ in range(12))) for i in range(20)] + [(20, "text É"), (21, None), (22, "absent")]
    found = search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'clash' AS score"),
        spark.createDataFrame(items, "item_id long, text string"),
        most=30,
    )
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(docs, items, 30))


def test_search_takes_empty_tables_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a"), (7, "b"), (None, "b")], "item_id long, text string")
    found = search.rank_documents(docs, items).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id or 0) for r in found) == [(0, 1, 1), (0, 2, 1), (7, 1, 1), (7, 2, 1), (7, 3, 0)]
    assert search.rank_documents(docs.limit(0), items).count() == search.rank_documents(docs, items.limit(0)).count() == 0


def test_quality_of_held_out_documents_is_told_from_their_neighbours(spark):
    # Made-up prose, and the same prose spoilt in ways that junk pages are.
    pick = random.Random(3)
    spoil = [
        lambda w: [x + "###" for x in w],
        lambda w: [x.upper() + "!!" for x in w],
        lambda w: [y for x in w[:10] for y in [x] * 5],
        lambda w: " | ".join(w).split(),
    ]
    rows = []
    for i in range(1200):
        words = ["".join(pick.choice("abcdeé") for _ in range(pick.randrange(2, 7))) for _ in range(60)]
        rows.append((i, " ".join(spoil[i // 4 % 4](words) if i % 4 == 0 else words) + ".", int(i % 4 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table.select("doc_id", "text"), table.where("doc_id % 5 > 0").select("doc_id", "quality"), most_per_label=200)
    held = quality.score(table, model).where("doc_id % 5 = 0").collect()
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in held) >= 0.98 * len(held)
    assert {r.score for r in quality.score(table.limit(1).selectExpr("doc_id", "CAST(NULL AS string) AS text"), model).collect()} == {model.share}


def test_quality_labels_of_one_kind_give_their_share(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for rows, share in ([], 0.0), ([(1, 1), (2, 1)], 1.0), ([(1, 0), (9, 1)], 0.0):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        assert [r.score for r in quality.score(docs, quality.train(docs, labels)).collect()] == [share] * 2
