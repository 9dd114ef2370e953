"""Removal of repeats and near copies, against brute force over small texts made up for the test."""

import random
import re

import numpy as np
import pytest

from meterflow.llm import fingerprints, passages, similar, suffixes
from meterflow.llm.fm_index import FmIndex

SCHEMA = "doc_id long, text string, row string"


def words(n, seed):
    pick = random.Random(seed)
    return [f"w{pick.randrange(4000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    shared, long = words(30, 1), words(120, 2)
    rows = [
        (1, " ".join(words(200, 3))),
        (2, " ".join(words(50, 4) + shared + words(40, 5))),
        (3, " ".join(shared + words(60, 6))),
        (4, "\t".join(words(9, 7) + long)),
        (5, " \n ".join(long + words(70, 8))),
        (6, None),
        (7, ""),
        (8, " ".join(words(200, 3)[:-1] + ["changed"])),
        (9, " ".join(long + long)),
        (None, " ".join(shared)),
        (10, "Two words"),
        (10, "two WORDS"),
        (11, " ".join(words(12_000, 9))),
    ]
    return spark.createDataFrame([(i, t, "clashing name") for i, t in rows], SCHEMA)


def in_order(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))


def covered(docs, window):
    """By document, in order: all words, and which of them stand in a window that starts earlier as well."""
    seen, out = set(), []
    for doc_id, text in in_order(docs):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        removed = [False] * len(own)
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            if key in seen:
                removed[i : i + window] = [True] * window
            seen.add(key)
        out.append((doc_id, own, removed))
    return out


@pytest.mark.parametrize("first_length", [None, 5])
def test_repeated_windows_are_cut_but_for_the_first(docs, first_length):
    done = passages.remove_repeats(docs, window=20, first_length=first_length)
    assert done.columns == [*docs.columns, "n_words", "n_removed"]
    got = sorted((str(r.doc_id), (r.text or "").split(), r.n_words, r.n_removed) for r in done.collect())
    expected = [
        (str(i), [w for w, gone in zip(own, removed) if not gone], len(own), sum(removed))
        for i, own, removed in covered(docs, 20)
    ]
    assert got == sorted(expected)


def test_long_passages_are_reported_once_an_earlier_document_has_them(docs):
    got = sorted((str(r.doc_id), r.n_words, r.n_repeated) for r in suffixes.find_repeats(docs).collect())
    assert got == sorted((str(i), len(own), sum(removed)) for i, own, removed in covered(docs, 50))


def repeats_and_keepers(docs, least):
    """By document: words in repeated passages, and where the windows of these stand first."""
    first, keepers = {}, {}
    for doc_id, text in in_order(docs):
        own = text.split()
        for i in range(len(own) - least + 1):
            keeper = first.setdefault(tuple(own[i : i + least]), (doc_id, i))
            if keeper != (doc_id, i):
                keepers.setdefault(doc_id, set()).add(keeper[0])
    return sorted((i, sum(removed), sorted(keepers.get(i, ()))) for i, _, removed in covered(docs, least))


def test_passages_meet_though_many_documents_hold_their_last_words(spark):
    phrase, rows = words(30, 20), []
    for n in range(40):
        passage = words(20, 100 + n) + phrase
        rows += [words(10, 200 + n) + passage + words(30, 300 + n), words(15, 400 + n) + passage + words(20, 500 + n)]
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_repeated, r.kept_in) for r in suffixes.find_repeats(docs).collect())
    assert got == repeats_and_keepers(docs, 50)


def test_one_copy_stays_however_few_suffixes_a_task_compares_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "TASK_SUFFIXES", 20)
    passage = words(60, 30)
    rows = [words(5, 600 + n) + passage[n % 3 :] + words(5, 700 + n) for n in range(60)]
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id, r.n_repeated, r.kept_in) for r in suffixes.find_repeats(docs).collect())
    assert got == repeats_and_keepers(docs, 50)


@pytest.mark.parametrize("neighbours", [2, 5, 16])
def test_sorted_and_grouped_suffixes_give_the_same_repeats(spark, monkeypatch, neighbours):
    monkeypatch.setattr(suffixes, "NEIGHBOURS", neighbours)
    pick, rows = random.Random(8), []
    stock = [words(pick.randrange(40, 130), 800 + n) for n in range(6)] + [["again", "and"] * 45, ["same"] * 70]
    for n in range(60):
        row = words(pick.randrange(20), 900 + n)
        for _ in range(pick.randrange(4)):
            passage = pick.choice(stock)
            row += passage[pick.randrange(12) : len(passage) - pick.randrange(12)] + words(pick.randrange(3), pick.random())
        rows.append(row)
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_repeated, r.kept_in) for r in suffixes.find_repeats(docs).collect())
    assert got == repeats_and_keepers(docs, 50)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(spark, n, percent):
    pick, rows = random.Random(5), []
    for base in range(25):
        text = words(pick.choice([4, 9, 12, 15, 22, 40, 150]), 100 + base)
        rows.append(list(text))
        for _ in range(4):
            copy = list(text)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = "edited"
            rows.append(copy)
    rows += [[], ["one"], ["ONE"]]
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")

    sets = []
    for r in rows:
        r = [w.lower() for w in r]
        size = min(n, len(r))
        sets.append({tuple(r[i : i + size]) for i in range(len(r) - size + 1)} if r else set())
    root = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.size, r.component_id) for r in similar.join_similar(docs, n, percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(rows))}
    kept = similar.keep_one_of_similar(docs, n, percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert passages.remove_repeats(none).count() == 0
    assert suffixes.find_repeats(none).count() == 0
    assert similar.join_similar(none).count() == 0


def test_fm_index_finds_every_occurrence():
    pick = np.random.default_rng(3)
    text = pick.integers(1, 5, 600)
    text[[90, 91, 300, 599]] = 0
    index = FmIndex(text)
    phrases = pick.integers(1, 6, (60, 3))
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        found = sorted(index.locate(np.arange(low, high)).tolist())
        assert found == [i for i in range(598) if (text[i : i + 3] == phrase).all()]


def test_fingerprints_follow_edits_and_search_finds_near_copies(spark):
    text = " ".join(words(800, 11))
    texts = [text, text[:2000] + "inserted " + text[2000:], " ".join(words(800, 12)), text, None, ""]
    made = fingerprints.fingerprints(texts)
    alone = [fingerprints.fingerprints([t])[0] for t in texts]
    assert made == alone and made[0] == made[3] and made[4] == made[5] == fingerprints.EMPTY
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, fingerprint binary")
    found = fingerprints.search(rows.where("doc_id = 1"), rows).collect()
    assert {(r.query_class, r.doc_class) for r in found} == {(1, 0), (1, 1)}
    assert {r.doc_id: r.class_id for r in fingerprints.classes(rows).collect()}[3] == 0


def edit_distance(one, two):
    """Insertions, deletions and replaced characters between two texts, row by row of the whole table."""
    row = np.arange(len(two) + 1)
    two = np.array(list(two))
    for i, c in enumerate(one, 1):
        least = np.minimum(row[1:] + 1, row[:-1] + (two != c))
        # Insertions run along the row: each costs one more than the cell before it.
        row = np.minimum.accumulate(np.append(i, least) - np.arange(len(row))) + np.arange(len(row))
    return row[-1]


def test_search_by_fingerprints_finds_what_true_edit_distance_calls_near(spark):
    pick = np.random.default_rng(5)
    words = ["".join(pick.choice(list("abcdefghijklmnop"), pick.integers(2, 9))) for _ in range(400)]
    texts = []
    for _ in range(30):
        text = list(" ".join(pick.choice(words, pick.integers(20, 250))))
        texts.append("".join(text))
        for _ in range(3):
            for at in pick.integers(0, len(text), max(1, len(text) // 150)):
                text[at : at + pick.integers(0, 3)] = pick.choice(list("xyz"), pick.integers(0, 3))
            texts.append("".join(text))
    near = set()
    for i, one in enumerate(texts):
        for j, two in enumerate(texts[:i]):
            longer = max(len(one), len(two))
            if abs(len(one) - len(two)) <= 0.02 * longer and edit_distance(one, two) <= 0.02 * longer:
                near.add((i, j))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = fingerprints.add_fingerprints(rows, {"text": "fingerprint"})
    found = {(r.query_class, r.doc_class) for r in fingerprints.search(rows, rows).collect()}
    assert len(near) > 50
    assert len(near & found) >= 0.9 * len(near)
    # Texts of other families are never taken for near ones.
    assert all(i // 4 == j // 4 for i, j in found)


def test_fingerprints_depend_on_the_whole_text_and_on_nothing_else(spark):
    pick = np.random.default_rng(2)
    long = "".join(pick.choice(list("abcdefgh "), 60_000))
    texts = [long, None, "", "a", "ab", "\U0001f600 \0 odd", long[:-1] + "!", long[:40_000], "ab", long]
    together = fingerprints.fingerprints(texts)
    assert together == [fingerprints.fingerprints([t])[0] for t in texts] == fingerprints._in_parts(texts)
    assert together[1] == together[2] == fingerprints.EMPTY and together[4] == together[8] and together[0] == together[9]
    assert len(set(together[2:8])) >= 5
    rows = spark.createDataFrame([(0, 0), (0, 7), (1, 2), (1, 0), (3, 4), (0, 6)], "one int, two int")
    prints = spark.createDataFrame(list(enumerate(together)), "i int, p binary")
    got = (
        rows.join(prints.toDF("one", "left"), "one")
        .join(prints.toDF("two", "right"), "two")
        .select("one", "two", fingerprints.likeness("left", "right").alias("likeness"))
    )
    got = {(r.one, r.two): r.likeness for r in got.collect()}
    assert got[0, 0] == got[1, 2] == 1 and got[1, 0] == 0
    # The shorter text is the first two thirds of the longer one.
    assert abs(got[0, 7] - 2 / 3) < 0.05 and got[0, 6] > 0.95


def test_fingerprint_classes_and_empty_tables(spark):
    rows = spark.createDataFrame([(4, "x y z"), (2, "x y z"), (3, None), (1, "")], "doc_id long, text string")
    made = fingerprints.add_fingerprints(rows, {"text": "fingerprint"})
    assert {r.doc_id: r.class_id for r in fingerprints.classes(made).collect()} == {4: 2, 2: 2, 3: 1, 1: 1}
    none = made.where("false")
    assert fingerprints.search(none, made).count() == fingerprints.search(made, none).count() == 0
