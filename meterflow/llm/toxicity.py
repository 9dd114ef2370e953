"""Toxic documents and the sentences that make them so, learned from document labels.

Multiple-instance learning: a label says that a document is toxic, not where.
Every sentence gets a probability from its words, the document's score is
their noisy-or (the chance that at least one sentence is toxic), and the word
weights are fitted so that these scores match the labels. The fitted sentence
probabilities then point to the offending sentences.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W_]+")
# Beginnings of words, in characters, which catch stems that take many endings.
STEMS = range(4, 8)
SCORES = "score double, sentences array<struct<start: int, end: int, score: double>>"


def features(word: str) -> list[str]:
    """A word and its beginnings, which are marked by a trailing hyphen."""
    return [word, *(word[:k] + "-" for k in STEMS if len(word) > k)]


class WordWeights(dict):
    """Sums of feature weights by word, remembered up to a fixed number of words."""

    def __init__(self, weights: dict[str, float], most: int = 200_000):
        super().__init__()
        self.weights, self.most = weights, most

    def __missing__(self, word: str) -> float:
        get = self.weights.get
        total = sum(get(f, 0.0) for f in features(word))
        if len(self) < self.most:
            self[word] = total
        return total


@dataclass
class ToxicityModel:
    """Feature weights and the log-odds of a sentence without any known feature.

    Where labels tell nothing apart, ``constant`` is the score of every text.
    """

    weights: dict[str, float]
    bias: float
    constant: float | None = None

    def scorer(self):
        """A function from a text to its score and its toxic sentences (start, end, score)."""
        if self.constant is not None:
            return lambda text: (self.constant, [])
        known, bias = WordWeights(self.weights), self.bias
        weight = known.__getitem__
        plain = math.log1p(math.exp(bias))

        def score(text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
            clean, found = 0.0, []
            # Lower case can be longer than the text it comes from, so it is taken by sentence.
            for m in SENTENCE.finditer(text or ""):
                total = sum(map(weight, WORD.findall(m.group().lower())))
                if total == 0.0:
                    clean += plain
                    continue
                odds = min(total + bias, 50.0)
                clean += math.log1p(math.exp(odds))
                if odds > 0:
                    found.append((m.start(), m.end(), 1 / (1 + math.exp(-odds))))
            return -math.expm1(-(clean or plain)), found

        return score


def _telling(texts: list[str | None], labels: np.ndarray) -> list[str]:
    """Features of at least three documents that are much more frequent under one label."""
    size = 1 << 22
    rough = np.zeros(size, dtype=np.int32)
    documents = lambda: ({f for w in set(WORD.findall((t or "").lower())) for f in features(w)} for t in texts)
    # A count by hash first, since most features occur once and need no entry of their own.
    for own in documents():
        rough[np.unique(np.fromiter((hash(f) % size for f in own), dtype=np.int64, count=len(own)))] += 1
    often, seen = rough >= 3, {0: Counter(), 1: Counter()}
    for own, label in zip(documents(), labels.tolist()):
        seen[label].update(f for f in own if often[hash(f) % size])
    n = {k: max(1, int((labels == k).sum())) for k in (0, 1)}
    log_share = lambda f, k: math.log((seen[k][f] + 0.5) / n[k])
    return [
        f for f in {*seen[0], *seen[1]} if seen[0][f] + seen[1][f] >= 3 and abs(log_share(f, 1) - log_share(f, 0)) > 1
    ]


def fit(texts: list[str | None], labels: list[int], importance: list[float], steps: int = 200, rate: float = 0.2) -> ToxicityModel:
    """Fit word weights to labelled texts by gradient steps on the noisy-or likelihood."""
    y, v = np.array(labels), np.array(importance)
    telling = _telling(texts, y)
    index = {f: i for i, f in enumerate(sorted(telling))}
    feature, sentence, document = array("i"), array("i"), array("i")
    for d, text in enumerate(texts):
        for part in SENTENCE.findall(text or "") or [""]:
            ids = {index[f] for w in WORD.findall(part.lower()) for f in features(w) if f in index}
            feature.extend(ids)
            sentence.extend([len(document)] * len(ids))
            document.append(d)
    feature, sentence, document = (np.array(x, dtype=np.int64) for x in (feature, sentence, document))

    weights, bias = np.zeros(len(index)), -6.0
    first, second = np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    for step in range(1, steps + 1):
        odds = np.clip(bias + np.bincount(sentence, weights[feature], len(document)), -30, 30)
        p = 1 / (1 + np.exp(-odds))
        clean = np.bincount(document, np.log1p(np.exp(odds)), len(y))
        toxic = np.maximum(-np.expm1(-clean), 1e-9)
        # Slope of the loss by each sentence's log-odds.
        slope = (np.where(y > 0, -(1 - toxic) / toxic, 1.0) * v)[document] * p
        gradient = np.append(np.bincount(feature, slope[sentence], len(index)) + 1e-2 * weights, slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel({f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 1e-3}, float(bias))


def train(docs: DataFrame, labels: DataFrame, most_per_label: int = 4000) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    At most ``most_per_label`` documents of each label are used, chosen by a
    hash of doc_id, and weighted to stand for all labelled documents. Only
    this bounded sample comes to the driver. Labels other than 0 and 1 and
    labels without a document are left out. If all labels are equal, or there
    are none, every text gets the share of toxic labels as its score.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if set(counts) != {0, 1}:
        return ToxicityModel({}, 0.0, constant=float(1 in counts))
    parts = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_label) for k in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic").toPandas()
    rows = rows.sort_values(["doc_id", "text"], na_position="first")
    scale = {k: counts[k] / min(counts[k], most_per_label) for k in counts}
    labels = rows["toxic"].astype(int).tolist()
    if len(set(labels)) < 2:
        return ToxicityModel({}, 0.0, constant=counts[1] / (counts[0] + counts[1]))
    return fit(rows["text"].tolist(), labels, [scale[k] for k in labels])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds score (0 to 1) and sentences to ``docs``, whose other columns stay as they are.

    ``sentences`` lists start, end (characters) and score of each sentence
    that is more likely toxic than not. A text that is null or empty gets the
    score of one sentence without words. Columns of ``docs`` named score or
    sentences are replaced.
    """
    docs = docs.drop("score", "sentences")
    place = docs.columns.index("text")
    added = pa.schema(
        [
            ("score", pa.float64()),
            ("sentences", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_text = model.scorer()
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                found = [score_text(t.as_py()) for t in batch.column(place)]
                spans = [[dict(zip(("start", "end", "score"), s)) for s in x[1]] for x in found]
                columns = [pa.array([x[0] for x in found], pa.float64()), pa.array(spans, added.field(1).type)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema=pa.schema([*batch.schema, *added]))

    return docs.mapInArrow(run, StructType([*docs.schema, *StructType.fromDDL(SCORES)]))
