"""Document quality by the vote of similar labelled documents.

Nearest-neighbour voting: labelled documents are placed in a latent-semantic
space, a truncated singular value decomposition of their term weights. Every
document of the corpus is projected into it and compared with all of them by
exact cosine products, block by block; the labels of its nearest neighbours
vote, weighted by similarity.

Terms are words and their shapes (letters by case, digits and marks, with
repeats left out), and words that stand twice in a row. So what a text looks
like counts beside what it is about.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from meterflow.llm.words import hash_words, split_words

# Terms are counted in so many bins. Shapes have bins of their own, so that words do not blur them.
WORD_BINS, SHAPE_BINS = 1024, 3072
BINS = WORD_BINS + SHAPE_BINS
# A shape term weighs as much as this many words: few shapes stand against many topics.
SHAPE_WEIGHT = 3.0
CACHED_SHAPES = 100_000
# Documents compared with all labelled vectors at a time.
BLOCK = 512
# How fast a neighbour's vote falls with its similarity.
SHARPNESS = 8


class SignKinds(dict):
    """For ``str.translate``: letters as ``A`` or ``a``, digits as ``0``, white space as a blank, ASCII marks as they are."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        kind = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else " " if c.isspace() else c
        self[code] = kind if kind.isascii() else "?"
        return self[code]


class ShapeBins(dict):
    """The bin of each word shape, remembered up to a fixed number of shapes; bin 0 is left free."""

    def __missing__(self, shape: bytes) -> int:
        found = 1 + xxhash.xxh3_64_intdigest(shape) % (SHAPE_BINS - 1)
        if len(self) < CACHED_SHAPES and len(shape) < 40:
            self[shape] = found
        return found


class TermCounter:
    """Counts the terms of texts by bin."""

    def __init__(self):
        self.kinds, self.bins = SignKinds(), ShapeBins()

    def shapes(self, text: str) -> list[bytes]:
        """The shape of each word: its kinds of signs, each run of equal ones once."""
        signs = np.frombuffer(text.translate(self.kinds).encode("ascii"), dtype=np.uint8)
        return signs[np.diff(signs, prepend=0) != 0].tobytes().split()

    def count(self, texts: list[str | None]) -> np.ndarray:
        """One row of damped term counts per text, words and shapes each of fixed total length."""
        rows = np.zeros((len(texts), BINS), dtype=np.float32)
        for row, text in zip(rows, texts):
            words, shapes = hash_words(split_words(text, lower=True)), self.shapes(text or "")
            row[:WORD_BINS] = np.bincount((words % np.uint64(WORD_BINS)).astype(np.int64), minlength=WORD_BINS)
            places = np.fromiter(map(self.bins.__getitem__, shapes), dtype=np.int64, count=len(shapes))
            row[WORD_BINS:] = np.bincount(places, minlength=SHAPE_BINS)
            # A word right after itself is a term of its own.
            row[WORD_BINS] = np.count_nonzero(words[1:] == words[:-1])
        np.sqrt(rows, out=rows)
        return np.concatenate([unit_rows(rows[:, :WORD_BINS]), SHAPE_WEIGHT * unit_rows(rows[:, WORD_BINS:])], axis=1)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; those of zeros stay."""
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


@dataclass
class QualityModel:
    """Labelled vectors in latent space, their labels and importance, and the way into that space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    importance: np.ndarray
    neighbours: int
    share: float

    def score(self, texts: list[str | None], counter: TermCounter) -> np.ndarray:
        """The weighted share of label 1 among each text's nearest labelled documents."""
        scores = np.full(len(texts), self.share)
        if not len(self.vectors):
            return scores
        own = unit_rows(counter.count(texts) @ self.projection)
        near = own @ self.vectors.T
        count = min(self.neighbours, len(self.vectors))
        place = np.argpartition(near, len(self.vectors) - count, axis=1)[:, -count:]
        vote = np.clip(np.take_along_axis(near, place, axis=1), 0, 1).astype(np.float64) ** SHARPNESS * self.importance[place]
        total = vote.sum(axis=1)
        known = total > 1e-9
        scores[known] = (vote * self.labels[place]).sum(axis=1)[known] / total[known]
        return np.clip(scores, 0, 1)


def latent_space(rows: np.ndarray, dimensions: int, rounds: int = 4) -> np.ndarray:
    """The leading right singular vectors of ``rows``, one to a column, found by repeated multiplication."""
    basis = np.random.default_rng(1).standard_normal((rows.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(rounds):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False)
    return (basis @ turn.T)[:, :dimensions].astype(np.float32)


def fit(texts: list[str | None], labels: list[int], importance: list[float], dimensions: int = 32, neighbours: int = 15) -> QualityModel:
    """Place labelled texts in a latent space of their own terms."""
    y, v = np.array(labels, dtype=np.float64), np.array(importance)
    share = float((y * v).sum() / v.sum()) if len(y) else 0.0
    if len(set(labels)) < 2:
        empty = np.zeros((0, 0), dtype=np.float32)
        return QualityModel(empty, empty, y[:0], v[:0], neighbours, share)
    counter = TermCounter()
    rows = np.empty((len(texts), BINS), dtype=np.float32)
    for at in range(0, len(texts), BLOCK):
        rows[at : at + BLOCK] = counter.count(texts[at : at + BLOCK])
    # Terms that most documents hold tell little.
    rarity = np.log((1 + len(rows)) / (1 + np.count_nonzero(rows, axis=0))).astype(np.float32) + np.float32(0.1)
    rows *= rarity
    projection = latent_space(rows, min(dimensions, *rows.shape))
    vectors = unit_rows(rows @ projection)
    return QualityModel(rarity[:, None] * projection, vectors, y, v, neighbours, share)


def train(docs: DataFrame, labels: DataFrame, most_per_label: int = 3000, **settings) -> QualityModel:
    """Fit a model on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality).

    At most ``most_per_label`` documents of each label are used, chosen by a
    hash of doc_id, and weighted to stand for all labelled documents. Only
    this bounded sample comes to the driver; what is broadcast has a fixed
    size. Labels other than 0 and 1 and labels without a document are left
    out. If all labels are equal, or there are none, every text gets the share
    of label 1 as its score.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    parts = [known.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_label) for k in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "quality").toPandas()
    rows = rows.sort_values(["doc_id", "text"], na_position="first")
    found = rows["quality"].astype(int).tolist()
    scale = {k: counts[k] / min(counts[k], most_per_label) for k in counts}
    return fit(rows["text"].tolist(), found, [scale[k] for k in found], **settings)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds score (0 to 1, higher: label 1 likelier) to ``docs``, whose other columns stay as they are.

    A null or empty text, which has no neighbours, gets the share of label 1
    among all labelled documents. A column of ``docs`` named score is replaced.
    """
    docs = docs.drop("score")
    place = docs.columns.index("text")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter()
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                scores = pa.array(sent.value.score(batch.column(place).to_pylist(), counter), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, scores], schema=pa.schema([*batch.schema, ("score", pa.float64())])
                )

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("score", DoubleType())]))
