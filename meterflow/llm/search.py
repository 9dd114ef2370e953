"""Ranked lexical search: the best documents for each of a set of queries, exactly.

A document is a vector of impacts, one for each term that any query holds; a
query is a vector of term weights; the score is their inner product. Vectors
are put in order of length and cut into buckets. By Cauchy-Schwarz no vector
of a bucket scores more for a query than the query's length times the longest
vector's, so short buckets are passed over. Inside a bucket a query's heaviest
terms are tried first: a document must hold one of them, and what it has there
bounds what the rest can add. The survivors are scored again in integers.

Bounds are taken in floating point with a margin, so they never drop a result.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterflow.llm.rows import number_rows
from meterflow.llm.words import split_words
from meterflow.session import scratch_dir

# Characters of query text that one pass over the documents serves; more queries take more passes.
QUERY_CHARS_PER_PASS = 5_000_000
# Vectors compared with the queries at a time, at most and at first; buckets grow as thresholds rise.
BUCKET, FIRST_BUCKET = 2048, 128
# Share of the vectors, the longest, that set the thresholds for the others.
LEAD = 0.01
MARGIN = 1 + 1e-9


class Queries:
    """The distinct terms of each query, and for each term its number."""

    def __init__(self, texts: list[str]):
        self.numbers: dict[bytes, int] = {}
        self.terms = []
        for text in texts:
            words = set(split_words(text, lower=True, alphanumeric=True))
            self.terms.append(np.array(sorted(self.numbers.setdefault(w, len(self.numbers)) for w in words), dtype=np.int64))


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs`` (row, text) with words: row, n_words, and the query terms it holds with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.get
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                sizes, edges, terms, counts = array("q"), array("i", [0]), [], []
                for text in batch.column(1):
                    words = split_words(text.as_py(), lower=True, alphanumeric=True)
                    known = np.fromiter(map(number, words, repeat(-1)), dtype=np.int32, count=len(words))
                    own, count = np.unique(known[known >= 0], return_counts=True)
                    sizes.append(len(words))
                    edges.append(edges[-1] + len(own))
                    terms.append(own)
                    counts.append(count.astype(np.int32))
                lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), np.concatenate(x)) for x in (terms, counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), *lists], ["row", "n_words", "terms", "counts"]
                )

    found = docs.select("row", "text").mapInArrow(run, "row long, n_words long, terms array<int>, counts array<int>")
    return found.where("n_words > 0")


class Searcher:
    """Searches buckets of impact vectors, longest first, for the ``most`` best documents of each query."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, most: int, floor: np.ndarray):
        self.weights, self.own = weights, np.zeros_like(weights)
        # The terms of each query by falling weight.
        self.heavy, self.rest = [], []
        for own in terms:
            order = own[np.argsort(-weights[own], kind="stable")]
            self.heavy.append(order)
            squares = weights[order].astype(np.float64) ** 2
            # The length of what is left of the query after its first terms.
            self.rest.append(np.sqrt(np.append(np.cumsum(squares[::-1])[::-1], 0.0)))
        self.most, self.floor = most, floor.copy()
        self.best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in terms]

    def add(self, edges: np.ndarray, terms: np.ndarray, impacts: np.ndarray, rows: np.ndarray) -> None:
        """Search one bucket: documents ``rows`` whose terms and impacts lie between ``edges``."""
        length = np.sqrt(np.add.reduceat(np.append(impacts, 0).astype(np.float64) ** 2, edges[:-1]))
        length[edges[1:] == edges[:-1]] = 0.0
        order = np.argsort(terms, kind="stable")
        lists = np.searchsorted(terms[order], np.arange(len(self.weights) + 1))
        owner = np.repeat(np.arange(len(rows)), np.diff(edges))
        for q, (heavy, rest) in enumerate(zip(self.heavy, self.rest)):
            floor = self.floor[q]
            if rest[0] * length.max(initial=0.0) * MARGIN < floor:
                continue
            # As many of the heaviest terms as leave a rest that cannot reach the floor by itself.
            first = int(np.argmax(rest * length.max(initial=0.0) * MARGIN < max(floor, 1)))
            places = np.concatenate([order[lists[t] : lists[t + 1]] for t in heavy[:first]] or [order[:0]])
            if not len(places):
                continue
            part = np.bincount(owner[places], (self.weights[terms[places]] * impacts[places]).astype(np.float64), len(rows))
            used = np.bincount(owner[places], impacts[places].astype(np.float64) ** 2, len(rows))
            left = np.sqrt(np.maximum(length**2 - used, 0.0) + 1e-6 * length**2)
            alive = np.flatnonzero((part > 0) & ((part + rest[first] * left) * MARGIN >= floor))
            if len(alive):
                self._score(q, alive, edges, terms, impacts, rows)

    def _score(self, q: int, alive: np.ndarray, edges: np.ndarray, terms: np.ndarray, impacts: np.ndarray, rows: np.ndarray) -> None:
        """Score ``alive`` in integers and keep the best, equal scores by ascending row."""
        size = (edges[1:] - edges[:-1])[alive]
        ends = np.cumsum(size)
        places = np.repeat(edges[alive] - ends + size, size) + np.arange(ends[-1])
        # The integer weights of this query alone, in an array that all queries take in turn.
        self.own[self.heavy[q]] = self.weights[self.heavy[q]]
        found = np.add.reduceat(self.own[terms[places]] * impacts[places], ends - size)
        self.own[self.heavy[q]] = 0
        scores, owners = np.append(self.best[q][0], found), np.append(self.best[q][1], rows[alive])
        order = np.lexsort([owners, -scores])[: self.most]
        self.best[q] = scores[order], owners[order]
        if len(order) == self.most:
            self.floor[q] = max(self.floor[q], scores[order[-1]])


def _best(vectors: DataFrame, terms: list[np.ndarray], weights: np.ndarray, most: int, floor: np.ndarray) -> DataFrame:
    """The best documents of each query within each task: query, row, score. Vectors come longest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher, size = Searcher(terms, weights, most, floor), FIRST_BUCKET
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, size)
                own, impacts = part.column(1), part.column(2)
                edges = own.offsets.to_numpy().astype(np.int64)
                flat = lambda lists: lists.flatten().to_numpy().astype(np.int64)
                searcher.add(edges - edges[0], flat(own), flat(impacts), part.column(0).to_numpy())
                at, size = at + size, min(2 * size, BUCKET)
        counts = [len(scores) for scores, _ in searcher.best]
        scores, rows = (np.concatenate(x) for x in zip(*searcher.best))
        columns = [np.repeat(np.arange(len(counts)), counts), rows, scores]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "row", "score"])

    return vectors.select("row", "terms", "impacts").mapInArrow(run, "query long, row long, score long")


def _search(docs: DataFrame, queries: Queries, most: int) -> DataFrame:
    """One pass: query, row, score and rank over ``docs`` (row, text)."""
    spark = docs.sparkSession
    folder = scratch_dir(spark, "search")
    _term_counts(docs, queries.numbers).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    n_docs, n_words = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    # One number for each query term.
    held = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.full(len(queries.numbers), 0, dtype=np.int64)
    for term, count in zip(held["term"].to_pylist(), held["count"].to_pylist()):
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * count + 1)))
    # Half of what a term counts for is set against the document's length.
    measure = F.expr(f"50 + (50 * n_words * {n_docs}L) div {max(n_words, 1)}L")
    impact = F.expr("transform(counts, c -> (1000000000L * c) div (1000L * c + 20L * measure))")
    vectors = (
        counts.where(F.size("terms") > 0)
        .withColumn("measure", measure)
        .select("row", "terms", impact.alias("impacts"))
        .withColumn("length", F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))
    )
    # The row splits groups of copies, which are equally long.
    ordered = vectors.repartitionByRange(F.desc("length"), "row").sortWithinPartitions(F.desc("length"), "row")
    ordered.write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    cut = vectors.agg(F.percentile_approx("length", 1 - LEAD, 1000)).first()[0] or 0.0

    place = W.partitionBy("query").orderBy(F.desc("score"), "row")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)
    floor = np.zeros(len(queries.terms), dtype=np.int64)
    ranked(_best(vectors.where(F.col("length") >= cut), queries.terms, weights, most, floor)).write.parquet(f"{folder}/lead")
    lead = spark.read.parquet(f"{folder}/lead")
    for query, score in lead.where(F.col("rank") == most).select("query", "score").collect():
        floor[query] = score
    others = _best(vectors.where(F.col("length") < cut), queries.terms, weights, most, floor)
    return ranked(lead.drop("rank").unionByName(others).where("score > 0"))


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` highest-scoring documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. Terms are runs of
    letters, digits and non-ASCII characters, with A-Z folded to a-z. Rare
    terms weigh more, repeats add less and less, and terms of long documents
    count for less. Equal scores rank by ascending doc_id; only scores above 0
    count.

    Items that share an id are one query with the terms of all their texts,
    as are those without an id. Null and empty texts match nothing. Rows with
    equal or missing doc_ids are documents of their own. Other columns are
    ignored. Queries come to the driver in blocks of bounded size, and each
    block takes one pass over ``docs``.
    """
    spark = docs.sparkSession
    numbered = number_rows(docs.select("doc_id", "text"), "row")
    texts = items.groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text"))
    texts = texts.where("text != ''")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // QUERY_CHARS_PER_PASS
    result = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, row long, score long, rank int")
    for block in range(blocks):
        own = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if not own:
            continue
        names = spark.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(own)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}"
        )
        found = _search(numbered.select("row", "text"), Queries([r["text"] for r in own]), most)
        result = result.unionByName(found.join(F.broadcast(names), "query").drop("query"))
    return result.join(numbered.select("row", "doc_id"), "row").select("item_id", "rank", "doc_id", "score")
