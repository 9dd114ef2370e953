"""Documents whose word n-gram sets are nearly equal, by a size-aware join.

The Jaccard threshold fixes how many elements two sets of given sizes must
share. Small sets are joined by enumerating subsets of that fixed size: two
sets are linked exactly if they have such a subset in common. Large sets have
too many subsets; they are entered into inverted lists, and the members of
each list are compared. The boundary between the two is the size up to which
subsets cost less than list entries.

What a list is kept for depends on the threshold. Either way two linked sets
share a list.

* High thresholds: a segment of the hash range together with the elements a set
  has in it. Linked sets differ in at most d elements, so of more than d
  segments at least one is equal in both. The fewer elements may differ, the
  more of them a segment holds, and the rarer it is equal by chance.
* Lower thresholds: a single element. Linked sets share one among the first few
  of each, in any one order of all elements. The order used puts rare elements
  first, so phrases that many documents repeat are seldom listed. How common
  elements are is counted over all documents in a table of fixed size. Two
  elements that share a counter make lists longer, never lose a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.rows import number_rows
from meterflow.llm.words import hash_words, mix, run_hashes, split_words
from meterflow.session import scratch_dir

# Work of one list entry, in subsets: lists are shared by sets that are not alike, and their members are compared.
ENTRY_COST = 4
# Sets of one scheme of segments differ in size by at most this factor.
SCHEME_RATIO = 1.4
# A segment with fewer elements says little, and is listed only for sets that have many such segments.
THIN = 3
# From this threshold on, segments hold five elements or more on average, and lists are kept for segments.
SEGMENT_PERCENT = 86
# Counters of how common elements are. A phrase that a fixed share of all documents repeats stands out at any size.
COUNTERS = 1 << 18
# Sets and set elements that one task compares at a time.
BLOCK_SETS, BLOCK_ELEMENTS = 1000, 1_000_000
# Different row hashes at most, which bounds what is broadcast to 16 MB.
HASHES = 1 << 20


class SizeAwareKeys:
    """Keys of a set such that any two sets with Jaccard similarity of ``percent`` or more share one."""

    def __init__(self, percent: int):
        self.percent = percent
        self.by_segment = percent >= SEGMENT_PERCENT
        self.boundary = 1
        while self._subsets(self.boundary + 1) <= ENTRY_COST * self._entries(self.boundary + 1):
            self.boundary += 1
        self.bounds = [self.boundary + 1]

    def shared(self, n: int, m: int) -> int:
        """Elements that linked sets of ``n`` and ``m`` elements have in common at least."""
        return -(-self.percent * (n + m) // (100 + self.percent))

    def _sizes(self, n: int, most: int) -> Iterator[tuple[int, int]]:
        """Size pairs (smaller, larger) with ``n`` among them that can be linked, smaller up to ``most``."""
        for m in range(-(-self.percent * n // 100), 100 * n // self.percent + 1):
            if min(n, m) <= most:
                yield min(n, m), max(n, m)

    def _subsets(self, n: int) -> int:
        return sum(math.comb(n, n - self.shared(*pair)) for pair in self._sizes(n, n))

    def _segments(self, largest: int) -> tuple[int, int]:
        """Segments of a scheme whose smaller sets have up to ``largest`` elements, and how many may be thin."""
        differ = (largest + 100 * largest // self.percent) * (100 - self.percent) // (100 + self.percent)
        spare = 2 + differ // 8
        return differ + 1 + spare, spare

    def _scheme(self, n: int) -> int:
        while self.bounds[-1] <= n:
            self.bounds.append(math.ceil(self.bounds[-1] * SCHEME_RATIO))
        return int(np.searchsorted(self.bounds, n, side="right")) - 1

    def _entries(self, n: int) -> int:
        """Lists that a set of ``n`` elements is entered into."""
        if self.by_segment:
            return self._segments(n)[0]
        # A linked set has at least one of so many elements, whichever they are.
        return n - -(-self.percent * n // 100) + 1

    def keys(self, elements: np.ndarray, common: np.ndarray | None) -> np.ndarray:
        """The keys of a set of hashed elements in ascending order; ``common`` has the counters, unused with segments."""
        n, values = len(elements), mix(elements)
        found = []
        total = values.sum(dtype=np.uint64)
        for small, large in self._sizes(n, self.boundary):
            left_out = n - self.shared(small, large)
            tag = np.uint64((small << 20) + large)
            if left_out == 0:
                subsets = np.array([total])
            elif left_out == 1:
                subsets = total - values
            else:
                places = np.array(list(combinations(range(n), left_out)))
                subsets = total - values[places].sum(axis=1, dtype=np.uint64)
            found.append(mix(subsets + mix(np.array([tag]))))
        if n > self.boundary and self.by_segment:
            sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
            least = max(self.boundary + 1, -(-self.percent * n // 100))
            for scheme in range(self._scheme(least), self._scheme(n) + 1):
                self._scheme(self.bounds[scheme])
                count, spare = self._segments(self.bounds[scheme + 1] - 1)
                edges = np.searchsorted(elements >> np.uint64(32), np.arange(count + 1) * 2**32 // count)
                thin = np.diff(edges) < THIN
                tags = np.arange(count, dtype=np.uint64) + np.uint64((scheme + 1) << 40)
                segments = mix(sums[edges[1:]] - sums[edges[:-1]] + mix(tags))
                found.append(segments if thin.sum() > spare else segments[~thin])
        elif n > self.boundary:
            rare_first = np.argsort(common[counter(elements)], kind="stable")
            found.append(mix(values[rare_first[: self._entries(n)]]))
        return np.concatenate(found)


def counter(elements: np.ndarray) -> np.ndarray:
    """The place of each hashed element in the table of counters."""
    return (elements % np.uint64(COUNTERS)).astype(np.int64)


def ngrams(text: str | None, n: int) -> np.ndarray:
    """Hashes of the distinct ``n``-word runs of a text, A-Z folded, in ascending order.

    A text of fewer words has one run, all its words; one without words has none.
    """
    words = hash_words(split_words(text, lower=True))
    return np.unique(run_hashes(words, min(n, len(words)))) if len(words) else words


def set_id(elements: np.ndarray) -> int:
    """One number for a whole set of hashed elements."""
    total = mix(elements).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(elements))
    return int(mix(total).view(np.int64)[0])


def _read_sets(texts: DataFrame, n: int) -> DataFrame:
    """Per row of ``texts`` (row, text): the size of its set and the set's id, null if it is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = [], []
            for text in batch.column(1):
                elements = ngrams(text.as_py(), n)
                sizes.append(len(elements))
                ids.append(set_id(elements) if len(elements) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "size", "set"])

    return texts.mapInArrow(run, "row long, size long, set long")


def _count_elements(texts: DataFrame, n: int) -> np.ndarray:
    """How many sets have an element of each counter, over all documents; copies that one task reads count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(COUNTERS, dtype=np.int64), set()
        for batch in batches:
            for text in batch.column(0):
                elements = ngrams(text.as_py(), n)
                own = set_id(elements) if len(elements) else None
                if own is not None and own not in seen:
                    seen.add(own)
                    np.add.at(counts, counter(elements), 1)
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts[places])], names=["place", "count"])

    sums = texts.select("text").mapInArrow(run, "place long, count long").groupBy("place").agg(F.sum("count").alias("count"))
    # One number for each counter, so what comes to the driver has a fixed size.
    found = sums.toArrow()
    common = np.zeros(COUNTERS, dtype=np.int64)
    common[found["place"].to_numpy()] = found["count"].to_numpy()
    return common


def _read_keys(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The keys of every set: key, set, size. A task gives each distinct set once, however many copies it has."""
    common = None if SizeAwareKeys(percent).by_segment else _count_elements(texts, n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        method, seen = SizeAwareKeys(percent), set()
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                ids, sizes, keys = [], [], []
                for text in whole.slice(at, 1000).column(1):
                    elements = ngrams(text.as_py(), n)
                    own = set_id(elements) if len(elements) else None
                    if own is None or own in seen:
                        continue
                    seen.add(own)
                    keys.append(method.keys(elements, common).view(np.int64))
                    ids.append(np.full(len(keys[-1]), own))
                    sizes.append(np.full(len(keys[-1]), len(elements), dtype=np.int32))
                if keys:
                    columns = [np.concatenate(keys), np.concatenate(ids), np.concatenate(sizes)]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "set", "size"])

    return texts.mapInArrow(run, "key long, set long, size int")


def _cut_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Sets that share a key and can be linked by their sizes, under the smallest of them: hub, set."""
    by_size = W.partitionBy("key").orderBy("size")
    apart = F.col("size") * F.lit(percent).cast("long") > 100 * F.lag("size").over(by_size)
    parts = entries.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
    parts = parts.withColumn("part", F.sum("apart").over(by_size.rowsBetween(W.unboundedPreceding, 0)))
    together = W.partitionBy("key", "part")
    members = parts.select("set", F.min("set").over(together).alias("hub"), F.max("set").over(together).alias("last"))
    return members.where("hub < last").select("hub", "set").distinct()


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first of ``sets`` that it reaches by links."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.flatnonzero(count > 1)
    number = np.full(len(count), -1)
    number[common] = np.arange(len(common))
    column = number[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for at in range(0, len(common), width):
        low, high = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(sets), min(width, len(common) - at)), dtype=np.float32)
        part[owner[low:high], column[low:high] - at] = 1
        both += part @ part.T
    near = 100 * both >= percent * (size[:, None] + size[None, :] - both)
    np.fill_diagonal(near, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(near, label, len(sets)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def _compare(groups: DataFrame, n: int, percent: int) -> DataFrame:
    """Links within each group of ``groups`` (group columns, set, text), as edges to one set of each component."""
    keys = len(groups.columns) - 2

    def answer(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        label = linked([ngrams(t, n) for t in texts], percent)
        own = np.array(ids, dtype=np.int64)
        moved = label != np.arange(len(own))
        return pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[label[moved]])], names=["node", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, texts = None, [], []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:keys] != group:
                    if len(ids) > 1:
                        yield answer(ids, texts)
                    group, ids, texts = row[:keys], [], []
                ids.append(row[-2])
                texts.append(row[-1])
        if len(ids) > 1:
            yield answer(ids, texts)

    by = groups.columns[:keys]
    return groups.repartition(*by).sortWithinPartitions(*by).mapInArrow(run, "node long, other long")


def _group(numbered: DataFrame, n: int, percent: int) -> DataFrame:
    """Groups of ``numbered`` (row, text): row, size, class_row, component_row."""
    spark = numbered.sparkSession
    path = f"{scratch_dir(spark, 'similar')}/sets"
    _read_sets(numbered.select("row", "text"), n).write.parquet(path)
    sets = spark.read.parquet(path)
    classes = sets.where("set IS NOT NULL").groupBy("set").agg(F.min("row").alias("class_row"), F.max("size").alias("size"))

    # Sets that share a key go by the smallest set on its list; most lists of one cluster agree in it.
    members = _cut_lists(_read_keys(numbered.select("row", "text"), n, percent), percent)
    path = f"{scratch_dir(spark, 'similar')}/members"
    members.join(classes, "set").write.parquet(path)
    members = spark.read.parquet(path)
    blocks = members.groupBy("hub").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_ELEMENTS)).cast("int").alias("blocks")
    )
    # Large groups are split into blocks, and each pair of blocks is compared by itself.
    members = members.join(blocks, "hub").withColumn("own", F.pmod(F.hash("set"), F.col("blocks")))
    facing = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("facing")
    members = members.select("hub", "set", F.col("class_row").alias("row"), "own", facing)
    members = members.select("hub", F.least("own", "facing").alias("first"), F.greatest("own", "facing").alias("second"), "set", "row")
    # Most documents are on no shared list. A table of row hashes, at most HASHES long, keeps their texts at home.
    hashed = F.pmod(F.xxhash64("row"), F.lit(HASHES))
    wanted = F.broadcast(members.select(hashed.alias("hashed")).distinct())
    texts = numbered.select("row", "text").withColumn("hashed", hashed).join(wanted, "hashed", "left_semi").drop("hashed")
    groups = members.join(texts, "row").select("hub", "first", "second", "set", "text")
    components = connected_components(_compare(groups, n, percent))

    reached = classes.join(components.withColumnRenamed("node", "set"), "set", "left")
    reached = reached.withColumn("component", F.coalesce("component", "set"))
    roots = reached.groupBy("component").agg(F.min("class_row").alias("component_row"))
    reached = reached.join(roots, "component").select("set", "class_row", "component_row")
    return sets.join(reached, "set", "left").select(
        "row",
        "size",
        F.coalesce("class_row", "row").alias("class_row"),
        F.coalesce("component_row", "row").alias("component_row"),
    )


def join_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``n``-word runs have a Jaccard similarity of ``percent`` or more.

    ``docs`` has doc_id and text. Returns one row per document: row (a unique
    number in the order of doc_id), doc_id, size (of its set), class_row and
    component_row: the smallest row with an equal set, and the smallest that
    it reaches over links, itself included; component_id is the doc_id of the
    latter.

    Documents with equal sets form a class and are compared once. A null or
    empty text has an empty set and is linked with nothing. Null and repeated
    doc_ids are documents of their own. Other columns are ignored.
    """
    numbered = number_rows(docs.select("doc_id", "text"), "row").where("row IS NOT NULL")
    ids = numbered.select("row", "doc_id")
    names = ids.select(F.col("row").alias("component_row"), F.col("doc_id").alias("component_id"))
    return (
        _group(numbered, n, percent)
        .join(ids, "row")
        .join(names, "component_row")
        .select("row", "doc_id", "size", "class_row", "component_row", "component_id")
    )


def keep_one_of_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the first by doc_id, of each group that :func:`join_similar` finds."""
    spark = docs.sparkSession
    numbered = number_rows(docs.select(F.struct("*").alias("document"), "doc_id", "text"), "row").where("row IS NOT NULL")
    path = f"{scratch_dir(spark, 'similar')}/dropped"
    # Written first, so that Spark knows how many there are when it plans the join.
    _group(numbered, n, percent).where("row > component_row").select("row").write.parquet(path)
    kept = numbered.select("row", "document").join(spark.read.parquet(path), "row", "left_anti")
    return kept.select(*(F.col("document")[c].alias(c) for c in docs.columns))
