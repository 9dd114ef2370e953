"""Test phrases that leaked into training documents: where they stand, and their removal.

Each task gathers its documents into shards, indexes a shard with an FM-index
over words and searches it for every window of consecutive test words.
Words that occur in no test item cannot be part of a match, so a shard's index
holds only runs of test words that are long enough for the shortest window.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.llm.fm_index import FmIndex
from meterflow.llm.words import split_words

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
FOUND = "n_words long, spans array<struct<start: int, end: int>>, items array<string>"
FOUND_ARROW = pa.schema(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)
# Characters of test items that one pass over the documents searches for; more items take more passes.
ITEM_CHARS_PER_PASS = 10_000_000
# Windows searched for at a time.
PHRASES_AT_ONCE = 1 << 17
SHARD_SYMBOLS = 500_000
SHARD_CHARS = 16_000_000


class Phrases:
    """All windows of a set of test items: where each starts in one array of word numbers, by length."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items = sorted({item for item, _ in items})
        place = {item: i for i, item in enumerate(self.items)}
        words, starts = array("i"), {}
        for item, text in items:
            first = len(words)
            words.extend(
                self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text, lower=True, alphanumeric=True)
            )
            size = min(window, len(words) - first)
            if size:
                own = np.arange(first, len(words) - size + 1, dtype=np.int32)
                starts.setdefault(size, []).append((own, np.full(len(own), place[item], dtype=np.int32)))
        self.words = np.array(words, dtype=np.int32)
        self.shortest = min(starts, default=0)
        self.by_length = [(size, *map(np.concatenate, zip(*starts[size]))) for size in sorted(starts)]

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The windows as rows of word numbers, so many at a time, and the item that each is from."""
        for size, starts, owners in self.by_length:
            for at in range(0, len(starts), PHRASES_AT_ONCE):
                rows = starts[at : at + PHRASES_AT_ONCE, None] + np.arange(size)
                yield self.words[rows].astype(np.int64), owners[at : at + PHRASES_AT_ONCE]

    def find(self, docs: list[np.ndarray]) -> tuple[dict[int, list], dict[int, set[int]]]:
        """By document of a shard: covered word ranges, and the items found in it."""
        text = np.concatenate([x for d in docs for x in (d, [0])]).astype(np.int64)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], text > 0, [0]]).astype(np.int8)))
        start, end = edges[::2], edges[1::2]
        long = end - start >= self.shortest
        start, end = start[long], end[long]
        if not len(start):
            return {}, {}
        # The runs that are left, each with its 0, and where they came from.
        size = end - start + 1
        at = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(start - at[:-1], size) + np.arange(at[-1])
        runs = text[source]
        runs[at[1:] - 1] = 0
        index = FmIndex(runs)
        cover = np.zeros(len(runs) + 1, dtype=np.int64)
        doc_start = np.concatenate([[0], np.cumsum([len(d) + 1 for d in docs])])
        document = lambda places: np.searchsorted(doc_start, source[places], side="right") - 1
        items: dict[int, set[int]] = {}
        for phrases, owners in self.blocks():
            low, high = index.search(phrases)
            hit = np.flatnonzero(high > low)
            if not len(hit):
                continue
            count = (high - low)[hit]
            rows = np.repeat(low[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())
            places, phrase = index.locate(rows), np.repeat(hit, count)
            cover += np.bincount(places, minlength=len(cover))
            cover -= np.bincount(places + phrases.shape[1], minlength=len(cover))
            for d, item in np.unique(np.stack([document(places), owners[phrase]]), axis=1).T.tolist():
                items.setdefault(d, set()).add(item)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(cover) > 0]).astype(np.int8)))
        spans: dict[int, list] = {}
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            d = int(document(a))
            first = int(source[a] - doc_start[d])
            spans.setdefault(d, []).append((first, first + b - a))
        return spans, items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges that cover the same places without overlapping or touching."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _search(docs: DataFrame, phrases: Phrases, cut: bool = False) -> DataFrame:
    """One pass over ``docs``, adding to what earlier passes have found; ``cut`` takes all of it out of the texts."""
    text = docs.columns.index("text")
    kept = len(docs.columns) - 3

    def answer(shard: list[tuple[pa.RecordBatch, list[np.ndarray]]]) -> Iterator[pa.RecordBatch]:
        spans, items = phrases.find([w for _, words in shard for w in words])
        d = 0
        for batch, words in shard:
            earlier = zip(*(batch.column(kept + k).to_pylist() for k in (1, 2)))
            rows = []
            for own, (old_spans, old_items) in zip(words, earlier):
                both = [(s["start"], s["end"]) for s in old_spans or []] + spans.get(d, [])
                names = {*(old_items or []), *(phrases.items[i] for i in items.get(d, ()))}
                rows.append((len(own), [{"start": a, "end": b} for a, b in merge_spans(both)], sorted(names)))
                d += 1
            columns = [*batch.columns[:kept], *(pa.array(c, f.type) for c, f in zip(zip(*rows), FOUND_ARROW))]
            if cut:
                spans_of = ([(s["start"], s["end"]) for s in found] for _, found, _ in rows)
                texts = (cut_words(t, own) if own else t for t, own in zip(batch.column(text).to_pylist(), spans_of))
                columns[text] = pa.array(texts, batch.schema.field(text).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard, symbols, chars = phrases.numbers.get, [], 0, 0
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch, words = whole.slice(at, 256), []
                for value in batch.column(text):
                    own = split_words(value.as_py(), lower=True, alphanumeric=True)
                    words.append(np.fromiter(map(number, own, repeat(0)), dtype=np.int32, count=len(own)))
                shard.append((batch, words))
                symbols += sum(map(np.count_nonzero, words))
                chars += batch.nbytes
                if symbols > SHARD_SYMBOLS or chars > SHARD_CHARS:
                    yield from answer(shard)
                    shard, symbols, chars = [], 0, 0
        if shard:
            yield from answer(shard)

    return docs.mapInArrow(run, docs.schema)


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Adds to ``docs`` what of ``items`` (item_id, text) its column text repeats.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    folded to a-z. A window is ``window`` consecutive words of an item, or all
    words of a shorter one. Added: n_words, spans (start and end, in words, of
    the parts covered by occurrences of windows, merged) and items (ids of the
    items these windows are from, as strings, in order). Columns of ``docs``
    with these names are replaced; all others stay as they are.

    Null texts have no words, items without words match nothing, and items
    without an id go by the empty string. Test items come to the driver in
    blocks of bounded size, and each block takes one pass over ``docs``.
    """
    return _find(docs, items, window, cut=False)


def _find(docs: DataFrame, items: DataFrame, window: int, cut: bool) -> DataFrame:
    added = StructType.fromDDL(FOUND)
    docs = docs.drop(*added.names)
    docs = docs.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in added))
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // ITEM_CHARS_PER_PASS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        docs = _search(docs, Phrases([tuple(r) for r in rows], window), cut and block == blocks - 1)
    return docs


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in the given ranges and without what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def remove_overlaps(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with every span that :func:`find_overlaps` finds cut from its text; no document is dropped."""
    # The texts are cut where they are searched: a further pass would take a Python worker more for each running task.
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("document")
    cleaned = _find(docs.select(others, "text"), items, window, cut=True)
    return cleaned.select(*(F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))
