"""Document fingerprints that stay close when a text is edited.

A randomised edit embedding reads a text with a pointer: each step writes down
the character under the pointer, then a shared random bit, chosen by step and
character, decides whether the pointer moves on. Two texts that differ by an
insertion or deletion walk apart there and meet again by chance soon after, so
their edit distance turns into the Hamming distance of what they wrote.

A fingerprint samples the embedding at evenly spaced steps, over the whole
text. The longer the text, the wider the spacing, always a power of two: so a
fingerprint can be thinned to the spacing of a longer text, and any two can be
compared. As two walks may fail to meet again, each text is walked several times
with other random bits, and the walk with the smallest distance counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from meterflow.llm.words import mix

WALKS = 4
# Sampled strides of a walk: more than half of them, up to all, lie within the text.
SAMPLES = 64
# A character is told by itself and the next ones, this many in all, so that other texts seldom agree by chance.
CONTEXT = 4
# Steps taken at once, and how many such strides there are before the random bits start over.
STRIDE, PERIOD = 4, 64
# With fewer walks under way, a plain loop is faster than array operations.
FEW = 48
BATCH_CHARS = 2_000_000
# Sampled steps of a band, bands of a walk, and places in a walk that they are drawn from.
BAND, BANDS, PLACES = 4, 16, SAMPLES // 2

_random = np.random.default_rng(20240229)
# Whether the pointer moves on, by step and class of character. Class 0 ends a text: the pointer stays.
MOVES = _random.integers(0, 2, (PERIOD, STRIDE, 16), dtype=np.uint8)
MOVES[:, :, 0] = 0
# The class of each symbol, which gives every walk other random bits.
CLASSES = _random.integers(1, 16, (WALKS, 256), dtype=np.uint16)
CLASSES[:, 0] = 0
BAND_PLACES = np.array([_random.choice(PLACES, BAND, replace=False) for _ in range(BANDS)])
EMPTY = bytes(WALKS * (SAMPLES + 1))


def _strides() -> np.ndarray:
    """How far a stride moves the pointer, by stride and the classes of the next characters, four bits each."""
    ahead = np.arange(16**STRIDE, dtype=np.uint32)
    far = np.zeros((PERIOD, len(ahead)), dtype=np.uint8)
    for stride, moves in zip(far, MOVES):
        for bits in moves:
            stride += bits[(ahead >> (np.uint32(4) * stride)) & np.uint32(15)]
    return far


FAR = _strides()
FAR_BYTES = [row.tobytes() for row in FAR]


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One symbol from 1 to 255 for each character and a 0 after each text, and where texts start."""
    codes = np.frombuffer("".join(t + "\0" * CONTEXT for t in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.array([len(t) + CONTEXT for t in texts])
    starts = np.cumsum(sizes) - sizes
    total = np.zeros(len(codes), dtype=np.uint64)
    for i in range(CONTEXT):
        total[: len(codes) - i] = mix(total[: len(codes) - i] + codes[i:] + np.uint64(1))
    symbols = (total % np.uint64(255)).astype(np.uint8) + np.uint8(1)
    symbols[starts + sizes - CONTEXT] = 0
    return symbols, starts


def _classes_ahead(symbols: np.ndarray) -> np.ndarray:
    """For each walk in turn and each character, the classes of it and the next ones, four bits each."""
    out = np.zeros((WALKS, len(symbols)), dtype=np.uint16)
    for ahead, classes in zip(out, CLASSES):
        own = classes[symbols]
        for i in range(STRIDE):
            ahead[: len(own) - i] |= own[i:] << np.uint16(4 * i)
    return out.reshape(-1)


def _advance(ahead: np.ndarray, at: np.ndarray, first: int, strides: int) -> np.ndarray:
    """The pointers ``at`` after the given number of strides, from number ``first`` on."""
    if len(at) > FEW:
        for stride in range(first, first + strides):
            at = at + FAR[stride % PERIOD].take(ahead.take(at))
        return at
    text, ends = memoryview(ahead), []
    for place in at.tolist():
        for far in islice(cycle(FAR_BYTES), first % PERIOD, first % PERIOD + strides):
            place += far[text[place]]
        ends.append(place)
    return np.array(ends, dtype=np.int64)


def _embed(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row for each walk and start: how often the spacing was doubled, then the symbols at the sampled strides."""
    ahead = _classes_ahead(symbols)
    at = np.concatenate([starts + w * len(symbols) for w in range(WALKS)])
    walk = np.arange(len(at))
    out = np.zeros((len(at), SAMPLES + 1), dtype=np.uint8)
    kept = np.zeros((SAMPLES, len(at)), dtype=np.uint8)
    doublings = stride = slot = 0
    while True:
        seen = symbols.take(at % len(symbols))
        done = seen == 0
        if done.any():
            out[walk[done], 0] = doublings
            out[walk[done], 1:] = kept[:, done].T
            going = ~done
            walk, at, seen, kept = walk[going], at[going], seen[going], kept[:, going]
            if not len(walk):
                return out
        if slot == SAMPLES:
            slot //= 2
            kept[:slot] = kept[::2].copy()
            kept[slot:] = 0
            doublings += 1
        kept[slot] = seen
        slot += 1
        at = _advance(ahead, at, stride, 1 << doublings)
        stride += 1 << doublings


def fingerprints(texts: list[str | None]) -> list[bytes]:
    """The fingerprint of each text; zeros for one that is null or empty."""
    out = [EMPTY] * len(texts)
    full = [i for i, t in enumerate(texts) if t]
    if not full:
        return out
    symbols, starts = _symbols([texts[i] for i in full])
    made = _embed(symbols, starts).reshape(WALKS, len(full), -1)
    for i, rows in zip(full, made.transpose(1, 0, 2)):
        out[i] = rows.tobytes()
    return out


def _in_parts(texts: list[str | None]) -> list[bytes]:
    """Fingerprints of any number of texts, a bounded number of characters (or one text) at a time."""
    out: list[bytes] = []
    part, chars = [], 0
    for text in texts:
        if part and chars + len(text or "") > BATCH_CHARS:
            out += fingerprints(part)
            part, chars = [], 0
        part.append(text)
        chars += len(text or "")
    return out + fingerprints(part)


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints (binary), under the names that ``columns`` gives.

    The whole text counts. Null and empty texts share one fingerprint, as do
    all equal texts. Other columns of ``docs`` stay as they are, but for those
    with the new names, which are replaced.
    """
    docs = docs.drop(*(set(columns.values()) - set(columns)))
    places = {i: columns[c] for i, c in enumerate(docs.columns) if c in columns}
    schema = StructType([StructField(places[i], BinaryType()) if i in places else f for i, f in enumerate(docs.schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                made = [
                    pa.array(_in_parts(c.to_pylist()), pa.binary()) if i in places else c
                    for i, c in enumerate(batch.columns)
                ]
                yield pa.RecordBatch.from_arrays(made, names=schema.names)

    return docs.mapInArrow(run, schema)


def _rows(prints: pd.Series) -> np.ndarray:
    """Fingerprints as an array by text, walk and sample; a missing one counts as that of an empty text."""
    whole = b"".join(EMPTY if p is None else p for p in prints)
    return np.frombuffer(whole, dtype=np.uint8).reshape(len(prints), WALKS, SAMPLES + 1).copy()


def _thin(rows: np.ndarray) -> np.ndarray:
    """The same walks sampled at every other step."""
    out = np.zeros_like(rows)
    out[:, 0] = rows[:, 0] + 1
    out[:, 1 : SAMPLES // 2 + 1] = rows[:, 1::2]
    return out


def alike(left: pd.Series, right: pd.Series) -> pd.Series:
    """One minus the relative Hamming distance of the embeddings, in the closest walk; 1 for two empty texts."""
    one, two = (_rows(side).reshape(-1, SAMPLES + 1) for side in (left, right))
    while (one[:, 0] != two[:, 0]).any():
        for low, high in ((one, two), (two, one)):
            behind = low[:, 0] < high[:, 0]
            low[behind] = _thin(low[behind])
    one, two = one[:, 1:], two[:, 1:]
    steps = ((one != 0) | (two != 0)).sum(axis=1)
    same = ((one == two) & (one != 0)).sum(axis=1)
    share = np.where(steps == 0, 1.0, same / np.maximum(steps, 1))
    return pd.Series(share.reshape(-1, WALKS).max(axis=1))


def likeness(left: Column | str, right: Column | str) -> Column:
    """How alike two fingerprints are, from 0 to 1; a missing one counts as that of an empty text."""

    def compare(one: pd.Series, two: pd.Series) -> pd.Series:
        return alike(one, two)

    return F.pandas_udf(compare, "double")(left, right)


def band_keys(prints: pd.Series) -> pd.Series:
    """The keys under which near fingerprints meet: some sampled symbols of each walk, and the steps they are from.

    Steps are taken from the first 2^k, where k is the least that covers the
    walk, and from half as many, so walks of slightly different length meet.
    """
    rows = _rows(prints).reshape(-1, SAMPLES + 1)
    doublings, samples = rows[:, 0].astype(np.int64), rows[:, 1:]
    walk = np.tile(np.arange(WALKS), len(prints))
    covers = np.ceil(np.log2(np.maximum((samples != 0).sum(axis=1), 1))).astype(np.int64)
    keys = []
    for size in (covers, covers - 1):
        for band, places in enumerate(BAND_PLACES):
            slots = (places[None, :] << np.maximum(size, 0)[:, None]) // PLACES
            seen = np.take_along_axis(samples, slots, axis=1).astype(np.uint64)
            key = (((size + doublings + 1) * WALKS + walk) * BANDS + band).astype(np.uint64)
            for i in range(BAND):
                key = mix((key << np.uint64(8)) ^ (key >> np.uint64(56)) ^ seen[:, i])
            keys.append(np.where((seen != 0).all(axis=1) & (size >= 0), key, np.uint64(0)).view(np.int64))
    table = np.stack(keys, axis=1).reshape(len(prints), -1)
    return pd.Series([np.unique(row[row != 0]) for row in table])


def search(queries: DataFrame, docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents whose embedding agrees with a query's in at least the share ``least`` of its steps.

    Both sides have doc_id and fingerprint. Equal fingerprints form a class;
    classes that share a band of sampled steps are verified on all sampled steps.
    Returns query_class, doc_class (the smallest doc_id of each) and likeness;
    :func:`classes` lists the members. Rows without a fingerprint and empty
    texts match nothing.
    """
    def keys(prints: pd.Series) -> pd.Series:
        return band_keys(prints)

    bands = F.explode(F.pandas_udf(keys, "array<long>")("fingerprint"))

    def banded(rows: DataFrame, name: str) -> DataFrame:
        own = rows.where(F.col("fingerprint") != F.lit(EMPTY)).groupBy("fingerprint").agg(F.min("doc_id").alias(f"{name}_class"))
        return own.select(f"{name}_class", F.col("fingerprint").alias(f"{name}_print"), bands.alias("at"))

    pairs = banded(queries, "query").join(banded(docs, "doc"), "at").drop("at").distinct()
    return pairs.select("query_class", "doc_class", likeness("query_print", "doc_print").alias("likeness")).where(
        F.col("likeness") >= least
    )


def classes(docs: DataFrame) -> DataFrame:
    """Each doc_id with its class: the smallest doc_id that has the same fingerprint."""
    own = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    return docs.join(own, "fingerprint").select("doc_id", "class_id")
