"""Removal of passages that repeat across or within documents, by level-wise doubling.

A passage of ``window`` words can repeat only if all its shorter runs do. So
runs are first compared at a shorter length, and only windows whose runs
repeat go on to twice that length, until the length of a whole window is
reached or no candidates survive. At the shorter lengths, each window is stood
for by the run with the smallest hash, which is the same wherever the window
occurs; a fraction of all runs is therefore enough.

Every task settles what it can among its own documents first and sends one row
per distinct run, so a passage that a third of all documents share reaches the
shuffle once per task and not once per document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterflow.llm.rows import number_rows
from meterflow.llm.words import hash_words, join_runs, mix, run_hashes, split_words, utf8
from meterflow.session import scratch_dir

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LARGEST = np.uint64(2**64 - 1)
# Runs that a task compares among themselves at a time.
TASK_RUNS = 1_000_000
# Rows of one run: an open question, proof that the run repeats, or a settled answer.
ASKED, WITNESS, SETTLED = 0, 1, 2


def _slide(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The least (or greatest) of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _representatives(runs: np.ndarray, width: int, alive: np.ndarray | None = None) -> np.ndarray:
    """Places of the runs that are the smallest in some (living) window of ``width`` runs."""
    least = _slide(runs, width)
    if alive is not None:
        least = np.where(alive, least, 0)
    edge = np.zeros(width - 1, dtype=np.uint64)
    return np.flatnonzero(_slide(np.concatenate([edge, least, edge]), width, np.maximum) == runs)


def _alive(runs: np.ndarray, width: int, repeated: np.ndarray) -> np.ndarray:
    """Whether the smallest run of each window is among the ``repeated`` places."""
    own = np.full(len(runs), LARGEST)
    own[repeated] = runs[repeated]
    return _slide(own, width) == _slide(runs, width)


def _settle(runs: np.ndarray, rows: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Answer for runs that repeat within the task; ask once for each of the others."""
    order = np.argsort(runs, kind="stable")
    runs, rows, places = runs[order], rows[order], places[order]
    first = np.concatenate([[True], runs[1:] != runs[:-1]])
    many = np.diff(np.flatnonzero(first), append=len(runs)) > 1
    repeats = np.repeat(many, np.diff(np.flatnonzero(first), append=len(runs)))
    kind = np.where(repeats, SETTLED, ASKED)
    # Settled rows need no comparison, so their keys spread them evenly.
    keys = np.where(repeats, mix(runs + rows.astype(np.uint64) * np.uint64(2654435761) + places.astype(np.uint64)), runs)
    proof = np.flatnonzero(first & repeats)
    columns = [
        np.concatenate([keys, runs[proof]]).view(np.int64),
        np.concatenate([rows, rows[proof]]),
        np.concatenate([places, places[proof]]).astype(np.int32),
        np.concatenate([kind, np.full(len(proof), WITNESS)]).astype(np.int8),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["run", "row", "place", "kind"])


def repeated_places(candidates: DataFrame, length: int, earlier: int | None, window: int) -> DataFrame:
    """Places of representative runs of ``length`` words that repeat anywhere: row, places.

    ``candidates`` has row, text and, after a level of ``earlier`` words, its places.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            before = batch.column(2) if earlier else None
            for i, row in enumerate(batch.column(0).to_pylist()):
                words = hash_words(split_words(batch.column(1)[i].as_py()))
                if len(words) < window:
                    continue
                alive = None
                if earlier:
                    alive = _alive(run_hashes(words, earlier), window - earlier + 1, before[i].values.to_numpy())
                runs = run_hashes(words, length)
                places = _representatives(runs, window - length + 1, alive)
                held.append((runs[places], np.full(len(places), row), places))
                count += len(places)
                if count > TASK_RUNS:
                    yield _settle(*map(np.concatenate, zip(*held)))
                    held, count = [], 0
        if count:
            yield _settle(*map(np.concatenate, zip(*held)))

    rows = candidates.mapInArrow(run, "run long, row long, place int, kind byte")
    found = rows.withColumn("n", F.count(F.lit(1)).over(W.partitionBy("run")))
    found = found.where((F.col("kind") == SETTLED) | ((F.col("kind") == ASKED) & (F.col("n") > 1)))
    return found.groupBy("row").agg(F.collect_list("place").alias("places"))


def _whole_windows(words: np.ndarray, places: np.ndarray, length: int, window: int) -> np.ndarray:
    """Starts of the windows that are still candidates after the last shorter length."""
    return np.flatnonzero(_alive(run_hashes(words, length), window - length + 1, places))


def _first_windows(candidates: DataFrame, length: int, window: int) -> DataFrame:
    """Of each distinct candidate window, where it occurs first: row, starts."""

    def first_in_task(held: list[tuple]) -> pa.RecordBatch:
        run, check, row, start = map(np.concatenate, zip(*held))
        order = np.lexsort((start, row, check, run))
        run, check, row, start = (x[order] for x in (run, check, row, start))
        own = np.concatenate([[True], (run[1:] != run[:-1]) | (check[1:] != check[:-1])])
        columns = [run[own].view(np.int64), check[own].view(np.int32), row[own], start[own].astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["run", "check", "row", "start"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for i, row in enumerate(batch.column(0).to_pylist()):
                words = hash_words(split_words(batch.column(1)[i].as_py()))
                starts = _whole_windows(words, batch.column(2)[i].values.to_numpy(), length, window)
                # 96 bits tell windows apart, also among trillions of them.
                check = join_runs(run_hashes(words[::-1], window)[::-1], words[: len(words) - window + 1])
                held.append(
                    (
                        run_hashes(words, window)[starts],
                        (check[starts] >> np.uint64(32)).astype(np.uint32),
                        np.full(len(starts), row),
                        starts,
                    )
                )
                count += len(starts)
                if count > TASK_RUNS:
                    yield first_in_task(held)
                    held, count = [], 0
        if count:
            yield first_in_task(held)

    rows = candidates.mapInArrow(run, "run long, check int, row long, start int")
    firsts = rows.groupBy("run", "check").agg(F.min(F.struct("row", "start")).alias("first"))
    return firsts.groupBy(F.col("first.row").alias("row")).agg(F.collect_list("first.start").alias("starts"))


def cut_passages(text: str, removed: np.ndarray) -> str:
    """The text without its ``removed`` words; what stood between two of them goes too."""
    data, kept, at = utf8(text), [], 0
    places = [m.span() for m in WORD.finditer(data)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], removed, [0]]).astype(np.int8))).tolist()
    for first, last in zip(edges[::2], edges[1::2]):
        kept.append(data[at : places[first][0]])
        at = places[last - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def remove_repeats(docs: DataFrame, window: int = 20, first_length: int | None = None) -> DataFrame:
    """Cut from each text every word covered by a window of words that also starts earlier.

    A window is ``window`` consecutive words of one document; words are runs of
    anything but ASCII white space, taken as they stand. Earlier means in a
    document with a smaller doc_id, or further up in the same one, so the first
    occurrence stays whole. Windows are judged on the texts as given, not on
    what other removals leave.

    ``first_length`` is the length compared first, by default half a window;
    it doubles until it reaches the window.

    Returns ``docs`` with the cut text and two more columns, n_words and
    n_removed (columns of ``docs`` with these names are replaced). Documents
    stay even if nothing is left of them. A null text has no words and stays
    null. Rows with a null or repeated doc_id count as documents of their own,
    in the order of doc_id (nulls first) and text.
    """
    spark, names = docs.sparkSession, [c for c in docs.columns if c not in ("n_words", "n_removed")]
    rest = F.struct(*(c for c in names if c != "text")).alias("document")
    numbered = number_rows(docs.select(rest, "doc_id", "text"), "row").where("row IS NOT NULL")
    # Texts are dealt out by row once; all joins below use that.
    texts = numbered.select("row", "text")
    length, earlier, candidates = first_length or window // 2, None, texts
    while True:
        path = f"{scratch_dir(spark, 'repeats')}/runs"
        repeated_places(candidates, length, earlier, window).write.parquet(path)
        places = spark.read.parquet(path)
        candidates = texts.join(places, "row")
        if 2 * length >= window or places.isEmpty():
            break
        length, earlier = 2 * length, length
    firsts = _first_windows(candidates, length, window)
    last_length = length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts_out, totals, removals = [], [], []
                for text, places_in, starts in zip(*(batch.column(i) for i in (1, 2, 3))):
                    text, words = text.as_py(), split_words(text.as_py())
                    removed = np.zeros(len(words) + 1, dtype=np.int64)
                    if places_in.is_valid:
                        found = _whole_windows(hash_words(words), places_in.values.to_numpy(), last_length, window)
                        if starts.is_valid:
                            found = np.setdiff1d(found, starts.values.to_numpy(), assume_unique=True)
                        removed[found] += 1
                        removed[found + window] -= 1
                    removed = np.cumsum(removed)[:-1] > 0
                    totals.append(len(words))
                    removals.append(int(removed.sum()))
                    texts_out.append(cut_passages(text, removed) if removals[-1] else text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(texts_out, pa.string()), pa.array(totals, pa.int64()), pa.array(removals, pa.int64())],
                    names=["document", "text", "n_words", "n_removed"],
                )

    joined = texts.join(numbered.select("row", "document"), "row")
    joined = joined.join(places, "row", "left").join(firsts, "row", "left")
    kind = numbered.schema["document"].dataType.simpleString()
    done = joined.select("document", "text", "places", "starts").mapInArrow(
        cut, f"document {kind}, text string, n_words long, n_removed long"
    )
    own = [F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in names]
    return done.select(*own, "n_words", "n_removed")
