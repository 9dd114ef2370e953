"""Long passages that repeat across documents, found with a sparse suffix array.

Of all suffixes of the corpus only those are kept that start at an anchor: the
run of words with the smallest hash in some window of ``least`` words. It is the
same wherever these words stand, so all copies of a window have a suffix at the
same place in it. Anchors that occur once are dropped.

The kept suffixes are sorted word by word. Those that share an anchor become
neighbours; each is compared with its neighbours, the match is extended to the
right and to the left, and every window that it covers stays with the earliest
document that has it.

Some anchors start thousands of suffixes, such as a licence line. Comparing these
with each other would cost the square of their number. Their windows are grouped
by a hash of all their words instead, with one row per task for each distinct
window, which gives the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterflow.llm.passages import _representatives, _whole_windows
from meterflow.llm.rows import number_rows
from meterflow.llm.words import hash_words, join_runs, mix, run_hashes, split_words
from meterflow.session import scratch_dir

# Words of the run that selects a suffix.
ANCHOR = 10
# Suffixes of one anchor that are compared with each other; those of more frequent anchors are grouped by window.
NEIGHBOURS = 16
# Anchors, or windows of frequent ones, that a task holds at a time.
TASK_SUFFIXES = 1_000_000
# Sorted suffixes that a task sends on at a time.
SENT = 20_000
# Stands for ``at`` where ``kept`` is the earliest document of all.
FINAL = -1
LINK = "row long, start int, end int, kept long, at int"


def _links(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    kinds = {"run": np.int64, "check": np.int32, "row": np.int64, "start": np.int32, "end": np.int32, "kept": np.int64, "at": np.int32}
    return pa.RecordBatch.from_arrays([pa.array(c.astype(kinds[n])) for n, c in zip(names, columns)], names=names)


def _count(runs: np.ndarray, rows: np.ndarray, places: np.ndarray, most: int) -> pa.RecordBatch:
    """Anchors to be counted over all tasks; those frequent in this one are settled and send one row with their number."""
    order = np.argsort(runs, kind="stable")
    runs, rows, places = runs[order], rows[order], places[order]
    first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    sizes = np.diff(first, append=len(runs))
    settled, many = np.repeat(sizes > most, sizes), sizes > most
    # Settled anchors need no count, so their keys spread them evenly.
    spread = mix(runs + rows.astype(np.uint64) * np.uint64(2654435761) + places.astype(np.uint64))
    columns = [
        np.concatenate([np.where(settled, spread, runs), runs[first[many]]]).view(np.int64),
        np.concatenate([rows, rows[first[many]]]),
        np.concatenate([places, places[first[many]]]).astype(np.int32),
        np.concatenate([np.where(settled, 0, 1), sizes[many]]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["run", "row", "place", "n"])


def repeated_anchors(texts: DataFrame, least: int) -> DataFrame:
    """Where anchors stand that occur more than once: row, places, frequent (those of more than NEIGHBOURS suffixes)."""
    limit, most = TASK_SUFFIXES, NEIGHBOURS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for row, text in zip(*batch.columns):
                words = hash_words(split_words(text.as_py()))
                if len(words) < least:
                    continue
                runs = run_hashes(words, ANCHOR)
                places = _representatives(runs, least - ANCHOR + 1)
                held.append((runs[places], np.full(len(places), row.as_py()), places))
                count += len(places)
                if count > limit:
                    yield _count(*map(np.concatenate, zip(*held)), most)
                    held, count = [], 0
        if count:
            yield _count(*map(np.concatenate, zip(*held)), most)

    rows = texts.mapInArrow(run, "run long, row long, place int, n long")
    rows = rows.withColumn("total", F.sum("n").over(W.partitionBy("run"))).where("n = 0 OR n = 1 AND total > 1")
    frequent = (F.col("n") == 0) | (F.col("total") > most)
    return rows.groupBy("row").agg(
        F.collect_list(F.when(~frequent, F.col("place"))).alias("places"),
        F.collect_list(F.when(frequent, F.col("place"))).alias("frequent"),
    )


def _suffixes(words: np.ndarray, places: np.ndarray, least: int) -> tuple[np.ndarray, list[bytes], list[bytes]]:
    """The suffixes at ``places`` that are the anchor of some window: place, words ahead, words behind.

    Only words of those windows are taken. A window belongs to the first of its
    smallest runs, so each is compared once. Words are four bytes of their hash.
    """
    view = np.lib.stride_tricks.sliding_window_view(run_hashes(words, ANCHOR), least - ANCHOR + 1)
    offset = np.concatenate([view[i : i + 5000].argmin(axis=1) for i in range(0, len(view), 5000)])
    anchor = np.arange(len(offset)) + offset
    begin = np.flatnonzero(np.diff(anchor, prepend=-1))
    end = np.append(begin[1:], len(anchor)) - 1
    wanted = np.zeros(len(words), dtype=bool)
    wanted[places] = True
    kept = wanted[anchor[begin]]
    place, most, fewest = anchor[begin][kept], offset[begin][kept], offset[end][kept]
    short = (words >> np.uint64(32)).astype(">u4")
    text, back = short.tobytes(), short[::-1].tobytes()
    ahead = [text[4 * p : 4 * (p + least - f)] for p, f in zip(place.tolist(), fewest.tolist())]
    behind = [back[4 * (len(words) - p) : 4 * (len(words) - p + m)] for p, m in zip(place.tolist(), most.tolist())]
    return place, ahead, behind


def _table(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of a binary column as rows of ``width`` numbers, and how many each row has."""
    texts = column.to_pylist()
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) // 4
    words = np.zeros((len(texts), width), dtype=np.uint32)
    words[np.arange(width) < sizes[:, None]] = np.frombuffer(b"".join(texts), dtype=">u4")
    return words, sizes


def _extend(words: np.ndarray, sizes: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many words rows ``one`` and ``two`` have in common from their start."""
    differ = words[one] != words[two]
    return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), words.shape[1]), np.minimum(sizes[one], sizes[two]))


def _match_neighbours(suffixes: pa.RecordBatch, least: int, most: int) -> pa.RecordBatch:
    """Compare sorted suffixes with their neighbours of the same anchor and link each window to where it stands first."""
    run, row, place = (suffixes.column(i).to_numpy() for i in range(3))
    ahead, behind = _table(suffixes.column(3), least), _table(suffixes.column(4), least - ANCHOR)
    order = np.lexsort((place, row))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    # By suffix and number of words that a window has before the anchor, most first: the earliest suffix with that window.
    before = np.arange(least - ANCHOR, -1, -1)
    first = np.repeat(rank[:, None], len(before), axis=1)
    for step in range(1, most):
        one = np.flatnonzero(run[step:] == run[:-step])
        if not len(one):
            break
        two = one + step
        right, left = _extend(*ahead, one, two), _extend(*behind, one, two)
        same = (before <= left[:, None]) & (least - before <= right[:, None])
        for a, b in ((one, two), (two, one)):
            first[a] = np.where(same, np.minimum(first[a], rank[b][:, None]), first[a])
    suffix, column = np.nonzero(first != rank[:, None])
    start, kept = place[suffix] - before[column], row[order[first[suffix, column]]]
    apart = (np.diff(suffix) != 0) | (np.diff(start) != 1) | (np.diff(kept) != 0)
    begin = np.flatnonzero(np.concatenate([[True], apart])[: len(start)])
    size = np.diff(begin, append=len(start))
    return _links(
        ["row", "start", "end", "kept", "at"],
        row[suffix[begin]], start[begin], start[begin] + size, kept[begin], np.full(len(begin), FINAL),
    )


def _sorted_links(candidates: DataFrame, least: int) -> DataFrame:
    """Windows around anchors of few suffixes that also stand earlier: row, start, end, kept, at.

    ``candidates`` has row, text and the places of these anchors.
    """
    most = NEIGHBOURS
    names = ["run", "row", "place", "ahead", "behind"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, places in zip(*batch.columns):
                words = hash_words(split_words(text.as_py()))
                place, ahead, behind = _suffixes(words, places.values.to_numpy(), least)
                runs = run_hashes(words, ANCHOR)[place].view(np.int64)
                for i in range(0, len(place), SENT):
                    part = slice(i, i + SENT)
                    columns = [runs[part], np.full(len(place[part]), row.as_py()), place[part].astype(np.int32)]
                    binary = [pa.array(c[part], pa.binary()) for c in (ahead, behind)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *binary], names=names)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            # The suffixes of the last anchor may go on in the next batch.
            run = batch.column(0).to_numpy()
            last = int(np.searchsorted(run, run[-1])) if len(run) else 0
            if last:
                yield _match_neighbours(batch.slice(0, last), least, most)
            held = batch.slice(last) if len(run) else None
        if held is not None:
            yield _match_neighbours(held, least, most)

    suffixes = candidates.mapInArrow(cut, "run long, row long, place int, ahead binary, behind binary")
    return suffixes.repartition("run").sortWithinPartitions("run", "ahead").mapInArrow(match, LINK)


def _compare(run: np.ndarray, check: np.ndarray, row: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Link suffixes to the earliest of the task that begins alike; ask once for each of the others.

    Suffixes come in the order of each text. Neighbours linked to neighbours
    make one row: those from ``start`` to ``end`` begin like those of ``kept``
    from ``at`` on.
    """
    order = np.lexsort((start, row, check, run))
    first = np.concatenate([[True], (run[order][1:] != run[order][:-1]) | (check[order][1:] != check[order][:-1])])
    keeper = np.empty(len(order), dtype=np.int64)
    keeper[order] = np.repeat(order[first], np.diff(np.flatnonzero(first), append=len(order)))
    own = keeper == np.arange(len(order))
    asked, other = np.flatnonzero(own), np.flatnonzero(~own)
    kept, at = row[keeper[other]], start[keeper[other]]
    apart = (np.diff(row[other]) != 0) | (np.diff(start[other]) != 1) | (np.diff(kept) != 0) | (np.diff(at) != 1)
    begin = np.flatnonzero(np.concatenate([[True], apart])[: len(other)])
    length, other, kept, at = np.diff(begin, append=len(other)), other[begin], kept[begin], at[begin]
    # Links need no comparison, so their keys spread them evenly.
    spread = mix(row[other].astype(np.uint64) * np.uint64(2654435761) + start[other].astype(np.uint64))
    return _links(
        ["run", "check", "row", "start", "end", "kept", "at"],
        np.concatenate([run[asked], spread]),
        np.concatenate([check[asked], np.zeros(len(other), dtype=check.dtype)]),
        np.concatenate([row[asked], row[other]]),
        np.concatenate([start[asked], start[other]]),
        np.concatenate([start[asked] + 1, start[other] + length]),
        np.concatenate([row[asked], kept]),
        np.concatenate([np.full(len(asked), FINAL), at]),
    )


def _join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make one link of neighbouring suffixes whose beginnings the same document keeps."""
    for batch in batches:
        row, start, end, kept, at = (c.to_numpy() for c in batch.columns)
        apart = (np.diff(row) != 0) | (start[1:] != end[:-1]) | (np.diff(kept) != 0) | (at[1:] != FINAL) | (at[:-1] != FINAL)
        begin = np.flatnonzero(np.concatenate([[True], apart])[: len(row)])
        last = np.append(begin[1:], len(row))[: len(begin)] - 1
        yield _links(["row", "start", "end", "kept", "at"], row[begin], start[begin], end[last], kept[begin], at[begin])


def _grouped_links(candidates: DataFrame, least: int) -> DataFrame:
    """Windows around frequent anchors that also stand earlier: row, start, end, kept, at.

    ``candidates`` has row, text and the places of these anchors.
    """
    limit = TASK_SUFFIXES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for row, text, places in zip(*batch.columns):
                words = hash_words(split_words(text.as_py()))
                starts = _whole_windows(words, places.values.to_numpy(), ANCHOR, least)
                # 96 bits tell beginnings apart, also among trillions of them.
                check = join_runs(run_hashes(words[::-1], least)[::-1], words[: len(words) - least + 1])[starts]
                runs = run_hashes(words, least)[starts]
                held.append((runs, (check >> np.uint64(32)).astype(np.uint32), np.full(len(starts), row.as_py()), starts))
                count += len(starts)
                if count > limit:
                    yield _compare(*map(np.concatenate, zip(*held)))
                    held, count = [], 0
        if count:
            yield _compare(*map(np.concatenate, zip(*held)))

    rows = candidates.mapInArrow(run, f"run long, check int, {LINK}")
    asked = F.col("at") == FINAL
    first = F.min(F.when(asked, F.struct("row", "start"))).over(W.partitionBy("run", "check"))
    rows = rows.withColumn("first", first).where(~asked | (F.col("first") < F.struct("row", "start")))
    return rows.select("row", "start", "end", F.when(asked, F.col("first.row")).otherwise(F.col("kept")).alias("kept"), "at")


def _find_links(texts: DataFrame, anchors: DataFrame, least: int) -> DataFrame:
    """All windows of ``least`` words that also stand earlier, neighbours in one link: row, start, end, kept, at."""
    with_places = lambda name: texts.join(anchors.where(F.size(name) > 0), "row").select("row", "text", name)
    links = _sorted_links(with_places("places"), least).unionByName(_grouped_links(with_places("frequent"), least))
    return links.repartition("row").sortWithinPartitions("row", "start").mapInArrow(_join_neighbours, LINK)


def _keepers(links: DataFrame) -> DataFrame:
    """The documents that keep what each row repeats: row, kept."""
    final = links.where(F.col("at") == FINAL)
    known = final.groupBy(F.col("row").alias("kept")).agg(F.collect_list(F.struct("start", "end", "kept")).alias("known"))
    # A link to the earliest document of a task goes on to where that one's own words stand first.
    near = links.where(F.col("at") != FINAL).join(known, "kept", "left")
    stop = F.col("at") + F.col("end") - F.col("start")
    none = F.array().cast(known.schema["known"].dataType)
    known = F.filter(F.coalesce("known", none), lambda k: (k["start"] < stop) & (k["end"] > F.col("at")))
    moved = F.aggregate(known, F.lit(0), lambda n, k: n + F.least(k["end"], stop) - F.greatest(k["start"], F.col("at")))
    itself = F.when(moved < F.col("end") - F.col("start"), F.array("kept")).otherwise(F.array().cast("array<bigint>"))
    near = near.select("row", F.explode(F.array_union(F.transform(known, lambda k: k["kept"]), itself)).alias("kept"))
    return final.select("row", "kept").unionByName(near).distinct()


def find_repeats(docs: DataFrame, least: int = 50) -> DataFrame:
    """Passages of ``least`` or more words that an earlier place of the corpus holds as well.

    ``docs`` has doc_id and text; words are runs of anything but ASCII white
    space. Returns one row per document: doc_id, n_words, n_repeated (words in
    such passages), spans (start and end in words) and kept_in (doc_ids where
    the passages stand first). The first occurrence of a passage is not
    reported, so cutting all spans leaves one copy.

    Null texts have no words; rows with a null or repeated doc_id count as
    documents of their own, in the order of doc_id and text. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    numbered = number_rows(docs.select("doc_id", "text"), "row").where("row IS NOT NULL")
    texts = numbered.select("row", "text")
    path = f"{scratch_dir(spark, 'suffixes')}/places"
    repeated_anchors(texts, least).write.parquet(path)
    anchors = spark.read.parquet(path)
    path = f"{scratch_dir(spark, 'suffixes')}/links"
    _find_links(texts, anchors, least).write.parquet(path)
    links = spark.read.parquet(path)
    match = F.struct(F.col("start").cast("long").alias("start"), (F.col("end") + F.lit(least - 1)).cast("long").alias("end"))
    found = links.groupBy("row").agg(F.sort_array(F.collect_list(match)).alias("matches"))
    names = numbered.select(F.col("row").alias("kept"), F.col("doc_id").alias("kept_id"))
    kept = _keepers(links).join(names, "kept").groupBy("row").agg(F.sort_array(F.collect_set("kept_id")).alias("kept_in"))

    # Overlapping and touching matches, in the order of their starts, become one span.
    last = lambda spans: F.element_at(spans, -1)
    joined = lambda spans, m: F.concat(
        F.slice(spans, 1, F.size(spans) - 1),
        F.array(F.struct(last(spans)["start"].alias("start"), F.greatest(last(spans)["end"], m["end"]).alias("end"))),
    )
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    spans = F.aggregate(
        F.coalesce("matches", none),
        none,
        lambda spans, m: F.when((F.size(spans) > 0) & (m["start"] <= F.get(spans, F.size(spans) - 1)["end"]), joined(spans, m)).otherwise(
            F.concat(spans, F.array(m))
        ),
    )
    n_words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")
    rows = numbered.select("row", "doc_id", n_words.alias("n_words")).join(found, "row", "left").join(kept, "row", "left")
    return rows.select("doc_id", "n_words", spans.alias("spans"), "kept_in").select(
        "doc_id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_repeated"),
        "spans",
        F.coalesce("kept_in", F.array().cast(f"array<{numbered.schema['doc_id'].dataType.simpleString()}>")).alias("kept_in"),
    )
