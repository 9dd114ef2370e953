"""Which tokens of one vocabulary correspond to which of another, text by text and over a corpus.

Both tokenizers cut the same bytes. For each token start of one side an as-of
merge finds the token of the other side that covers it; the two directions
together give all overlaps. Where both sides start a token at the same byte, a
new group begins, so a group is the least stretch that both sides cut out whole.

How many documents hold an id pair is counted over the whole corpus. Documents
are kept in blocks: a block's distinct pairs are counted where its texts are
read, and only these counts are shuffled by pair and brought back to the block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.packing import Encoder
from meterflow.session import scratch_dir

# Characters and texts that are aligned at a time, and characters that make up a block.
SLICE_CHARS, SLICE_TEXTS, BLOCK_CHARS = 500_000, 10_000, 4_000_000
# A pair of ids is one number: the first id times this, plus the second.
ID_LIMIT = 1 << 24
# Pairs that a group may have before its repeated ids are taken together.
PLAIN_PAIRS = 10_000
FOUND = "n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups string"


class ByteLevelTokens:
    """Token ids and bytes of a byte-level vocabulary in ``tokenizers`` JSON format; a blank is set before each text."""

    def __init__(self, path: str):
        self.bpe = Encoder(path).bpe
        self.bytes = {i: self.bpe.decode_single_token_bytes(i) for i in range(self.bpe.n_vocab)}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.bpe.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """Token ids and bytes of a SentencePiece vocabulary, which sets a blank before each text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece = self.model.id_to_piece
        self.bytes = {
            i: bytes([int(piece(i)[3:5], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode()
            for i in range(self.model.get_piece_size())
        }

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Side:
    """The tokens of several texts set one after the other: ids, start bytes and the text that each is in."""

    def __init__(self, lengths: np.ndarray, ids: list[list[int]]):
        self.counts = np.array([len(x) for x in ids], dtype=np.int64)
        self.ids = np.fromiter((i for x in ids for i in x), dtype=np.int64, count=self.counts.sum())
        size = lengths[self.ids]
        self.start = np.cumsum(size) - size
        self.text = np.repeat(np.arange(len(ids)), self.counts)

    def covered_by(self, other: "Side") -> np.ndarray:
        """For each token, the other side's token that covers its first byte."""
        own = pd.DataFrame({"start": self.start, "text": self.text})
        others = pd.DataFrame({"start": other.start, "text": other.text, "place": np.arange(len(other.ids))})
        return pd.merge_asof(own, others, on="start", by="text")["place"].to_numpy()


class Aligner:
    """Aligns texts under two vocabularies."""

    def __init__(self, byte_level: str, pieces: str, digest: bool):
        self.sides = [ByteLevelTokens(byte_level), PieceTokens(pieces)]
        self.lengths = [np.array([len(s.bytes[i]) for i in range(len(s.bytes))]) for s in self.sides]
        # Each id as it stands inside a group's side and at its end.
        self.written = [f"{i}{end}" for s, last in zip(self.sides, "|;") for i in range(len(s.bytes)) for end in (",", last)]
        self.digest = digest

    def _encode(self, texts: list[str | None]) -> list[list[list[int]]]:
        """Both sides' ids; a text that either side does not give back byte for byte has none."""
        known = [t or "" for t in texts]
        both = [s.encode(known) for s in self.sides]
        for i, text in enumerate(known):
            whole = b" " + text.encode("utf-8", "surrogatepass")
            if not text or any(b"".join(map(s.bytes.__getitem__, ids[i])) != whole for s, ids in zip(self.sides, both)):
                both[0][i] = both[1][i] = []
        return both

    def align(self, texts: list[str | None]) -> tuple[list[tuple], list[np.ndarray], list[np.ndarray]]:
        """Per text the values of FOUND, its distinct id pairs, and how often each is linked in it."""
        a, b = (Side(n, ids) for n, ids in zip(self.lengths, self._encode(texts)))
        over_a, over_b = a.covered_by(b), b.covered_by(a)
        # A token that starts with the other side's token begins a group.
        new_a, new_b = b.start[over_a] == a.start, a.start[over_b] == b.start
        group_a, group_b = np.cumsum(new_a) - 1, np.cumsum(new_b) - 1
        n_groups = np.bincount(a.text[new_a], minlength=len(texts))
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b

        # Each group written out: its first side's ids, then the other's.
        order = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
        last_a, last_b = np.append(new_a[1:], True), np.append(new_b[1:], True)
        order[np.arange(len(a.ids)) + first_b[group_a]] = 2 * a.ids + last_a[: len(a.ids)]
        order[np.arange(len(b.ids)) + (first_a + size_a)[group_b]] = 2 * (len(self.lengths[0]) + b.ids) + last_b[: len(b.ids)]

        keys, weights = self._links(a, b, group_a, size_a, size_b, first_a, first_b)
        text_of, pairs = np.divmod(keys, ID_LIMIT**2)
        edges = np.searchsorted(text_of, np.arange(len(texts) + 1))
        rows, at = [], 0
        for i, (n_a, n_b, groups) in enumerate(zip(a.counts.tolist(), b.counts.tolist(), n_groups.tolist())):
            shown = "".join(map(self.written.__getitem__, order[at : at + n_a + n_b].tolist()))[:-1]
            at += n_a + n_b
            if self.digest and shown:
                shown = hashlib.sha256(shown.encode()).hexdigest()
            # Tokens that start together are found from both directions.
            rows.append((n_a, n_b, groups, n_a + n_b - groups, int(weights[edges[i] : edges[i + 1]].sum()), shown))
        cut = lambda x: [x[s:e] for s, e in zip(edges, edges[1:])]
        return rows, cut(pairs), cut(weights)

    def _links(self, a: Side, b: Side, group_a, size_a, size_b, first_a, first_b) -> tuple[np.ndarray, np.ndarray]:
        """Distinct links as one number of text and id pair, in order, and how often each occurs."""
        large = size_a * size_b > PLAIN_PAIRS
        times = np.where(large[group_a], 0, size_b[group_a])
        place = np.repeat(np.arange(len(a.ids)), times)
        facing = first_b[group_a][place] + np.arange(len(place)) - (np.cumsum(times) - times)[place]
        keys = [(a.text[place] * ID_LIMIT + a.ids[place]) * ID_LIMIT + b.ids[facing]]
        weights = [np.ones(len(place), dtype=np.int64)]
        for g in np.flatnonzero(large):
            own, n_own = np.unique(a.ids[first_a[g] : first_a[g] + size_a[g]], return_counts=True)
            other, n_other = np.unique(b.ids[first_b[g] : first_b[g] + size_b[g]], return_counts=True)
            keys.append((((a.text[first_a[g]] * ID_LIMIT + own) * ID_LIMIT)[:, None] + other).ravel())
            weights.append(np.outer(n_own, n_other).ravel())
        keys, weights = np.concatenate(keys), np.concatenate(weights)
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], weights[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[first], np.add.reduceat(weights, first) if len(first) else weights


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str | None], int]]:
    """Ids and texts of (doc_id, text) rows, about so many characters at a time."""
    for batch in batches:
        ids, texts, chars = [], [], 0
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            chars += len(texts[-1] or "")
            if chars > SLICE_CHARS or len(ids) == SLICE_TEXTS:
                yield ids, texts, chars
                ids, texts, chars = [], [], 0
        if ids:
            yield ids, texts, chars


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    edges = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(edges, np.concatenate([*arrays, np.zeros(0, dtype=np.int64)]))


def _read_blocks(docs: DataFrame, byte_level: str, pieces: str, digest: bool) -> DataFrame:
    """Every document with its pairs and links. Each block ends with a row of its distinct pairs and their documents."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["block", "whole_block", "doc_id", *(f.split()[0] for f in FOUND.split(", ")), "pairs", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, held, total = Aligner(byte_level, pieces, digest), TaskContext.get().partitionId() << 32, [], 0
        id_type = None

        def summary() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(held), return_counts=True)
            nothing = [pa.nulls(1, id_type), *(pa.array([0], pa.int64()) for _ in range(5)), pa.array([""])]
            columns = [pa.array([block], pa.int64()), pa.array([True]), *nothing, _lists([pairs]), _lists([counts])]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for ids, texts, chars in _slices([batch]):
                rows, pairs, links = aligner.align(texts)
                columns = [pa.array([block] * len(ids), pa.int64()), pa.array([False] * len(ids)), pa.array(ids, id_type)]
                columns += [pa.array(c, pa.string() if i == 5 else pa.int64()) for i, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays([*columns, _lists(pairs), _lists(links)], names)
                held += pairs
                total += chars + len(ids)
                if total > BLOCK_CHARS:
                    yield summary()
                    block, held, total = block + 1, [], 0
        if held:
            yield summary()

    schema = f"block long, whole_block boolean, doc_id {kind}, {FOUND}, pairs array<long>, links array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def align_documents(docs: DataFrame, byte_level: str, pieces: str, digest: bool = False) -> DataFrame:
    """Align two tokenizations of every text of ``docs`` (doc_id, text).

    ``byte_level`` is a byte-level vocabulary file (A), ``pieces`` a
    SentencePiece model (B). Special tokens written out in a text are plain
    text. Returns per row of ``docs``: doc_id; n_a, n_b (tokens), n_groups;
    n_overlaps (pairs of tokens with a byte in common); n_links (pairs of
    tokens in one group); groups, written ``a1,a2|b1;a3|b2,b3`` or, with
    ``digest``, as SHA-256 of that; n_best (links whose id pair is found in as
    many documents as any pair of its A id) and count_sum (documents that hold
    each link's id pair, summed over links).

    Null and empty texts, and texts that a tokenizer alters, have no tokens:
    zeros and an empty string. Repeated and missing doc_ids stay rows of their
    own. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "aligned")
    _read_blocks(docs, byte_level, pieces, digest).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    held = blocks.where("whole_block").select("block", F.inline(F.arrays_zip("pairs", "links")))
    held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("links").alias("count")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs").withColumn("a", F.expr(f"pair div {ID_LIMIT}"))
    top = pairs.groupBy("a").agg(F.max("count").alias("top"))
    judged = pairs.join(top, "a").select(F.col("pair").alias("pairs"), "count", (F.col("count") == F.col("top")).alias("best"))
    known = held.select("block", "pairs").join(judged, "pairs")

    def count(own: pa.Table, known: pa.Table) -> pa.Table:
        pair = known["pairs"].to_numpy()
        order = np.argsort(pair)
        lists, links = (own[c].combine_chunks() for c in ("pairs", "links"))
        place = order[np.searchsorted(pair, lists.flatten().to_numpy(), sorter=order)]
        links, edges = links.flatten().to_numpy(), lists.offsets.to_numpy()
        sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(links * x[place])])[edges])
        best = sums(known["best"].to_numpy().astype(np.int64))
        kept = own.drop_columns(["block", "whole_block", "pairs", "links"])
        return kept.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(sums(known["count"].to_numpy())))

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = spark.read.parquet(f"{folder}/blocks").where("NOT whole_block")
    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(count, f"doc_id {kind}, {FOUND}, n_best long, count_sum long")
