"""Mixture-controlled packing of documents into fixed-length training sequences.

Every source is a queue of documents. Deficit round-robin serves the queues:
each round grants every queue its target share of one window of tokens, a
queue sends its next piece as soon as its unspent grants cover it, and what is
left over is carried on. A piece is sent in the round in which the grants so
far first reach the queue's tokens up to that piece's end, so the round of any
piece follows from running totals alone. No task needs the state of another:
deficits carry across windows and partitions without a sequential pass.

The pieces, in order of service, form one stream that is cut every ``window``
tokens, so only the last sequence of all is shorter than the window.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from meterflow.session import scratch_dir

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000
# A blank followed by more white space, or by nothing: there words cannot be encoded one by one.
BLANK_RUN = re.compile(r" (?:\s|$)")
# Rounds whose pieces are laid out by one task: about two million tokens at the default window.
ROUNDS_PER_BLOCK = 1024


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Token ids of texts under a byte-level BPE vocabulary in ``tokenizers`` JSON format.

    Ids equal those of the ``tokenizers`` library without added special
    tokens; special tokens written out in a text keep their own id. A word
    preceded by one blank is encoded alike wherever it stands, so words are
    remembered, up to a fixed number.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        symbols = _byte_of_symbol()
        ranks = {
            bytes(symbols[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special
        }
        self.bpe = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        if BLANK_RUN.search(text) or any(s in text for s in self.special):
            return array("I", self.bpe.encode(text, allowed_special="all")).tobytes()
        first, *words = text.split(" ")
        known, out = self.known, [array("I", self.bpe.encode_ordinary(first)).tobytes()]
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = array("I", self.bpe.encode_ordinary(" " + word)).tobytes()
                if len(known) < CACHED_WORDS and len(word) < 40:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Columns doc_id, queue, n_tokens and ids (little-endian 32-bit) of every text.

    ``docs`` has doc_id, queue and text. A null text counts as empty; every
    document ends with ``end_id``.
    """
    end = array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Loaded by each task and gone with it: Python workers live on and serve other stages.
        encode_text = Encoder(tokenizer_path).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [encode_text(t.as_py() or "") + end for t in part.column(2)]
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), counts, pa.array(ids, pa.binary())],
                    ["doc_id", "queue", "n_tokens", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "queue", "text").mapInArrow(
        encode, f"doc_id {kind}, queue string, n_tokens long, ids binary"
    )


def _served(pieces: DataFrame, window: int, shares: DataFrame | None) -> DataFrame:
    """Adds the round in which deficit round-robin sends each piece."""
    totals = pieces.groupBy("queue").agg(F.sum("length").alias("queue_tokens"))
    if shares is None:
        totals = totals.withColumn("weight", F.col("queue_tokens").cast("double"))
    else:
        given = shares.select(F.coalesce("queue", F.lit("")).alias("queue"), F.col("share").cast("double").alias("weight"))
        totals = totals.join(given.groupBy("queue").agg(F.sum("weight").alias("weight")), "queue", "left")
        totals = totals.withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    # A queue without a share is granted a millionth, so it is served after the others.
    share = F.col("weight") / F.sum("weight").over(W.partitionBy())
    grants = totals.select("queue", (F.lit(float(window)) * F.greatest(share, F.lit(1e-6))).alias("grant"))
    return pieces.join(grants, "queue").withColumn("round", F.ceil(F.col("queue_end") / F.col("grant")))


def place(tokens: DataFrame, window: int, piece_tokens: int, shares: DataFrame | None = None) -> DataFrame:
    """Where every piece goes: row_id, start, length, sequence_id, offset.

    ``tokens`` has row_id, queue and n_tokens. Rows that one task wrote share
    the upper bits of row_id; running totals are taken within those blocks
    and then over one total per block.
    """
    block = F.shiftright("row_id", 33)
    sizes = tokens.select("row_id", "queue", "n_tokens", block.alias("block"))
    within = W.partitionBy("queue", "block").orderBy("row_id").rowsBetween(W.unboundedPreceding, -1)
    before = W.partitionBy("queue").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        sizes.groupBy("queue", "block")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("queue", "block", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("block_start"))
    )
    queued = (
        sizes.withColumn("row_start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(starts, ["queue", "block"])
        .select("row_id", "queue", "n_tokens", (F.col("block_start") + F.col("row_start")).alias("queue_start"))
    )
    pieces = queued.select(
        "row_id",
        "queue",
        "queue_start",
        "n_tokens",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(piece_tokens).cast("long"))).alias("start"),
    ).withColumn("length", F.least(F.lit(piece_tokens), F.col("n_tokens") - F.col("start")))
    pieces = pieces.withColumn("queue_end", F.col("queue_start") + F.col("start") + F.col("length"))

    served = _served(pieces, window, shares).withColumn("stretch", F.floor(F.col("round") / ROUNDS_PER_BLOCK))
    order = W.partitionBy("stretch").orderBy("round", "queue", "row_id", "start").rowsBetween(W.unboundedPreceding, -1)
    # One row for each two million tokens or so.
    stretches = (
        served.groupBy("stretch")
        .agg(F.sum("length").alias("tokens"))
        .select(
            "stretch",
            F.coalesce(
                F.sum("tokens").over(W.orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)
            ).alias("stretch_start"),
        )
    )
    laid = (
        served.withColumn("at", F.coalesce(F.sum("length").over(order), F.lit(0)))
        .join(stretches, "stretch")
        .select("row_id", "start", "length", (F.col("stretch_start") + F.col("at")).alias("at"))
    )
    # A piece that crosses the end of a sequence is cut there.
    first, last = F.floor(F.col("at") / window), F.floor((F.col("at") + F.col("length") - 1) / window)
    cut = laid.select("row_id", "start", "length", "at", F.explode(F.sequence(first, last)).alias("sequence_id"))
    begin = F.greatest("at", F.col("sequence_id") * window)
    end = F.least(F.col("at") + F.col("length"), (F.col("sequence_id") + 1) * window)
    return cut.select(
        "row_id",
        (F.col("start") + begin - F.col("at")).alias("start"),
        (end - begin).alias("length"),
        "sequence_id",
        (begin - F.col("sequence_id") * window).alias("offset"),
    )


def pack(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    piece_tokens: int = 512,
    shares: DataFrame | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, source, text) into sequences of ``window`` tokens.

    Returns one row per piece: doc_id, source, start (tokens of the document
    before the piece), length, doc_tokens, sequence_id, offset (place in the
    sequence) and ids (little-endian 32-bit token ids). Every token of every
    document lies in exactly one piece.

    ``shares`` (queue, share) sets the target proportions by source; without
    it every window follows the proportions of the whole corpus, so all
    sources end together. Given shares hold until the first source runs out;
    from then on the others fill the windows in proportion. No source is ever
    more than ``piece_tokens`` away from its target.

    Null texts count as empty and yield the end mark alone, a null source is
    a source of its own, named by the empty string, and repeated rows are
    packed as often as they occur. Other columns are ignored.
    """
    queued = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("queue"), "text")
    path = f"{scratch_dir(spark, 'tokens')}/ids"
    tokenize(queued, tokenizer_path, end_id).select(
        F.monotonically_increasing_id().alias("row_id"), "*"
    ).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    places = place(tokens.select("row_id", "queue", "n_tokens"), window, piece_tokens, shares)
    return places.join(tokens, "row_id").select(
        "doc_id",
        F.col("queue").alias("source"),
        "start",
        "length",
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        F.expr("substring(ids, cast(start * 4 + 1 AS int), cast(length * 4 AS int))").alias("ids"),
    )
