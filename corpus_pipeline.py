"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import decontaminate, packing, passages, similar, toxicity
from meterflow.llm.queries import tokenizer_file
from meterflow.session import scratch_dir
from meterflow.sources.tables import read_table

# Documents with this toxicity score or more are rejected.
TOXIC = 0.7


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars brought up to date after a cut."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject toxic documents, as judged by a model fitted to the stored labels."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("score") < TOXIC).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 0.8 or more of five-word shingles in common."""
    return similar.keep_one_of_similar(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 or more words that stand in an earlier document or further up."""
    return _with_length(passages.remove_repeats(docs).select(docs.columns))


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of ten or more words that benchmark items hold."""
    return _with_length(decontaminate.remove_overlaps(docs, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens that follow the mixture of sources."""
    return packing.pack(spark, docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", cut_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again by the next."""
    root = scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
