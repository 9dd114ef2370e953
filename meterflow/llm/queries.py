"""The corpus operators applied to whole stored tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import align, decontaminate, packing, passages, quality, search, similar, suffixes, toxicity, warc
from meterflow.session import scratch_dir
from meterflow.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece, with a checksum of its ids."""
    pieces = packing.pack(spark, read_table(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written as web archives, normalised, and read back record by record."""
    pages = read_table(spark, sf_dir, "pages").select(F.col("page_id").alias("record_key"), "url", F.col("html").alias("payload"))
    root = scratch_dir(spark, "archives")
    warc.write_archives(warc.with_revisits(pages), f"{root}/streams")
    records = warc.read_records(warc.normalize(spark, f"{root}/streams", f"{root}/members"), with_payload=False)
    key = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        key("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        key("refers_to").alias("refers_to"),
    )


HELD_OUT = "pmod(crc32(cast(doc_id AS string)), 3) = 1"


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, from labels of two thirds of the documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").where(f"NOT ({HELD_OUT})"))
    return toxicity.score(docs, model).select(
        "doc_id",
        F.expr(HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "sentences",
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats ten or more consecutive words of a benchmark item."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 or more words that occur earlier are cut."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return passages.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets agree by nine tenths or more."""
    joined = similar.join_similar(read_table(spark, sf_dir, "documents"), n=3, percent=90)
    return joined.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 or more words in each document that an earlier document holds as well."""
    return suffixes.find_repeats(read_table(spark, sf_dir, "documents"))


QUALITY_HELD_OUT = "pmod(crc32(cast(doc_id AS string)), 4) = 2"


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, from labels of three quarters of the documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, read_table(spark, sf_dir, "labels").where(f"NOT ({QUALITY_HELD_OUT})"))
    return quality.score(docs, model).select(
        "doc_id", F.expr(QUALITY_HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return search.rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document, and how usual its pairs are in the corpus."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = align.align_documents(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
