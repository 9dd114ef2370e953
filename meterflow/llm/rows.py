"""Row numbers for documents whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

from meterflow.session import scratch_dir


def number_rows(docs: DataFrame, row: str) -> DataFrame:
    """Adds the long column ``row``: unique, never null, and in the order of doc_id.

    It equals doc_id where that is a whole number, never null and never
    repeated. Otherwise the documents are written once in the order of doc_id
    (nulls first) and text, and numbered by their place.
    """
    whole = isinstance(docs.schema["doc_id"].dataType, (ByteType, ShortType, IntegerType, LongType))
    if whole and docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(row, F.col("doc_id").cast("long"))
    path = f"{scratch_dir(docs.sparkSession, 'numbered')}/rows"
    ordered = docs.repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text")
    ordered.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)
