"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import scratch_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (node, other) can reach: node, component.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest node among them (alternating large and small stars), which
    takes a number of rounds that grows with the logarithm of the graph. Each
    round's edges are written to the shared folder, so no round is lost with
    an executor. Edges of a node with itself keep it in the result.
    """
    spark = edges.sparkSession
    folder = scratch_dir(spark, "components")
    edges = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    edges.write.parquet(f"{folder}/edges")
    edges, before = spark.read.parquet(f"{folder}/edges"), None
    for turn in range(1000):
        both = edges.union(edges.select("other", "node"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("other >= node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small.union(least).distinct().write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("the components did not settle")
    return edges.groupBy("node").agg(F.min("other").alias("component"))
