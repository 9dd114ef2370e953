"""Delimited text sources: raw interval files and headed lookup extracts.

Raw meter files are headed, tab-separated text, from small per-meter extracts
to large files joined from many. Many tasks read one large file, each a range
of its bytes. A line's number follows from the lines in the ranges before its
own. Columns are bound by the names in each file's own header, so a file with
reordered columns is still read correctly. Embedded header lines (where files
were concatenated) stay in the data and are removed by the parsing operators.

A file is known by its path below the folder that the given paths have in
common, so equal names in two folders stay apart.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterflow.session import scratch_dir
from meterflow.sinks.files import is_folder

# Columns of a raw interval file, in delivery order.
RAW_READING_COLUMNS = ["Account_ID", "date", "time", "kwh", "peak_kwh"]


def _as_list(paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_delimited(spark: SparkSession, paths, columns: list[str], sep: str = "\t", optional: tuple[str, ...] = ()) -> DataFrame:
    """Columns of headed delimited text, found by name and read as text; blank fields read as null.

    Other columns are ignored and a missing one is an error. Of ``optional``
    columns, those that exist are added. Files read together need one header:
    a file whose columns are in another order fails instead of being misread.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("enforceSchema", False)
    table = reader.csv(_as_list(paths))
    return table.select(*columns, *(c for c in optional if c in table.columns))


def _field(fields, header, name: str):
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def read_raw_readings(
    spark: SparkSession,
    paths,
    sep: str = "\t",
    measure_token: str = "kwh",
    recursive: bool = False,
) -> DataFrame:
    """Raw interval files as lines: source_file, line_no, the raw columns, file_size.

    ``line_no`` counts from the header line (line 1). The energy column is
    named ``measure_token``; a file without it fails the job when read.
    Empty fields and blank lines become nulls.
    """
    return name_fields(stage_lines(spark, paths, recursive=recursive), sep, measure_token)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` as the file system writes it, with its scheme."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def common_folder(spark: SparkSession, paths) -> str:
    """The deepest folder, written in full, that all of ``paths`` (files, folders or patterns) lie in."""
    folders = []
    for path in _as_list(paths):
        parts = full_path(spark, path).rstrip("/").split("/")
        plain = list(takewhile(lambda part: not set(part) & set("*?[{"), parts))
        if plain == parts and not is_folder(spark, path):
            plain.pop()
        folders.append(plain)
    shared = takewhile(lambda level: len(set(level)) == 1, zip(*folders))
    return "/".join(level[0] for level in shared)


def _metadata_path() -> Column:
    """A file's full path as the file system writes it."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, "^file:/+", "file:/")


def list_files(spark: SparkSession, paths, recursive: bool = False) -> DataFrame:
    """The files at ``paths`` without reading them: path, file_size, modified."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    return reader.load(_as_list(paths)).select("path", F.col("length").alias("file_size"), F.col("modificationTime").alias("modified"))


def stage_lines(
    spark: SparkSession, paths, root: str | None = None, recursive: bool = False, only: DataFrame | None = None
) -> DataFrame:
    """Numbered text lines of whole files: path, source_file, file_size, modified, header, line_no, text.

    ``source_file`` is the path below ``root``, by default the folder that all
    ``paths`` have in common. Of the files there, ``only`` (path) may name those
    to take. A header line is line 1. A blank line at the end of a file does
    not count. The text is read once and kept in the checkpoint folder, so a
    file that lands or changes meanwhile is seen in one state.
    """
    root = full_path(spark, root or common_folder(spark, paths)).rstrip("/") + "/"
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", recursive).text(_as_list(paths)).select(
        _metadata_path().alias("path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("start"),
        # Counts the lines that one task reads, and a task reads a range in one go.
        F.monotonically_increasing_id().alias("place"),
        F.expr("if(endswith(value, '\r'), left(value, length(value) - 1), value)").alias("text"),
    )
    if only is not None:
        lines = lines.join(only.select("path"), "path", "left_semi")
    folder = f"{scratch_dir(spark, 'lines')}/text"
    lines.write.parquet(folder)
    lines = spark.read.parquet(folder)

    # One row for each range of a file.
    by_file = W.partitionBy("path")
    ranges = lines.groupBy("path", "start").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n_lines"), F.min_by("text", "place").alias("head")
    )
    ranges = ranges.select(
        F.col("path").alias("in_path"),
        F.col("start").alias("in_start"),
        "first",
        (F.sum("n_lines").over(by_file.orderBy("start")) - F.col("n_lines")).alias("before"),
        F.sum("n_lines").over(by_file).alias("all_lines"),
        F.first("head").over(by_file.orderBy("start")).alias("header"),
    )
    numbered = lines.join(ranges, (F.col("path") == F.col("in_path")) & (F.col("start") == F.col("in_start")))
    numbered = numbered.withColumn("line_no", F.col("before") + F.col("place") - F.col("first") + 1)
    return numbered.where("text != '' OR line_no < all_lines OR line_no = 1").select(
        "path",
        F.col("path").substr(F.lit(len(root) + 1), F.length("path")).alias("source_file"),
        "file_size",
        "modified",
        "header",
        "line_no",
        "text",
    )


def split_raw_files(files: DataFrame, sep: str = "\t", measure_token: str = "kwh") -> DataFrame:
    """Whole-file rows (source_file, file_size, value) split into numbered, named raw lines."""
    files = files.select(
        "source_file",
        "file_size",
        F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n", -1).alias("lines"),
    )
    lines = files.select(
        "source_file",
        "file_size",
        F.col("lines")[0].alias("header"),
        F.posexplode("lines").alias("_pos", "text"),
    )
    return name_fields(lines.withColumn("line_no", F.col("_pos") + 1), sep, measure_token)


def name_fields(lines: DataFrame, sep: str = "\t", measure_token: str = "kwh") -> DataFrame:
    """Lines (source_file, file_size, header, line_no, text) under their headers: source_file, line_no, the raw columns, file_size."""
    header = F.split(F.col("header"), sep, -1)
    fields = F.split(F.col("text"), sep, -1)
    measure_pos = F.array_position(header, F.lit(measure_token))
    measure = F.when(
        measure_pos > 0, F.try_element_at(fields, measure_pos.cast("int"))
    ).otherwise(F.raise_error(F.concat(F.lit(f"no {measure_token} column in "), F.col("source_file"))))
    out = lines.where(F.col("line_no") > 1).select(
        "source_file",
        F.col("line_no").cast("bigint").alias("line_no"),
        *[
            (measure if name == "kwh" else _field(fields, header, name)).alias(name)
            for name in RAW_READING_COLUMNS
        ],
        "file_size",
    )
    return out.select(
        "source_file",
        "line_no",
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in RAW_READING_COLUMNS],
        "file_size",
    )
