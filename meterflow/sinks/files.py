"""File publishing on any Hadoop-compatible file system through Spark's JVM gateway."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _file_context(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())


def _parent(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def _rename_over(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically move ``src`` onto ``dst``, replacing a file already there."""
    jvm = _jvm(spark)
    fc = _file_context(spark, dst)
    fs, dst_path = _fs(spark, dst)
    fs.mkdirs(dst_path.getParent())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    fc.rename(jvm.org.apache.hadoop.fs.Path(src), dst_path, overwrite)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is a folder of part files rather than a single file."""
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the caller created earlier in this same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


# Blanks around a value are part of it: without them two accounts could become one.
KEEP_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_single_delimited(df: DataFrame, target: str, sep: str = "\t", header: bool = True) -> str:
    """Write ``df`` as one headed delimited file at ``target`` and return the path.

    Upstream work stays parallel; only the final write runs in one task. The
    file is staged next to the target and moved over it once Spark has
    committed, so a failed run leaves the previous file in place.
    """
    spark = df.sparkSession
    staging = f"{_parent(target)}/_staging-{uuid.uuid4().hex}"
    (
        df.repartition(1)
        .write.option("sep", sep)
        .option("header", header)
        .option("emptyValue", "")
        .option("nullValue", "")
        .options(**KEEP_BLANKS)
        .csv(staging)
    )
    fs, staging_path = _fs(spark, staging)
    parts = [s.getPath().toString() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    _rename_over(spark, parts[0], target)
    remove_own(spark, staging)
    return target


def write_per_key(df: DataFrame, target_dir: str, key: str | list[str], fmt: str = "csv", sep: str = "\t") -> str:
    """Write one output per value of ``key`` (one column or several) under ``target_dir``, replacing only those keys.

    Uses Spark's dynamic partition overwrite: outputs of keys absent from
    ``df`` are untouched, and each key's new files replace its old ones only
    when the job commits. Rows are clustered by key first so every key gets
    exactly one file.
    """
    keys = [key] if isinstance(key, str) else key
    writer = (
        df.repartition(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
    )
    if fmt == "csv":
        writer = writer.option("sep", sep).option("header", True).option("emptyValue", "").option("nullValue", "")
        writer = writer.options(**KEEP_BLANKS)
    writer.format(fmt).save(target_dir)
    return target_dir


POINTER = "_CURRENT"


def current_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each part of a versioned table; one published whole has a single part, named by the empty string."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{POINTER}")
    if not fs.exists(p):
        return {}
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
    stream = fs.open(p)
    try:
        lines = text.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()
    return {part: f"{root.rstrip('/')}/{folder}" for part, folder in (line.split("\t") for line in lines)}


def read_version(spark: SparkSession, root: str, parts: list[str] | None = None) -> DataFrame | None:
    """The committed version of a versioned Parquet table, or of some of its parts; None if there is nothing."""
    folders = [folder for part, folder in current_parts(spark, root).items() if parts is None or part in parts]
    return spark.read.parquet(*folders) if folders else None


def publish_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it atomically.

    The data lands in a new ``v-<id>`` folder; the commit is a rename of a new
    pointer file over ``_CURRENT``. Readers see either the old or the new
    version, never a mix.
    """
    folder = f"v-{uuid.uuid4().hex}"
    df.write.parquet(f"{root.rstrip('/')}/{folder}")
    _commit(df.sparkSession, root, {"": folder})
    return f"{root.rstrip('/')}/{folder}"


def replace_parts(df: DataFrame, root: str, part: str, emptied: tuple[str, ...] = ()) -> list[str]:
    """Replace the parts of a versioned table that ``df`` holds in whole, as one commit; other parts stay as they are.

    Column ``part`` names each row's part in letters, digits and hyphens; it is
    not stored. Parts in ``emptied`` of which ``df`` has no rows are dropped.
    Returns the folders that the new version no longer uses.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    run = f"v-{uuid.uuid4().hex}"
    df.hint("rebalance", part).withColumnRenamed(part, "part").write.partitionBy("part").parquet(f"{root}/{run}")
    fs, path = _fs(spark, f"{root}/{run}")
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    new = {name.removeprefix("part="): f"{run}/{name}" for name in names}
    before = {name: folder.removeprefix(f"{root}/") for name, folder in current_parts(spark, root).items()}
    kept = {name: folder for name, folder in before.items() if name not in new and name not in emptied}
    _commit(spark, root, kept | new)
    return [f"{root}/{folder}" for name, folder in before.items() if name not in kept]


def _commit(spark: SparkSession, root: str, parts: dict[str, str]) -> None:
    fs, tmp = _fs(spark, f"{root.rstrip('/')}/_pointer-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray("".join(f"{part}\t{folder}\n" for part, folder in sorted(parts.items())), "utf-8"))
    finally:
        out.close()
    _rename_over(spark, tmp.toString(), f"{root.rstrip('/')}/{POINTER}")
