"""Data-quality checks on meter lines, curated files and lookup tables.

Each check is a grouped aggregation or an equi-join, never a pairwise
comparison of whole groups: file overlaps are found by joining file ranges on
the account and the calendar day of the overlap, and copied files by
comparing order-independent fingerprints before an exact line-by-line check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.gaps import SERIES_KEYS


def duplicate_readings(valid: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Reading times delivered more than once in a series, and whether the copies agree."""
    return (
        valid.groupBy(*keys, "ts")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("kwh").alias("n_values"),
            F.min("kwh").alias("min_kwh"),
            F.max("kwh").alias("max_kwh"),
        )
        .where(F.col("n_lines") >= 2)
    )


def conflicting_readings(valid: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Lines of reading times that carry two or more different energy values."""
    keys = list(keys)
    conflicts = duplicate_readings(valid, keys).where(F.col("n_values") >= 2).select(*keys, "ts")
    return valid.join(conflicts, [*keys, "ts"], "left_semi").select(*keys, "ts", "line_no", "kwh")


def late_readings(valid: DataFrame, keys=SERIES_KEYS, block_lines: int = 100_000) -> DataFrame:
    """Lines whose time is earlier than a line before them in the same series.

    Lines are compared within blocks of line numbers, and with the latest time
    of all blocks before, so no task sorts a whole series.
    """
    block = F.floor(F.col("line_no") / block_lines).alias("block")
    lines = valid.select("source_file", "line_no", "account_id", "ts", block)
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*keys, "block").agg(F.max("ts").alias("latest"))
    earlier = blocks.select(*keys, "block", F.max("latest").over(before).alias("earlier"))
    within = Window.partitionBy(*keys, "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    rows = lines.withColumn("within", F.max("ts").over(within)).join(earlier, [*keys, "block"], "left")
    rows = rows.select("source_file", "line_no", "account_id", "ts", F.greatest("earlier", "within").alias("latest_before"))
    return rows.where(F.col("latest_before") > F.col("ts")).withColumn(
        "behind_minutes", F.timestamp_diff("SECOND", F.col("ts"), F.col("latest_before")) / F.lit(60.0)
    )


def off_grid_readings(valid: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Series with readings off the quarter hour: valid and off-grid line counts."""
    off = (F.minute("ts") % 15 != 0) | (F.second("ts") != 0)
    return (
        valid.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_valid"), F.count_if(off).alias("n_off_grid"))
        .where(F.col("n_off_grid") > 0)
    )


def orphan_readings(valid: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts with readings but no customer record: line and file counts."""
    known = customers.select("account_id").where("account_id IS NOT NULL")
    # One row per account and file before the join, so that lines never meet the customers.
    files = valid.groupBy("account_id", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return (
        files.join(known, "account_id", "left_anti")
        .groupBy("account_id")
        .agg(F.sum("n").alias("n_lines"), F.count("source_file").alias("n_files"))
    )


def file_ranges(valid: DataFrame) -> DataFrame:
    """First and last reading time of each account in each file."""
    return valid.groupBy("account_id", "source_file").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))


def overlapping_files(valid: DataFrame) -> DataFrame:
    """Pairs of files of one account whose reading ranges share an instant.

    Two ranges overlap where the later one starts within the earlier one. So the
    day on which a file starts is joined with the days that other files cover,
    and each pair meets once, however long it overlaps.
    """
    ranges = file_ranges(valid)
    covered = F.sequence(F.to_date("start"), F.to_date("end"), F.expr("INTERVAL 1 DAY"))
    a = ranges.withColumn("day", F.explode(covered)).alias("a")
    b = ranges.withColumn("day", F.to_date("start")).alias("b")
    # Of two files that start at once, the first by name counts as the earlier one.
    pairs = a.join(
        b,
        (F.col("a.account_id") == F.col("b.account_id"))
        & (F.col("a.day") == F.col("b.day"))
        & (F.struct("a.start", "a.source_file") < F.struct("b.start", "b.source_file"))
        & (F.col("b.start") <= F.col("a.end")),
    )
    return pairs.select(
        F.col("a.account_id").alias("account_id"),
        F.least("a.source_file", "b.source_file").alias("file_a"),
        F.greatest("a.source_file", "b.source_file").alias("file_b"),
        F.col("b.start").alias("overlap_start"),
        F.least("a.end", "b.end").alias("overlap_end"),
    )


def duplicate_lookup_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-null keys present in more than one row of their table.

    ``tables`` maps a table name to ``(DataFrame, key column)``.
    """
    parts = [
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "n_rows")
        for name, (df, key) in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


CURATED_TEXT_COLUMNS = ["Account_ID", "date", "time", "kwh", "peak_kwh", "status"]


def duplicate_curated_files(curated: DataFrame) -> DataFrame:
    """Pairs of curated files that are line-for-line copies: ``file_a, file_b, n_lines``.

    Files are grouped by line count and two order-independent 64-bit
    fingerprints; only files sharing all three are compared, line by line on
    ``line_no`` with null-safe equality, and kept when every line matches.
    """
    cols = ["line_no", *CURATED_TEXT_COLUMNS]
    tagged = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    h1 = F.xxhash64(*tagged).cast("decimal(38,0)")
    h2 = F.hash(*tagged).cast("decimal(38,0)")
    prints = curated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("fp1"), F.sum(h2).alias("fp2")
    )
    a, b = prints.alias("a"), prints.alias("b")
    candidates = a.join(
        b,
        (F.col("a.n_lines") == F.col("b.n_lines"))
        & (F.col("a.fp1") == F.col("b.fp1"))
        & (F.col("a.fp2") == F.col("b.fp2"))
        & (F.col("a.source_file") < F.col("b.source_file")),
    ).select(F.col("a.source_file").alias("file_a"), F.col("b.source_file").alias("file_b"), F.col("a.n_lines").alias("n_lines"))

    la = curated.select(F.col("source_file").alias("file_a"), *[F.col(c).alias(f"a_{c}") for c in cols])
    lb = curated.select(
        F.col("source_file").alias("file_b"),
        F.col("line_no").alias("a_line_no"),
        *[F.col(c).alias(f"b_{c}") for c in CURATED_TEXT_COLUMNS],
    )
    lines = candidates.join(la, "file_a").join(lb, ["file_b", "a_line_no"])
    same = F.lit(True)
    for c in CURATED_TEXT_COLUMNS:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    matched = lines.groupBy("file_a", "file_b", "n_lines").agg(F.count_if(same).alias("n_same"))
    return matched.where(F.col("n_same") == F.col("n_lines")).select("file_a", "file_b", "n_lines")
