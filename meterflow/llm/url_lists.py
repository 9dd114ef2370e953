"""Web captures judged by the filter lists that were in force when they were fetched.

A list changes over time: domains are added and taken off again. Each dated
entry holds until the next one for the same list and domain, which gives
intervals of validity; an as-of join then finds, for every capture, the
entries active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port or final dot; null where there is none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(found, r"\.$", ""), F.lit(""))


def domains(name: Column) -> Column:
    """A host and all its parent domains of two or more labels, the longest first."""
    labels = F.split(name, r"\.")
    starts = F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1)))
    return F.transform(starts, lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which a list held a domain: list, domain, since, until (null while it lasts).

    ``entries`` has list, domain, changed_at and listed (false where the
    domain is taken off). Of entries with the same time, taking off wins.
    Entries that lack any of these values are left out.
    """
    known = entries.select("list", F.lower("domain").alias("domain"), "changed_at", "listed").dropna()
    once = known.groupBy("list", "domain", "changed_at").agg(F.min("listed").alias("listed"))
    following = W.partitionBy("list", "domain").orderBy("changed_at")
    spans = once.withColumn("until", F.lead("changed_at").over(following))
    return spans.where("listed").select("list", "domain", F.col("changed_at").alias("since"), "until")


def judge(captures: DataFrame, entries: DataFrame, period: str = "month") -> DataFrame:
    """Adds to each capture (url, fetched_at) the entry that applied: blocked, list, domain, since.

    An entry covers its domain and all below it. The longest domain wins, then
    the first list by name. Intervals and captures meet on domain and calendar
    ``period``, so a domain whose entry changes often, or that has a large
    share of all captures, is spread over many keys.

    Captures without a time or host are not blocked. Repeated captures are all
    returned. Columns of ``captures`` with the added names are replaced.
    """
    captures = captures.drop("blocked", "list", "domain", "since")
    numbered = captures.withColumn("_capture", F.monotonically_increasing_id())
    asked = numbered.select("_capture", F.col("fetched_at").alias("_at"), F.posexplode(domains(host(F.col("url")))).alias("_place", "domain"))
    asked = asked.where("_at IS NOT NULL").withColumn("_period", F.date_trunc(period, "_at"))
    # Only periods with captures matter, so open intervals end with the last capture.
    times = captures.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    first, last = (F.lit(t).cast("timestamp") for t in times)
    spans = validity(entries).where((F.col("since") <= last) & (F.col("until").isNull() | (F.col("until") > first)))
    start = F.date_trunc(period, F.greatest("since", first))
    end = F.least(F.coalesce("until", last), last)
    spans = spans.withColumn("_period", F.explode(F.sequence(start, end, F.expr(f"interval 1 {period}"))))
    active = (F.col("_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    hits = asked.join(spans, ["domain", "_period"]).where(active)
    best = hits.groupBy("_capture").agg(F.min(F.struct("_place", "list", "domain", "since")).alias("_hit"))
    return numbered.join(best, "_capture", "left").select(
        *(F.col(c) for c in captures.columns),
        F.col("_hit").isNotNull().alias("blocked"),
        *(F.col("_hit")[c].alias(c) for c in ("list", "domain", "since")),
    )
