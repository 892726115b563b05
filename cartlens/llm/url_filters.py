"""Captured pages against URL lists as they stood when each page was fetched.

List entries are dated: a pattern is added, and perhaps removed again later.
Successive entries of a pattern become intervals in which it is active, and
every capture is judged by the intervals that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _address(url: Column) -> Column:
    """Host and path of a URL or pattern, without scheme, user, port, query and fragment."""
    return F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*@)?|[?#].*$", ""), r"^([^/:]*):[0-9]*", "$1")


def host(url: Column) -> Column:
    return F.rtrim(F.lower(F.substring_index(_address(url), "/", 1)), F.lit("."))


def path(url: Column) -> Column:
    """Path with a leading slash; a bare host has ``/``."""
    return F.concat(F.lit("/"), F.regexp_replace(_address(url), r"^[^/]*/?", ""))


def active_intervals(entries: DataFrame) -> DataFrame:
    """``(pattern, category, active_from, active_to)`` from ``entries (listed_at, action, pattern, category)``.

    ``action`` is ``add`` or ``remove``.  An interval runs from an addition up
    to the next entry of the same pattern and category, without that moment;
    the last addition has no end.  Of entries at the same moment a removal
    counts.  Entries with a null time, action or pattern are ignored.
    """
    dated = (
        entries.where("listed_at is not null and pattern is not null and action in ('add', 'remove')")
        .groupBy("pattern", "category", "listed_at")
        .agg(F.max("action").alias("action"))
    )
    following = Window.partitionBy("pattern", "category").orderBy("listed_at")
    return (
        dated.withColumn("active_to", F.lead("listed_at").over(following))
        .where("action = 'add'")
        .select("pattern", "category", F.col("listed_at").alias("active_from"), "active_to")
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows of ``captures (url, fetched_at)`` with ``matches`` and ``listed``.

    ``matches`` holds pattern and category of each entry active at fetch time
    whose host is the URL's host or a parent domain of it and whose path, if it
    has one, begins the URL's path; ``listed`` tells whether there is any.  A
    null URL or time matches nothing.  Input columns of these names are
    replaced.

    Each distinct URL and time is looked up once, by the beginnings of its path
    that have the length of some entry's path, so an entry meets only the
    captures that it covers in address, however many entries a host has.
    """
    captures = captures.drop("matches", "listed")
    intervals = active_intervals(entries).select(host(F.col("pattern")).alias("domain"), path(F.col("pattern")).alias("begins"), "*")
    lengths = intervals.groupBy("domain").agg(F.collect_set(F.char_length("begins")).alias("lengths"))
    asked = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    parts = F.split(host(F.col("url")), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    own_path = path(F.col("url"))
    beginnings = F.transform(F.filter("lengths", lambda n: n <= F.char_length("own_path")), lambda n: F.substring("own_path", F.lit(1), n))
    found = (
        asked.select("url", "fetched_at", own_path.alias("own_path"), F.explode(parents).alias("domain"))
        .join(lengths, "domain")
        .select("url", "fetched_at", "domain", F.explode(beginnings).alias("begins"))
        .join(intervals, ["domain", "begins"])
        .where("fetched_at >= active_from and (active_to is null or fetched_at < active_to)")
        .groupBy("url", "fetched_at")
        .agg(F.array_sort(F.collect_list(F.struct("pattern", "category"))).alias("matches"))
    )
    located = captures.select(F.struct("*").alias("capture"), "url", "fetched_at")
    none = F.array().cast("array<struct<pattern:string,category:string>>")
    return (
        located.join(found, ["url", "fetched_at"], "left")
        .select(*(F.col("capture")[c].alias(c) for c in captures.columns), F.coalesce("matches", none).alias("matches"))
        .withColumn("listed", F.size("matches") > 0)
    )
