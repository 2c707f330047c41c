"""Web captures checked against dated block and allow lists.

List entries change over time, and a capture must be judged by what was listed when it was
fetched, not by today's list. Each entry counts until the next one for the same pattern, so
the entries of a pattern become intervals that follow each other. Captures and intervals of a
pattern are put in one line by time, and each capture takes the last interval begun before it.

A pattern is a host (``example.org``), which also stands for the hosts below it, or a host with
the start of a path (``example.org/ads``), in whole path steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

PARTS = 32
"""Tasks over which the captures of one pattern are spread; each gets the pattern's intervals."""


def _address(url: Column) -> Column:
    """Host and path of a URL, lower-case host, without scheme, user, port, query and fragment."""
    rest = F.regexp_replace(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//", "")
    rest = F.regexp_replace(rest, r"[?#\\].*$", "")
    host = F.regexp_replace(F.lower(F.substring_index(rest, "/", 1)), r"^.*@|:\d*$|\.$", "")
    path = F.filter(F.slice(F.split(rest, "/"), 2, 1 << 30), lambda step: step != "")
    return F.struct(host.alias("host"), path.alias("path"))


def _pattern(address: Column) -> Column:
    return F.concat_ws("/", address["host"], address["path"])


def active_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (``pattern, action, listed_at``) into intervals.

    Returns ``pattern, action, since, until`` (exclusive, null: still active). An entry ends with the
    next one of its pattern; ``remove`` only ends. Of several entries at the same time, ``remove``
    yields to ``allow``, and that to ``block``. Entries that repeat the action before them are
    merged into it. Entries without a pattern, a time or a known action are ignored.
    """
    strength = F.when(F.col("action") == BLOCK, 2).when(F.col("action") == ALLOW, 1).when(
        F.col("action") == REMOVE, 0)
    known = entries.select(_pattern(_address(F.col("pattern"))).alias("pattern"), "listed_at",
                           strength.alias("strength")).filter(
        (F.col("pattern") != "") & F.col("listed_at").isNotNull() & F.col("strength").isNotNull())
    once = known.groupBy("pattern", "listed_at").agg(F.max("strength").alias("strength"))
    line = Window.partitionBy("pattern").orderBy("listed_at")
    changes = once.withColumn("before", F.lag("strength").over(line)).filter(
        "before is null or before <> strength")
    return (changes.withColumn("until", F.lead("listed_at").over(line)).filter("strength > 0")
            .select("pattern", F.when(F.col("strength") == 2, BLOCK).otherwise(ALLOW).alias("action"),
                    F.col("listed_at").alias("since"), "until"))


def check_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id",
                   url_col: str = "url", time_col: str = "fetched_at", parts: int = PARTS) -> DataFrame:
    """Judge every capture by the entries active when it was fetched.

    Returns, for every row of ``captures``, ``id_col, url_col, time_col``, ``verdict`` (``block``,
    ``allow`` or ``unlisted``), and the ``matched_pattern`` and ``listed_since`` that decided. The most
    specific pattern wins: a longer path first, then a longer host. A capture without a URL or
    time is ``unlisted``. Rows that repeat an id are judged one by one if URL or time differ,
    and stay as many as they were.
    """
    keys = [id_col, url_col, time_col]
    address = captures.select(*keys, F.struct(*keys).alias("capture"),
                              _address(F.col(url_col)).alias("address"))
    labels = F.split("address.host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat_ws(
        ".", F.slice(labels, k, F.size(labels))))
    paths = F.transform(F.sequence(F.lit(0), F.size("address.path")), lambda n: F.concat_ws(
        "/", F.slice("address.path", 1, n)))
    patterns = address.filter(F.col(time_col).isNotNull()).select("capture", F.explode(hosts).alias("host"), paths.alias("paths")).select(
        "capture", F.length("host").alias("host_length"), F.posexplode("paths").alias("depth", "path"),
        "host").select("capture", "host_length", "depth",
                       F.when(F.col("path") == "", F.col("host")).otherwise(
                           F.concat_ws("/", "host", "path")).alias("pattern"))
    patterns = patterns.withColumn("part", F.pmod(F.xxhash64("capture"), F.lit(parts)).cast("int"))
    intervals = active_intervals(entries).select(
        "pattern", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.col("since").alias("at"), F.struct("action", "since", "until").alias("listed"))
    # Most hosts and folders are not listed; only those that are need a place in time.
    listed = patterns.join(intervals, ["pattern", "part"], "left_semi").withColumn(
        "at", F.col(f"capture.{time_col}"))
    line = Window.partitionBy("pattern", "part").orderBy("at", F.col("capture").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = listed.unionByName(intervals, allowMissingColumns=True).withColumn(
        "listed", F.last("listed", ignorenulls=True).over(line)).filter(
        F.col("capture").isNotNull() & F.col("listed").isNotNull()
        & (F.col("listed.until").isNull() | (F.col("at") < F.col("listed.until")))).select(
        "capture", "depth", "host_length", "pattern", "listed.*")
    rank = F.struct("depth", "host_length", "pattern", "action", "since")
    best = matched.groupBy("capture").agg(F.max(rank).alias("best"))
    judged = address.select("capture").join(best, "capture", "left")
    return judged.select("capture.*", F.coalesce("best.action", F.lit("unlisted")).alias("verdict"),
                         F.col("best.pattern").alias("matched_pattern"),
                         F.col("best.since").alias("listed_since"))
