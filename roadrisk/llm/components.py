"""Connected components of a graph held as a table of links.

Links never leave the cluster. Every round replaces the links by fewer that say the same,
until each node points at the smallest node of its component (alternating large-star and
small-star steps, Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
The number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.staging import Staged


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of the undirected links ``(a, b)``; nodes are values of any ordered type.

    Returns ``node, component``: one row per node that is not the smallest of its component,
    which names that smallest node. Nodes without a link, null ends and links of a node to
    itself give no row; an empty table gives an empty table.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    ends = links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    now = Staged(_pairs(ends, high, low))
    seen = _digest(now.df)
    while True:
        wide = Staged(_large_star(now.df))
        now.discard()
        now = Staged(_small_star(wide.df))
        wide.discard()
        if (digest := _digest(now.df)) == seen:
            return now.df.select(F.col("child").alias("node"), F.col("parent").alias("component"))
        seen = digest


def _pairs(df: DataFrame, child: Column, parent: Column) -> DataFrame:
    return (df.select(child.alias("child"), parent.alias("parent"))
            .filter("child <> parent").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Every node points its larger neighbours at its smallest one. A node with many links
    is summed up before the join, which may split its rows over tasks."""
    both = links.select(F.col("child").alias("node"), F.col("parent").alias("other")).union(
        links.select(F.col("parent").alias("node"), F.col("child").alias("other")))
    low = both.groupBy("node").agg(F.min("other").alias("low"))
    return _pairs(both.filter("other > node").join(low, "node"),
                  F.col("other"), F.least("node", "low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node points itself and its smaller neighbours at the smallest of them."""
    low = links.groupBy("child").agg(F.min("parent").alias("low"))
    ends = links.join(low, "child").select(
        "low", F.explode(F.array("child", "parent")).alias("node"))
    return _pairs(ends, F.col("node"), F.col("low"))


def _digest(links: DataFrame) -> tuple:
    """Two numbers that change when a set of distinct links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first())
