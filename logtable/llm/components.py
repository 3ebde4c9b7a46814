"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logtable.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``component``.

    ``links`` has ``a`` and ``b``. Every round points each node's larger
    neighbours at the smallest one, then each node's smaller neighbours as well,
    until every node points straight at the smallest of its component; chains
    shorten by about half each time. Only a yes or no reaches the driver.
    """
    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m"))

    links = materialize(links.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    while not all_point_at_roots(links):
        both = links.union(links.select("b", "a"))
        to = least(both).select("a", F.least("a", "m").alias("m"))
        large = materialize(both.join(to, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .distinct(), "links")
        to = least(large)
        small = large.join(to, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(small.union(to.select("a", "m")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def all_point_at_roots(links: DataFrame) -> bool:
    """Whether each node has one link to a smaller node, which has none itself."""
    ends = links.selectExpr("a AS node", "1 AS down", "0 AS up").union(links.selectExpr("b", "0", "1"))
    between = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1")
    return between.where("down > 0").isEmpty()
