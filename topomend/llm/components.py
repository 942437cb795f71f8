"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topomend.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b); a component is named by its least node.

    Alternates two steps that hang neighbours on the least node they know, until every component is a star.
    Every step is a grouped minimum and an equi-join, so a node of any degree is no problem.
    """
    links = cut_lineage(edges.filter("a <> b").selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct())
    while True:
        both = links.unionByName(links.selectExpr("v AS u", "u AS v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) AS m")
        large = both.join(least, "u").filter("v > u").selectExpr("v AS u", "m AS v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        new = cut_lineage(small.filter("v <> m").selectExpr("v AS u", "m AS v").unionByName(least.selectExpr("u", "m AS v"))
                          .distinct())
        # A star has no node that is both a centre and hung on another, nor one that is hung twice.
        ends = new.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("hung")),
                                            F.struct(F.col("v").alias("node"), F.lit(0).alias("hung")))).alias("end")).select("end.*")
        if ends.groupBy("node").agg(F.sum("hung").alias("n"), F.min("hung").alias("least")) \
                .filter("n > 1 OR n = 1 AND least = 0").isEmpty():
            return new.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .unionByName(new.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        links = new
