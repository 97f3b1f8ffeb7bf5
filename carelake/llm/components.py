"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.texts import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of links (a, b); root is the smallest node it reaches.

    Alternates "large star" and "small star" steps: each node hands its neighbours to the smallest
    of them, so the graph shrinks to one star per component in a logarithmic number of steps. No
    group is ever gathered; every step is a join and an aggregation over (node, node) pairs, and its
    result is written to the shared folder, so lineage does not grow. The joins are merge joins, so no
    table of links passes through the driver, however well it compresses. Links of a node to itself
    and links with a null end are ignored.
    """
    def cut(df: DataFrame) -> tuple[DataFrame, tuple]:
        kept = saved(df.distinct(), "components")
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges, state = cut(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    )
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least.hint("merge"), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = saved(large.distinct(), "components")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least.hint("merge"), "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        before = state
        edges, state = cut(small.unionByName(least.select("u", F.col("m").alias("v"))))
        if state == before:
            break
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
