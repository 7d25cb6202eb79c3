"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each pass moves every node to its best-linked neighbour, unless it has more
    links itself, and redraws the links between the nodes moved to.  Equal
    nodes are ordered anew at random in each pass.  Groups around a centre so
    vanish in one pass, and any other graph, long chains too, shrinks by a
    constant factor on average.  Components are then read off backwards, from
    the few nodes of the last pass to all nodes of the first.
    """
    links = written(links.select("a", "b").where("a <> b").distinct())
    passes: list[DataFrame] = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        rank = F.struct((-F.count("*")).alias("links"), F.xxhash64(F.lit(len(passes)), "a").alias("o"), F.col("a").alias("to"))
        ranks = both.groupBy("a").agg(rank.alias("own"))
        first = both.join(ranks, "a").groupBy("b").agg(F.min("own").alias("best")).withColumnRenamed("b", "a")
        moves = written(first.join(ranks, "a").select(F.col("a").alias("was"), F.least("best", "own")["to"].alias("to")))
        passes.append(moves)
        links = written(
            links.join(moves.select(F.col("was").alias("a"), F.col("to").alias("x")), "a")
            .join(moves.select(F.col("was").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = passes.pop().toDF("node", "label")
    while passes:
        moves = passes.pop().toDF("node", "to")
        labels = moves.join(labels.withColumnRenamed("node", "to"), "to", "left").select("node", F.coalesce("label", "to").alias("label"))
    labels = written(labels)
    names = labels.groupBy("label").agg(F.min("node").alias("component"))
    return written(labels.join(names, "label").select("node", "component"))


def merged_components(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts(node, component)`` after further ``links(a, b)``, of which nodes may be new.

    Only the links between different components are solved, as a graph of
    components, which is small however large these are.
    """
    of = lambda side, name: parts.select(F.col("node").alias(side), F.col("component").alias(name))
    between = links.join(of("a", "x"), "a", "left").join(of("b", "y"), "b", "left").select(F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b"))
    renamed = connected_components(between)
    if renamed.isEmpty():
        return parts
    names = renamed.select(F.col("node").alias("component"), F.col("component").alias("name"))
    alone = renamed.join(parts, "node", "left_anti")
    return written(parts.join(names, "component", "left").select("node", F.coalesce("name", "component").alias("component")).union(alone))
