"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselearn.llm.tables import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
    return (
        both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
    )


def _under_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("to"))
    others = links.join(smallest, "a").where("b <> to").select("b", "to")
    return smallest.union(others).toDF("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has two columns of one integer type, one row per undirected
    link; repeated links, loops and nulls do no harm.  Returns ``node`` and
    ``component`` for every node that has a link to another.

    Every round replaces the links by as many or fewer that lead to smaller
    nodes, until each component is a star around its smallest node.  The
    number of rounds grows with the logarithm of the longest chain.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    pairs = stored(pairs.where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint"))).first()
        if state == before:
            return pairs.union(pairs.select("b", "b").distinct()).toDF("node", "component")
        before = state
        pairs = stored(_under_smallest(_towards_smallest(pairs).distinct()).distinct(), "links")
