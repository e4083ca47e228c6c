"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import saved


def _through(df: DataFrame, column: str, links: DataFrame) -> DataFrame:
    """``df`` with ``column`` replaced by what ``links`` sends it to, if anything."""
    to = links.select(F.col("node").alias(column), F.col("component").alias("_to"))
    return df.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node that each node of ``edges`` (``a``, ``b``) is connected with.

    Nodes that are themselves the smallest are left out, as are null ends,
    loops and repeats. Each round sends every node to its smallest neighbour,
    follows these links to their end and draws the remaining edges between the
    ends, so long chains shrink fast. Minima are combined before the shuffle and
    joined back, which lets Spark split the edges of a node with very many
    neighbours. Every round is written to the shared folder.
    """
    edges = saved(edges.select("a", "b").where("a <> b"), "edges")
    links = None
    while not edges.isEmpty():
        hooks = saved(edges.groupBy(F.greatest("a", "b").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "hooks")
        while not hooks.join(hooks.select(F.col("node").alias("component")), "component", "left_semi").isEmpty():
            hooks = saved(_through(hooks, "component", hooks).select("node", "component"), "hooks")
        links = hooks if links is None else _through(links, "component", hooks).select("node", "component").unionByName(hooks)
        links = saved(links, "links")
        edges = saved(_through(_through(edges, "a", hooks), "b", hooks).where("a <> b").select("a", "b").distinct(), "edges")
    return links if links is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
