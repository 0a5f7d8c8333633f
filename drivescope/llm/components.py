"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescope.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of ``links(a, b)``.

    Each pass hangs every node below its smallest neighbour, follows these pointers
    to their roots, and goes on with the links that remain between roots.  Nodes,
    links and roots stay distributed; only counts reach the driver.
    """
    left = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links"
    )
    passes: list[DataFrame] = []
    while not left.isEmpty():
        parents = _roots(stored(left.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("parent")), "parents"))
        passes.append(parents)
        ends = left.join(parents.toDF("hi", "hi_root"), "hi", "left").join(parents.toDF("lo", "lo_root"), "lo", "left")
        a, b = F.coalesce("hi_root", "hi"), F.coalesce("lo_root", "lo")
        left = stored(
            ends.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi <> lo").distinct(), "links"
        )
    if not passes:
        return left.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    found = passes[-1]
    for parents in reversed(passes[:-1]):
        above = found.toDF("parent", "root")
        found = parents.join(above, "parent", "left").select("node", F.coalesce("root", "parent").alias("parent")).union(found)
    roots = found.select(F.col("parent").alias("node"), F.col("parent")).distinct()
    return stored(found.union(roots).toDF("node", "component"), "components")


def _roots(parents: DataFrame) -> DataFrame:
    """Point every node at the end of its chain; each turn halves the chains."""
    while True:
        above = parents.toDF("parent", "next")
        step = stored(parents.join(above, "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"), "next"), "parents")
        if step.where("next is not null").isEmpty():
            return parents
        parents = step.select("node", "parent")
