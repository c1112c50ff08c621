"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import cut_lineage


def _starred(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node beside it.

    The smallest neighbour is an aggregate joined back, not a window, so the neighbours of a hub are never in one task.
    """
    ends = links.select("a", "b")
    if larger:
        ends = ends.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = ends.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    moved = ends.join(lowest, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a > b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, root``.

    ``links`` has two columns of one orderable type, ``a`` and ``b``, in any direction and with repeats. A node that is
    linked to nothing else is left out, roots included; null ends are ignored. Each round is written to the shared
    folder, and the rounds grow with the logarithm of the longest chain.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct(), "links")
    state, before = _state(links), None
    while state != before:
        links = cut_lineage(_starred(_starred(links, larger=True), larger=False), "links")
        state, before = _state(links), state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
