"""Connected components of a large edge table, as alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrace.llm.tables import keep


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
    return tuple(row)


def star_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of longs, ``node`` and ``root``, in either order; links from a
    node to itself and links with a null end are ignored. Returns (node, root) with one row
    for each linked node that is not itself the smallest of its component.

    Each round points the larger neighbours of a node at its smallest neighbour, then the
    smaller ones. Both steps are a grouped minimum and a join, so a node with very many
    links is pre-aggregated and its join can be split. A component of n nodes takes about
    log(n) rounds. Rounds are written to the shared folder. Their files are small for their number of
    rows, so the joins are merge joins: broadcast, the rows could fill the driver's memory.
    """
    edges = links.where(F.col("node") != F.col("root")).select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = keep(edges.distinct(), "links")
    before = _digest(edges)
    while before[0]:
        both = edges.union(edges.select("root", "node"))
        smallest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (
            both.join(smallest.hint("merge"), "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (
            large.join(lowest.hint("merge"), "node")
            .where(F.col("root") != F.col("low"))
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        edges = keep(small.union(lowest).distinct(), "links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges
