"""Contact-network jobs over the contacts table of a model folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrace.operators import graph as G
from casetrace.sources.model import read_table


def contact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Victims grouped into clusters linked through shared associates."""
    return G.contact_clusters(read_table(spark, folder, "contacts"))


def exposure_hops_from_victim(spark: SparkSession, folder: str, source: int = 1, max_hops: int = 3) -> DataFrame:
    """Associate steps from one victim (victim 1 by default) to every victim within three hops."""
    return G.exposure_hops(read_table(spark, folder, "contacts"), source, max_hops)


def contact_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every victim and associate in the contact network."""
    return G.contact_pagerank(read_table(spark, folder, "contacts"))


def earliest_exposure_from_victim(spark: SparkSession, folder: str, source: int = 1) -> DataFrame:
    """When an infection that starts from one victim (victim 1 by default) could first have reached each person."""
    return G.earliest_exposure(read_table(spark, folder, "contacts"), read_table(spark, folder, "victims"), source)
