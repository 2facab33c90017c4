"""Filtering web captures by lists whose entries come and go.

A list changes over time: an entry is added on one day and removed on another. Each entry's dated
changes become intervals in which it holds, and every capture is judged by the entries that held
when it was fetched, not by today's list. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrace.llm.tables import keep

#: Longest name that the domain name system allows; anything longer is no host.
LONGEST_HOST = 253


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port or final dot; null if it has none."""
    found = F.rtrim(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@\s]+)", 1)), F.lit("."))
    return F.when((found != "") & (F.length(found) <= LONGEST_HOST), found)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated changes into intervals: list, domain, since and until (null: still valid).

    ``changes`` has list, domain, changed_at and listed (true: added, false: removed). An entry that
    is added again while it holds goes on. Of changes at the same moment, an addition wins. Rows
    with a null in any of these columns are ignored.
    """
    columns = ("list", "domain", "changed_at", "listed")
    moments = (
        changes.select(*columns)
        .dropna()
        .groupBy("list", F.lower("domain").alias("domain"), "changed_at")
        .agg(F.max("listed").alias("listed"))
    )
    entry = Window.partitionBy("list", "domain").orderBy("changed_at")
    return (
        moments.withColumn("before", F.coalesce(F.lag("listed").over(entry), F.lit(False)))
        .where("listed != before")
        .withColumn("until", F.lead("changed_at").over(entry))
        .where("listed")
        .select("list", "domain", F.col("changed_at").alias("since"), "until")
    )


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every capture by the list entries valid at its fetch time.

    ``captures`` has page_id, url and fetched_at; for ``changes`` see ``validity_intervals``. An
    entry covers its domain and all domains below. Returns one row for each row of ``captures``:
    page_id, host, fetched_at, blocked, and lists (array of the names of all lists with a valid
    entry, sorted). An entry holds from the moment it is added until just before it is removed.

    A capture without a host or fetch time is not blocked. Repeated rows each return a row. Other
    columns are not read. Captures of one host at one time are judged once; a domain with very many
    captures is split over tasks.
    """
    intervals = keep(validity_intervals(changes), "intervals")
    pages = captures.select("page_id", host(F.col("url")).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.call_function("substring_index", "host", F.lit("."), -i))
    asked = pages.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    listed = (
        asked.select("host", "fetched_at", F.explode(above).alias("domain"))
        .join(intervals, "domain")
        .where("since <= fetched_at and (until is null or fetched_at < until)")
        .groupBy("host", "fetched_at")
        .agg(F.sort_array(F.collect_set("list")).alias("lists"))
    )
    return pages.join(listed, ["host", "fetched_at"], "left").select(
        "page_id",
        "host",
        "fetched_at",
        F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
    )
