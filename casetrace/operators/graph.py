"""The victim-associate contact network as iterative DataFrame jobs.

The network is bipartite: one node per distinct non-NULL victim_id and one per
distinct non-NULL associate_id in contacts, joined by an undirected edge for
each distinct (victim_id, associate_id) pair. Every algorithm here is a loop
of joins and grouped aggregates over the edge table, with each round's state
written by a reliable checkpoint so lineage stays short and a lost executor
only recomputes the current round. Loops run until the result is exact
(no change, or a tolerance for PageRank); they never stop on a round count.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrace.session import checkpoint_root, fresh_folder
from casetrace.sources.storage import remove_created

# PageRank splits the edge list of a node with more edges than this, so that they don't share one task.
EDGES_PER_PART = 10_000
# Lets Spark delete the shuffle files of a query as soon as it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def contact_edges(contacts: DataFrame) -> DataFrame:
    """Distinct (victim_id, associate_id) pairs with both keys present."""
    return (
        contacts.filter(F.col("victim_id").isNotNull() & F.col("associate_id").isNotNull())
        .select("victim_id", "associate_id")
        .distinct()
    )


def victim_nodes(contacts: DataFrame) -> DataFrame:
    return contacts.filter(F.col("victim_id").isNotNull()).select("victim_id").distinct()


def associate_nodes(contacts: DataFrame) -> DataFrame:
    return contacts.filter(F.col("associate_id").isNotNull()).select("associate_id").distinct()


def _freeze(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def contact_clusters(contacts: DataFrame) -> DataFrame:
    """Connected components: (victim_id, cluster_id, cluster_victims, cluster_associates).

    ``cluster_id`` is the smallest victim_id of the component. Labels spread by
    min-propagation across both node kinds, and each round also follows a
    victim's label to that victim's own label (pointer jumping), so long
    chains collapse in logarithmically many rounds.
    """
    checkpoint_root(contacts.sparkSession)
    edges = _freeze(contact_edges(contacts))
    labels = _freeze(victim_nodes(contacts).select("victim_id", F.col("victim_id").alias("label")))
    while True:
        assoc = edges.join(labels, "victim_id").groupBy("associate_id").agg(F.min("label").alias("alabel"))
        via_assoc = edges.join(assoc, "associate_id").groupBy("victim_id").agg(F.min("alabel").alias("nlabel"))
        stepped = labels.join(via_assoc, "victim_id", "left").select(
            "victim_id",
            F.least("label", F.coalesce("nlabel", "label")).alias("label"),
            F.col("label").alias("before"),
        )
        hop = stepped.select(F.col("victim_id").alias("label"), F.col("label").alias("jump"))
        jumped = _freeze(
            stepped.join(hop, "label", "left").select(
                "victim_id", F.least("label", F.coalesce("jump", "label")).alias("label"), "before"
            )
        )
        # The round's previous label travels with the row, so no join is needed here.
        changed = jumped.filter(F.col("label") != F.col("before")).limit(1).count()
        labels = jumped.drop("before")
        if changed == 0:
            break
    assoc_labels = edges.join(labels, "victim_id").groupBy("associate_id").agg(F.min("label").alias("label"))
    # One table of sizes and one join, as most victims may share a label.
    members = labels.select("label", F.lit(1).alias("victims"), F.lit(0).alias("associates")).union(
        assoc_labels.select("label", F.lit(0), F.lit(1))
    )
    sizes = members.groupBy(F.col("label").alias("cluster_id")).agg(
        F.sum("victims").alias("cluster_victims"), F.sum("associates").alias("cluster_associates")
    )
    return labels.select("victim_id", F.col("label").alias("cluster_id")).join(sizes, "cluster_id").select(
        "victim_id", "cluster_id", "cluster_victims", "cluster_associates"
    )


def exposure_hops(contacts: DataFrame, source: int = 1, max_hops: int = 3) -> DataFrame:
    """(victim_id, hops): least victim-associate-victim steps from ``source``, up to ``max_hops``.

    Breadth-first search: each round expands the current frontier through its
    associates to victims not reached before. Empty when ``source`` is not a node.
    """
    checkpoint_root(contacts.sparkSession)
    edges = _freeze(contact_edges(contacts))
    reached = _freeze(
        victim_nodes(contacts)
        .filter(F.col("victim_id") == F.lit(source))
        .select("victim_id", F.lit(0).cast("long").alias("hops"))
    )
    seen_assoc = None
    frontier = reached
    for hop in range(1, max_hops + 1):
        assoc = frontier.join(edges, "victim_id").select("associate_id").distinct()
        if seen_assoc is not None:
            assoc = assoc.join(seen_assoc, "associate_id", "left_anti")
        assoc = _freeze(assoc)
        seen_assoc = assoc if seen_assoc is None else _freeze(seen_assoc.unionByName(assoc))
        frontier = _freeze(
            assoc.join(edges, "associate_id")
            .select("victim_id")
            .distinct()
            .join(reached, "victim_id", "left_anti")
            .select("victim_id", F.lit(hop).cast("long").alias("hops"))
        )
        if frontier.limit(1).count() == 0:
            break
        reached = _freeze(reached.unionByName(frontier))
    return reached


def _node_key(kind_bit: int, column: str) -> "F.Column":
    """One long per node: the key doubled, plus 0 for victims and 1 for associates."""
    return (F.col(column) * F.lit(2) + F.lit(kind_bit)).alias("node")


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within the block, no query leaves shuffle files behind; a loop would fill the disks with them."""
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def _parts(degree: Column) -> Column:
    return F.ceil(degree / EDGES_PER_PART)


@contextmanager
def stored_edges(edges: DataFrame) -> Iterator[DataFrame]:
    """Keep ``edges`` in buckets of (src, salt), so that no round has to shuffle them again.

    The weight of an edge is one by the number of edges of its source. A source with more than
    EDGES_PER_PART of them is split over several salts, which come from the destination. The table
    goes when the block ends.
    """
    spark = edges.sparkSession
    folder, parts = fresh_folder(spark, "edges"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = folder.rsplit("/", 1)[-1].replace("-", "_")
    salt = F.when(F.col("w") > 0, F.pmod(F.xxhash64("dst"), _parts(1 / F.col("w")))).otherwise(0)
    salted = edges.withColumn("salt", salt.cast("long")).repartition(parts, "src", "salt")
    try:
        salted.write.bucketBy(parts, "src", "salt").option("path", folder).saveAsTable(name)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        remove_created(spark, folder)


def next_scores(
    edges: DataFrame, scores: DataFrame, base: float, damping: float, split: DataFrame | None = None
) -> DataFrame:
    """What the neighbours' scores make of each node: (node, s) to (node, s, prev).

    ``split`` has the few nodes with several salts, and how many (node, parts); their scores are repeated
    once per salt to meet the edges.
    """
    parts = F.lit(1)
    if split is not None:
        scores, parts = scores.join(F.broadcast(split), "node", "left"), F.coalesce("parts", F.lit(1))
    salts = F.explode(F.sequence(F.lit(0), parts - 1).cast("array<bigint>")).alias("salt")
    return (
        edges.join(scores.select(F.col("node").alias("src"), "s", salts), ["src", "salt"])
        .groupBy(F.col("dst").alias("node"))
        .agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.col("s") * F.col("w"))).alias("s"),
            F.max(F.when(F.col("src") == F.col("dst"), F.col("s"))).alias("prev"),
        )
    )


def contact_pagerank(contacts: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """(node_kind, node_id, score): PageRank with a uniform jump over all nodes.

    score(x) = (1 - damping)/N + damping * sum over neighbours y of score(y)/degree(y),
    iterated from the uniform vector until no score is further than ``tolerance`` times the
    mean score 1/N from what its neighbours make of it, so a larger graph is as exact.

    Victims and associates only have neighbours of the other kind, so they take turns. Each turn
    goes beyond the new score by a factor that follows from the damping (Chebyshev acceleration),
    which takes a sixth of the turns that plain rounds would. The edges are shuffled once and then
    stay in place; each turn shuffles scores and partial sums only, and leaves just its scores.
    """
    spark = contacts.sparkSession
    checkpoint_root(spark)
    pairs = _freeze(contact_edges(contacts).select(_node_key(0, "victim_id").alias("v"), _node_key(1, "associate_id").alias("a")))
    kinds = [victim_nodes(contacts).select(_node_key(0, "victim_id")), associate_nodes(contacts).select(_node_key(1, "associate_id"))]
    kinds = [_freeze(nodes) for nodes in kinds]
    n = sum(nodes.count() for nodes in kinds)
    if n == 0:
        return spark.createDataFrame([], "node_kind string, node_id bigint, score double")

    def edges_to(kind: int) -> DataFrame:
        """The edges that lead to one kind of node, and one without weight from each of these to itself, for its last score."""
        src, dst = ("a", "v") if kind == 0 else ("v", "a")
        edges = pairs.select(F.col(src).alias("src"), F.col(dst).alias("dst")).join(degrees[1 - kind], "src")
        return edges.select("src", "dst", (1 / F.col("deg")).alias("w")).union(kinds[kind].select("node", "node", F.lit(0.0)))

    degrees = [pairs.groupBy(F.col(c).alias("src")).agg(F.count(F.lit(1)).alias("deg")) for c in ("v", "a")]
    split = degrees[0].union(degrees[1]).where(F.col("deg") > EDGES_PER_PART)
    split = _freeze(split.select(F.col("src").alias("node"), _parts(F.col("deg")).cast("int").alias("parts")))
    scores = [nodes.select("node", F.lit(1.0 / n).alias("s")) for nodes in kinds]
    written, moved, factor, turn = ["", ""], [float("inf")] * 2, 1.0, 0
    with shuffles_dropped(spark), stored_edges(edges_to(0)) as to_victims, stored_edges(edges_to(1)) as to_associates:
        while max(moved) > tolerance / n:
            kind = turn % 2
            stored = (to_victims, to_associates)[kind]
            found = next_scores(stored, scores[0].union(scores[1]), (1.0 - damping) / n, damping, split)
            change = F.col("s") - F.col("prev")
            folder, last = fresh_folder(spark, "scores"), written[kind]
            found.select("node", (F.col("prev") + factor * change).alias("s"), F.abs(change).alias("moved")).write.parquet(folder)
            table = spark.read.schema("node bigint, s double, moved double").parquet(folder)
            scores[kind], written[kind] = table.select("node", "s"), folder
            if last:
                remove_created(spark, last)
            moved[kind] = table.agg(F.max("moved")).first()[0] or 0.0
            factor = 1 / (1 - damping**2 * factor / (2 if turn == 0 else 4))
            turn += 1
    named = (
        scores[kind].select(F.lit(name).alias("node_kind"), F.floor(F.col("node") / 2).cast("long").alias("node_id"), F.col("s").alias("score"))
        for kind, name in enumerate(("victim", "associate"))
    )
    return next(named).union(next(named))


def earliest_exposure(contacts: DataFrame, victims: DataFrame, source: int = 1) -> DataFrame:
    """(node_kind, node_id, reached_at): when an infection from ``source`` could first reach each person.

    The source is reached at its first suspicion. A contact passes the infection on, either way, if one
    of the two is reached before it ends: at its start, or when that one was reached, if that is later.
    A contact without an end lasts for an instant; one that ends before it starts is left out.

    Each round passes on only what the last one improved, until nothing does. A person may be reached
    earlier in a later round, over more but earlier contacts.
    """
    checkpoint_root(contacts.sparkSession)
    ended_at = F.coalesce("ended_at", "started_at")
    links = (
        contacts.select(_node_key(0, "victim_id").alias("v"), _node_key(1, "associate_id").alias("a"), "started_at", ended_at.alias("ended_at"))
        .dropna()
        .where("ended_at >= started_at")
        .distinct()
    )
    links = _freeze(links.select(F.col("v").alias("node"), F.col("a").alias("other"), "started_at", "ended_at").union(
        links.select("a", "v", "started_at", "ended_at")
    ))
    start = victims.where((F.col("victim_id") == source) & F.col("first_suspected_at").isNotNull())
    start = start.select(_node_key(0, "victim_id"), F.col("first_suspected_at").alias("at")).distinct()
    reached = _freeze(start.withColumn("improved", F.lit(True)))
    while reached.where("improved").limit(1).count():
        passed_on = (
            links.join(reached.where("improved"), "node")
            .where("at <= ended_at")
            .groupBy(F.col("other").alias("node"))
            .agg(F.min(F.greatest("started_at", "at")).alias("new"))
        )
        known = reached.select("node", "at", F.lit(None).cast("timestamp_ntz").alias("new"))
        reached = _freeze(
            known.unionByName(passed_on, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("at").alias("at"), F.min("new").alias("new"))
            .select("node", F.least("at", "new").alias("at"), F.coalesce(F.col("new") < F.col("at"), F.col("at").isNull()).alias("improved"))
        )
    kind = F.when(F.col("node") % 2 == 0, F.lit("victim")).otherwise(F.lit("associate"))
    return reached.select(kind.alias("node_kind"), F.floor(F.col("node") / 2).cast("long").alias("node_id"), F.col("at").alias("reached_at"))
