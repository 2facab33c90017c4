"""Mixing sources to target weights that change over training.

A schedule gives each source a weight in consecutive phases of the training run. Integrated over
the run, the weights set how many words each source contributes; integrated up to some moment, how
many of them are due by then. Turning that curve around gives each document the moment at which it
is due, and sorting by it gives the order of training. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrace.llm.tables import keep

#: A document may be taken so many times at most.
REPEATS = 3
#: Each source is laid out in so many portions, so that a very large one is spread over tasks.
PORTIONS = 1024


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and size of each row: runs of characters other than ASCII white space."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def source_targets(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight), one row for each source.

    Targets share out the sum of all sizes by weight. A target stops at ``repeats`` times its
    source's size; what is left over goes to the other sources by weight, until none is above. A
    null or negative weight counts as 0.
    """
    weight, most = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)), F.col("source_size") * float(repeats)
    level = F.lit(0.0)
    while True:  # each pass fixes at least one more source at its limit
        full = most <= weight * level
        row = sources.agg(
            F.sum("source_size").alias("all"),
            F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0)).alias("open"),
            F.count_if(full).alias("full"),
        ).first()
        if not row["open"]:
            break
        level = F.lit((row["all"] - row["fixed"]) / row["open"])
        if not sources.where((most <= weight * level) & ~full).limit(1).count():
            break
    return sources.withColumn("target", F.least(most, weight * level))


def _demand(schedule: DataFrame) -> DataFrame:
    """Integrate a schedule: each source's weight and, for each phase, the share due before and in it."""
    run = Window.partitionBy("source").orderBy("until")
    area = F.col("weight") * (F.col("until") - F.col("since"))
    phases = schedule.withColumn("since", F.coalesce(F.lag("until").over(run), F.lit(0.0))).withColumn("area", area)
    whole = Window.partitionBy("source")
    return phases.select(
        "source",
        "since",
        "until",
        F.sum("area").over(whole).alias("total"),
        ((F.sum("area").over(run) - F.col("area")) / F.sum("area").over(whole)).alias("due_before"),
        (F.col("area") / F.sum("area").over(whole)).alias("due"),
    )


def mix_sources(docs: DataFrame, schedule: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Choose how often each document is taken, and at which moments of the training run.

    ``schedule`` has source, until (end of a phase, up to 1.0) and weight, one row for each phase.
    Returns for each row of ``docs``: doc_id, size (words), source_size, target (words that its
    source contributes), taken (size times copies) and positions, an array with the moment of each
    copy, from 0 to 1, ascending. Whole documents are taken, so a source comes within half a
    document of its target.

    The rows come in the order of training, each where its document is first taken; documents that
    are not taken come last. ``training_order`` lists every copy.

    A source is taken from start to end in the order of a hash of doc_id, as often as needed; the
    result depends only on the rows. A null source is a source of its own. Null and empty texts have
    size 0. Repeated rows count each. Sources without a weight have target 0. Other columns of
    ``docs`` are not read.
    """
    order = F.xxhash64("doc_id", F.lit("order of the mix"))
    portion = F.shiftrightunsigned(order, 64 - (PORTIONS - 1).bit_length())
    sizes = keep(word_counts(docs).withColumn("order", order).withColumn("portion", portion), "sizes")

    # null sources meet through eqNullSafe on a name that no null is lost from
    portions = sizes.groupBy("source", "portion").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("portion").rowsBetween(Window.unboundedPreceding, -1)
    offsets = portions.select(
        "source",
        F.col("portion").alias("part"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"),
        F.sum("words").over(Window.partitionBy("source")).alias("source_size"),
    )
    demand = _demand(schedule)
    weights = demand.groupBy("source").agg(
        F.first("total").alias("weight"),
        F.sort_array(F.collect_list(F.struct("due_before", "due", "since", "until"))).alias("phases"),
    )
    totals = portions.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighed = totals.join(weights.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")), "left")
    targets = source_targets(keep(weighed.drop("name"), "sources"), repeats)
    layout = offsets.join(
        targets.select(F.col("source").alias("name"), "target", "phases"), F.col("source").eqNullSafe(F.col("name"))
    ).select(F.col("source").alias("name"), "part", "before", "source_size", "target", "phases")

    within = Window.partitionBy("source", "portion").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    placed = sizes.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        layout, F.col("source").eqNullSafe(F.col("name")) & (F.col("portion") == F.col("part"))
    )
    # words of the source that precede each possible copy
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(repeats - 1)), lambda r: r * F.col("source_size") + F.col("before") + F.col("inside")
    )
    due = F.filter(starts, lambda s: (s + F.col("size") / 2 <= F.col("target")) & (F.col("target") > 0))

    def moment(start):
        share = start / F.col("target")
        reached = F.filter("phases", lambda p: (p["due_before"] <= share) & (p["due"] > 0))
        phase = F.element_at(reached, -1)
        return phase["since"] + (phase["until"] - phase["since"]) * F.least(
            F.lit(1.0), (share - phase["due_before"]) / phase["due"]
        )

    mix = placed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.size(due) * F.col("size")).cast("long").alias("taken"),
        F.transform(due, moment).alias("positions"),
    )
    return mix.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def training_order(mix: DataFrame) -> DataFrame:
    """One row for each copy that a mix takes: doc_id, copy (from 0) and position, sorted by position."""
    return mix.select("doc_id", F.posexplode("positions").alias("copy", "position")).orderBy("position", "doc_id", "copy")
