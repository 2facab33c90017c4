"""How filters interact: what each one removes after any of the others.

Each filter has a relation of the ids that fail it. What survives the filters applied so far follows
from left-anti joins with their relations, and what the next filter removes from a left-semi join
with its own. Only the set of earlier filters matters, not their order, so n filters need 2**n sets
rather than n! orders. Documents that fail nothing survive every set and are counted just once.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrace.llm.tables import keep, temporary_tables

#: The rules of ``failed_rules``, in the order of their conditions.
RULES = ("A", "B", "C", "D", "E")


def _rule_conditions(text: Column) -> list[Column]:
    """The conditions of the first four rules."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failed_rules(docs: DataFrame) -> DataFrame:
    """The quality rules that each document fails, as rows of doc_id and filter.

    A: under 200 words. B: less than half of the words are distinct. C: over 3% of the characters
    are capitals A-Z. D: holds one of ``#$%&*|``. E: a document with a smaller doc_id has the same
    text. Words end at ASCII white space. A null text counts as empty. Rows without a doc_id are left
    out; rows that share one count as one document, which fails what any of them fails.
    """
    text = F.coalesce("text", F.lit(""))
    conditions = [c.alias(rule) for rule, c in zip(RULES, _rule_conditions(text), strict=False)]
    judged = docs.where("doc_id is not null").select("doc_id", *conditions, F.sha2(text, 256).alias("digest"))
    judged = keep(judged, "judged")
    failed = F.explode(F.array(*(F.when(F.col(rule), rule) for rule in RULES[:-1])))
    # the first holder of each text passes; an anti join by id is not slowed by texts with many copies
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = judged.join(first, "doc_id", "left_anti").select("doc_id", F.lit(RULES[-1]).alias("filter"))
    return judged.select("doc_id", failed.alias("filter")).where("filter is not null").union(copies)


def _steps(names: Sequence[str]) -> Column:
    """All steps of all orders: filter_order, step, filter, and the sets before and after it, as bits."""
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            steps.append(["".join(names[j] for j in order), step, names[i], before, after])
            before = after
    fields = ("filter_order", "step", "filter", "before", "after")
    rows = json.dumps([dict(zip(fields, s, strict=True)) for s in steps])
    return F.inline(F.from_json(F.lit(rows), "array<struct<filter_order:string,step:int,filter:string,before:int,after:int>>"))


def audit_filters(docs: DataFrame, failing: DataFrame, names: Sequence[str] = RULES) -> DataFrame:
    """What each filter removes at each step of every order in which the filters can be applied.

    ``docs`` has doc_id, part (any grouping of documents), good and toxic (boolean). ``failing`` has
    a row of doc_id and filter for each filter that a document fails. Returns, for each part, order
    and step, the documents kept after it, removed by it, redundant (failing the filter, but removed
    before), unique_fails (failing only this filter), good_lost and toxic_lost (those among the
    removed), and shapley (what the filter removes, summed over all orders).

    Every part has all steps, with zeros where nothing happens; no documents give no rows. Null
    counts as false in good and toxic, and null is a part of its own. Rows without a doc_id are left
    out. Rows that share a doc_id count as one document, with the smallest part and any good or toxic.
    Repeated rows of ``failing`` and ids that are not in ``docs`` change nothing.

    The orders grow with the factorial of the filters: 120 for five, 720 for six.
    """
    docs = (
        docs.where("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("part").alias("part"), *(F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("good", "toxic")))
    )
    with temporary_tables(docs.sparkSession) as keep_for_now:
        docs = keep_for_now(docs, "documents")
        relations = [keep_for_now(failing.where(F.col("filter") == f).select("doc_id").distinct(), f"failing-{f}") for f in names]
        anything = reduce(DataFrame.union, relations).distinct()

        survivors = docs.join(anything, "doc_id", "left_semi").withColumn("applied", F.lit(0))
        for bit, relation in enumerate(relations):
            fails = relation.withColumnRenamed("doc_id", "failing_id")
            applied = F.col("applied").bitwiseAND(1 << bit) != 0
            survivors = survivors.withColumn("applied", F.explode(F.array("applied", F.col("applied").bitwiseOR(1 << bit))))
            survivors = survivors.join(fails, applied & (F.col("doc_id") == F.col("failing_id")), "left_anti")
        survivors = keep_for_now(survivors, "survivors")

        clean = docs.join(anything, "doc_id", "left_anti")
        removed = [
            survivors.where(F.col("applied").bitwiseAND(1 << bit) == 0)
            .join(relation, "doc_id", "left_semi")
            .groupBy("part", "applied")
            .agg(F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))
            .select(F.lit(name).alias("filter"), "*")
            for bit, (name, relation) in enumerate(zip(names, relations, strict=True))
        ]
        # these tables have some rows for each part, whatever the number of documents
        parts = keep(docs.groupBy("part").count().select("part"), "parts")
        clean = keep(clean.groupBy("part").agg(F.count("*").alias("clean")), "clean")
        kept = keep(survivors.groupBy("part", "applied").agg(F.count("*").alias("touched")), "kept")
        removed = keep(reduce(DataFrame.union, removed), "removed")

    def look_up(steps: DataFrame, counts: DataFrame, **keys: str) -> DataFrame:
        counts = counts.select(*(F.col(c).alias(f"{c} of counts") if c in keys else F.col(c) for c in counts.columns))
        same = (F.col(f"{theirs} of counts").eqNullSafe(F.col(ours)) for theirs, ours in keys.items())
        return steps.join(counts, reduce(Column.__and__, same), "left").drop(*(f"{c} of counts" for c in keys))

    steps = look_up(parts.select("part", _steps(names)), removed, part="part", filter="filter", applied="before")
    steps = look_up(look_up(steps, clean, part="part"), kept, part="part", applied="after")
    steps = steps.fillna(0, ["removed", "good_lost", "toxic_lost", "clean", "touched"])
    all_orders = Window.partitionBy("part", "filter")

    def removed_at(step: int) -> Column:
        return F.max(F.when(F.col("step") == step, F.col("removed"))).over(all_orders)

    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("clean") + F.col("touched")).alias("kept"),
        "removed",
        (removed_at(1) - F.col("removed")).alias("redundant"),
        removed_at(len(names)).alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(all_orders).alias("shapley"),
    )
