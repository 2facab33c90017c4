"""Ranked search: the documents whose words match an item's words best, scored in whole numbers.

A score is an inner product: of the weights of an item's terms and the impacts of the same terms in a
document. To search by length, each weight is split evenly: its square root goes to the item's vector,
and scales the document's impact in that of the document. Documents are sorted by the length of their
vectors and searched in buckets of similar length, longest first:

1. By the Cauchy-Schwarz inequality, no score in a bucket exceeds the longest length in it times that
   of the item's vector. Buckets that can't reach the item's best scores so far are skipped.
2. In the others, the item's heaviest coordinates are multiplied out. With the inequality for the
   rest, they bound each document's score. Documents that can't reach the best scores are dropped.
3. The rest are scored exactly.

Best scores to start with come from the longest vectors of all. All documents that a bound can't rule
out are scored, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrace.llm.tables import keep, map_rows

#: Items are searched in blocks whose texts have about so many characters together.
BLOCK_CHARS = 16_000_000
#: Documents of a bucket, and those that give the first best scores.
BUCKET, FIRST = 4096, 20_000
#: Coordinates of an item that are multiplied out to bound the scores in a bucket.
FOCUS = 8

#: Bytes of terms stay, with capitals made small; all others become spaces.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, repeats included: runs of ASCII letters, digits and characters beyond ASCII."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


@dataclass
class Items:
    """Search items: the numbers of each one's terms, in a common vocabulary."""

    ids: list[int | None]
    terms: list[np.ndarray]
    numbers: dict[bytes, int]

    @classmethod
    def read(cls, rows: list) -> Items:
        """From (item_id, text); rows with one item_id are one item, with the terms of all."""
        found: dict[int | None, set[bytes]] = {}
        for row in rows:
            found.setdefault(row["item_id"], set()).update(terms(row["text"]))
        numbers = {t: i for i, t in enumerate(sorted(set().union(*found.values())))}
        return cls(list(found), [np.array(sorted(numbers[t] for t in ts), np.int64) for ts in found.values()], numbers)


def count_terms(docs: DataFrame, items: Items) -> DataFrame:
    """doc_id, n (terms with repeats), and how often each of the items' terms occurs: terms, counts."""
    shared = docs.sparkSession.sparkContext.broadcast(items.numbers)

    def start() -> Callable[..., tuple]:
        numbers = shared.value

        def row(doc_id: int, text: str | None) -> tuple:
            words = terms(text)
            found = sorted((numbers[t], n) for t, n in Counter(words).items() if t in numbers)
            return doc_id, len(words), [t for t, _ in found], [n for _, n in found]

        return row

    return map_rows(docs, start, "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0")


def weigh_terms(counted: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """The weight of each of ``size`` terms, the number of documents, and that of all their terms.

    Only one number for each term reaches the driver.
    """
    docs, words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(size, np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in holders.tolist()]
    return np.array(weights, np.int64), docs, words


def _flat(batch: pa.RecordBatch, values: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row's terms begin in all terms of a batch, the terms, and the values beside them."""
    lists = batch["terms"]
    sizes = lists.value_lengths().to_numpy()
    return np.cumsum(sizes) - sizes, lists.flatten().to_numpy(), batch[values].flatten().to_numpy()


def impact_vectors(counted: DataFrame, weights: np.ndarray, docs: int, words: int) -> DataFrame:
    """doc_id, terms, impacts and length of the vector of each document that has any of the items' terms."""
    shared = counted.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, numbers, counts = _flat(batch, "counts")
            if len(starts):
                mean = 50 + 50 * batch["n"].to_numpy() * docs // words
                sizes = np.diff(starts, append=len(numbers))
                impacts = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(mean, sizes))
                lengths = np.sqrt(np.add.reduceat(shared.value[numbers] * impacts.astype(float) ** 2, starts))
                offsets = pa.array(np.append(starts, len(numbers)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (numbers, impacts)), pa.array(lengths)],
                    ["doc_id", "terms", "impacts", "length"],
                )

    return counted.where(F.size("terms") > 0).mapInArrow(run, "doc_id long, terms array<int>, impacts array<long>, length double")


class Search:
    """The best documents so far for each item, among buckets of documents seen by one task."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, least: np.ndarray, count: int) -> None:
        self.items, self.weights, self.least, self.count = items, weights, least.copy(), count
        self.lengths = [math.sqrt(weights[t].sum()) for t in items]
        self.scores = [np.zeros(0, np.int64) for _ in items]
        self.docs = [np.zeros(0, np.int64) for _ in items]
        self.wanted = np.zeros(len(weights), np.int64)

    def look(self, bucket: pa.RecordBatch) -> None:
        """Take in a bucket of vectors, the longest first."""
        starts, numbers, impacts = _flat(bucket, "impacts")
        lengths, ids = bucket["length"].to_numpy(), bucket["doc_id"].to_numpy()
        sizes = np.diff(starts, append=len(numbers))
        by_term = np.argsort(numbers, kind="stable")
        holders, ends = np.repeat(np.arange(len(ids)), sizes)[by_term], np.cumsum(np.bincount(numbers, minlength=len(self.weights)))
        ordered = impacts[by_term].astype(float)
        for i, item in enumerate(self.items):
            if self.lengths[i] * lengths[0] * (1 + 1e-9) < self.least[i]:
                continue
            focus = item[np.argsort(-self.weights[item], kind="stable")[:FOCUS]]
            part, used = np.zeros(len(ids)), np.zeros(len(ids))
            for term in focus:
                at = slice(ends[term - 1] if term else 0, ends[term])
                part[holders[at]] += self.weights[term] * ordered[at]
                used[holders[at]] += self.weights[term] * ordered[at] ** 2
            others = math.sqrt(max(0, self.weights[item].sum() - self.weights[focus].sum()))
            bound = part + others * np.sqrt(np.maximum(lengths**2 * (1 + 1e-9) - used, 0))
            near = np.flatnonzero(bound * (1 + 1e-9) >= self.least[i])
            if len(near):
                self._score(i, near, ids, starts, sizes, numbers, impacts)

    def _score(self, i: int, near: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, *vectors: np.ndarray) -> None:
        """Score documents exactly, in whole numbers, and keep the best."""
        numbers, impacts = vectors
        first = np.cumsum(sizes[near]) - sizes[near]
        at = np.repeat(starts[near] - first, sizes[near]) + np.arange(sizes[near].sum())
        self.wanted[self.items[i]] = self.weights[self.items[i]]
        scores = np.add.reduceat(self.wanted[numbers[at]] * impacts[at], first)
        self.wanted[self.items[i]] = 0
        good = scores >= max(1, self.least[i])
        scores, docs = np.append(self.scores[i], scores[good]), np.append(self.docs[i], ids[near][good])
        best = np.lexsort((docs, -scores))[: self.count]
        self.scores[i], self.docs[i] = scores[best], docs[best]
        if len(best) == self.count:
            self.least[i] = max(self.least[i], scores[best[-1]])


def _search(vectors: DataFrame, items: Items, weights: np.ndarray, least: np.ndarray, count: int) -> DataFrame:
    """The best documents of each task for each item (its number), with scores of ``least`` or more."""
    shared = vectors.sparkSession.sparkContext.broadcast((items.terms, weights, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*shared.value, count)
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET):
                search.look(batch.slice(start, BUCKET))
        found = np.repeat(np.arange(len(search.items)), [len(d) for d in search.docs])
        columns = (found, *(np.concatenate([np.zeros(0, np.int64), *x]) for x in (search.docs, search.scores)))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return vectors.mapInArrow(run, "item long, doc_id long, score long")


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _rank_block(docs: DataFrame, items: Items, count: int) -> DataFrame:
    spark = docs.sparkSession
    counted = keep(count_terms(docs, items), "terms")
    weights, total, words = weigh_terms(counted, len(items.numbers))
    vectors = keep(impact_vectors(counted, weights, total, max(1, words)), "vectors")
    share = min(1.0, FIRST / max(1, total))
    longest = vectors.where(F.col("length") >= (vectors.agg(F.percentile_approx("length", 1 - share)).first()[0] or 0))
    least = np.zeros(len(items.ids), np.int64)
    first = _best(_search(longest, items, weights, least, count), count).groupBy("item")
    for row in first.agg(F.min("score").alias("least"), F.count("*").alias("found")).where(F.col("found") == count).collect():
        least[row["item"]] = row["least"]
    # doc_id parts the copies of a text, whose vectors are equally long
    parts = max(spark.sparkContext.defaultParallelism, total // 100_000)
    ordered = vectors.repartitionByRange(parts, F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
    ids = spark.createDataFrame(list(enumerate(items.ids)), "item long, item_id long")
    return _best(_search(ordered, items, weights, least, count), count).join(ids, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` documents with the highest scores above 0 for each item.

    ``docs`` has doc_id and text, ``items`` has item_id and text. Returns item_id, rank (from 1),
    doc_id and score; equal scores are ranked by doc_id. Of N documents with at least one term, df hold
    a given one, which weighs 1000 * ln((2N + 2) / (2df + 1)). Its impact on a document, where it occurs tf times, is
    10^9 * tf / (1000 * tf + 20 * m), with m = 50 + 50 times the document's size, in terms, over the
    mean size. The score sums weight times impact over the item's terms, once each. All divisions round down.

    Null and empty texts match nothing. Rows without a doc_id are left out; rows that share one count as
    documents of their own. Rows that share an item_id, null included, are one item. Other columns are not read.

    Items are searched in blocks of bounded size. Each block reads all documents.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.select("item_id", "text").where("text is not null")
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    ranked = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            ranked = ranked.union(_rank_block(docs, Items.read(rows), count))
    return ranked
