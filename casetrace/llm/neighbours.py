"""Approximate nearest neighbours over balanced posting lists.

Every vector is filed under its nearest centroid, and vectors near a border also under the other
centroids that are about as near. A query finds the nearest centroids by walking a graph that links
each centroid with those around it, and reads only the lists whose centroid is not much farther away
than the nearest one. How much farther is measured: a sample of queries is answered exactly, and the
lists that hold those answers set the limit. Long lists are split, so that no task gets more than a
bounded part.

One more component gives all vectors the same length, so that the nearest one to a query is the one with
the largest inner product.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrace.llm.tables import keep

#: Vectors and queries that meet in one task at most, on average.
VECTORS, QUERIES = 4096, 1024


@dataclass
class CentroidGraph:
    """Centroids and, for each, the numbers of the centroids to go on to."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 16, seed: int = 0) -> CentroidGraph:
        """Link each centroid with its nearest ones and, against dead ends, with some random ones."""
        near = np.stack([np.argsort(((centroids - c) ** 2).sum(axis=1), kind="stable")[1 : degree + 1] for c in centroids])
        far = np.random.default_rng(seed).integers(0, len(centroids), (len(centroids), 4))
        return cls(centroids, np.concatenate([near, far], axis=1))

    def nearest(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of about the ``count`` nearest centroids, nearest first.

        All vectors walk at once: each keeps its best ``count`` centroids so far and looks at the
        neighbours of the best one not yet visited, until none is left.
        """
        total, rows = len(self.centroids), np.arange(len(vectors))
        count = min(count, total)
        squares = (self.centroids**2).sum(axis=1)
        distance = np.full((len(vectors), total), np.inf)
        visited = np.zeros((len(vectors), total), bool)
        entry = np.linspace(0, total - 1, min(total, 8)).astype(int)
        norms = (vectors**2).sum(axis=1)

        def look(of: np.ndarray, at: np.ndarray) -> None:
            products = np.einsum("nd,nkd->nk", vectors[of], self.centroids[at])
            distance[of[:, None], at] = np.maximum(norms[of, None] - 2 * products + squares[at], 0)

        look(rows, np.broadcast_to(entry, (len(vectors), len(entry))))
        while len(rows):
            bound = np.partition(distance[rows], count - 1, axis=1)[:, count - 1]
            open_ = np.where(visited[rows], np.inf, distance[rows])
            best = open_.argmin(axis=1)
            value = open_[np.arange(len(rows)), best]
            going = (value <= bound) & np.isfinite(value)
            rows, best = rows[going], best[going]
            visited[rows, best] = True
            if len(rows):
                look(rows, self.links[best])
        order = np.argsort(distance, axis=1, kind="stable")[:, :count]
        return order, np.sqrt(np.take_along_axis(distance, order, axis=1))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of the rows that have both; the vector isn't zero and holds only finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"])


def lift(vectors: np.ndarray, length: float, asks: bool) -> np.ndarray:
    """Bring vectors to one length: with one more component, or, for queries, by stretching them."""
    squares = (vectors**2).sum(axis=1)
    if asks:
        return np.column_stack([vectors * (length / np.sqrt(squares))[:, None], np.zeros(len(vectors))])
    return np.column_stack([vectors, np.sqrt(np.maximum(length**2 - squares, 0))])


def _sample(vectors: DataFrame, size: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of about ``size`` of ``total`` rows, chosen by a hash of their ids."""
    share = size / max(1, total)
    rows = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).orderBy("vec_id").toPandas()
    return rows["vec_id"].to_numpy(np.int64), np.stack([np.asarray(v, np.float64) for v in rows["vector"]]) if len(rows) else np.zeros((0, 1))


def fit_centroids(points: np.ndarray, lists: int, rounds: int = 12, seed: int = 0) -> CentroidGraph:
    """Balanced k-means. After each round, centroids with very few points move next to those with the most."""
    random = np.random.default_rng(seed)
    centroids = points[random.permutation(len(points))[:lists]].copy()
    for _ in range(rounds):
        nearest = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
        size = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids[size > 0] = sums[size > 0] / size[size > 0, None]
        poor = np.flatnonzero(size < size.mean() / 8)
        rich = np.argsort(-size, kind="stable")[: len(poor)]
        centroids[poor[: len(rich)]] = centroids[rich] + random.normal(0, 0.01, (len(rich), points.shape[1])) * points.std()
    return CentroidGraph.build(centroids)


def _file(
    vectors: DataFrame, graph: CentroidGraph, length: float, asks: bool, most: int, ratio: float, filled: np.ndarray, least: int
) -> DataFrame:
    """One row for each vector and centroid at most ``ratio`` times as far as its nearest one.

    Farther ones follow until the lists together hold ``least`` rows; ``filled`` has the rows of each.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(graph)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                lists, distances = shared.value.nearest(lift(_stacked(part), length, asks), most)
                before = filled[lists].cumsum(axis=1) - filled[lists]
                row, place = np.nonzero((distances <= ratio * distances[:, :1] + 1e-12) | (before < least))
                columns = [pa.array(lists[row, place]), *(part[c].take(pa.array(row)) for c in ("vec_id", "vector"))]
                yield pa.RecordBatch.from_arrays(columns, ["list", "vec_id", "vector"])

    return vectors.mapInArrow(run, "list long, vec_id long, vector array<double>")


def _stacked(part: pa.RecordBatch) -> np.ndarray:
    return np.stack(part["vector"].to_numpy(zero_copy_only=False))


def exact_neighbours(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, count: int) -> DataFrame:
    """Compare a block of queries with all vectors: query_id, rank, vec_id and score of the ``count`` nearest.

    ``vectors`` is what ``usable`` returns. The block goes to every task, so keep it to some thousand rows.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, (query_ids, block) = _search(count), shared.value
        for batch in batches:
            if batch.num_rows:
                points = np.concatenate([_stacked(batch), block])
                columns = [np.append(batch["vec_id"].to_numpy(), query_ids), np.arange(len(points)) >= batch.num_rows]
                cell = pa.table([*map(pa.array, columns), pa.array(list(points))], ["vec_id", "asks", "vector"])
                yield from search(cell).to_batches()

    return _ranked(vectors.mapInArrow(run, "query_id long, vec_id long, score double"), count)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _needed_reach(
    filed: DataFrame, vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, graph: CentroidGraph, length: float, count: int, recall: float
) -> tuple[float, int]:
    """How much farther than the nearest centroid a query must look, and at how many lists at most.

    With that, the sampled queries find a share of ``recall`` of their true neighbours.
    """
    if not len(ids):
        return 1.0, 1
    lifted = lift(queries, length, True)
    away = np.sqrt(np.stack([((graph.centroids - q) ** 2).sum(axis=1) for q in lifted]))
    ratios = away / np.maximum(away.min(axis=1, keepdims=True), 1e-12)
    row = {query_id: i for i, query_id in enumerate(ids.tolist())}
    nearest: dict[tuple[int, int], float] = {}
    true = exact_neighbours(vectors, ids, queries, count).select("query_id", "vec_id")
    for found in filed.select("vec_id", "list").join(F.broadcast(true), "vec_id").collect():  # some lists for each of them
        pair = found["query_id"], found["vec_id"]
        nearest[pair] = min(nearest.get(pair, np.inf), ratios[row[pair[0]], found["list"]])
    reach = float(np.quantile(list(nearest.values()) or [1.0], recall, method="higher")) * (1 + 1e-9)
    return reach, int(min(len(graph.centroids), 2 * (ratios <= reach).sum(axis=1).max()))


def _search(count: int) -> Callable[[pa.Table], pa.Table]:
    """Compare the queries of a cell with its vectors, by inner product in double precision."""

    def search(cell: pa.Table) -> pa.Table:
        ids = cell["vec_id"].to_numpy()
        asks = cell["asks"].to_numpy(zero_copy_only=False)
        points = np.stack(cell["vector"].to_numpy())
        queries, vectors, found = points[asks], points[~asks], ids[~asks]
        out: list[tuple] = []
        for query, query_id in zip(queries, ids[asks], strict=True) if len(vectors) else ():
            rough = vectors @ query
            rough[found == query_id] = -np.inf
            if len(rough) > count:
                least = np.partition(rough, -count)[-count]
                near = np.flatnonzero(rough >= least - 1e-9 * max(1.0, abs(least)))
            else:
                near = np.arange(len(rough))
            near = near[found[near] != query_id]
            scores = (vectors[near] * query).sum(axis=1)  # equal vectors get equal scores
            best = np.lexsort((found[near], -scores))[:count]
            out += zip([query_id] * len(best), found[near][best].tolist(), scores[best].tolist(), strict=True)
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    recall: float = 0.97,
    lists: int = 64,
    sample: int = 20_000,
    copies: int = 4,
    border: float = 1.05,
    trials: int = 256,
) -> DataFrame:
    """Find for each query the ``count`` vectors with the largest inner product.

    Both inputs have vec_id and embedding (array of numbers, all of one length). Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id. A vector never finds itself,
    that is, its own vec_id. Rows without a vec_id take no part, nor do vectors that are null, zero or
    hold null or non-finite components. Rows that repeat a vec_id count once. Other columns are not read.

    The index is fitted on ``sample`` vectors and holds all, in ``lists`` lists. A vector is filed in up to ``copies`` lists whose centroids are at most ``border`` times as far as the nearest.
    About ``trials`` queries are compared with all vectors; how far the others look is set so that these
    find a share of ``recall`` of their neighbours. More lists make narrower searches where vectors cluster;
    those that hardly do need most lists read, and then each query is copied to more of them.
    With a ``recall`` of 1 and as many ``trials`` as queries, none of their neighbours is missed.
    """
    vectors, queries = keep(usable(vectors), "vectors"), keep(usable(queries), "asked")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total, longest = vectors.agg(F.count("*"), F.coalesce(F.max(squares), F.lit(1.0))).first()
    length = math.sqrt(longest)
    points = _sample(vectors, sample, total)[1]
    few = max(1, min(lists, len(points) // 16))
    graph = fit_centroids(lift(points, length, False) if len(points) else np.zeros((1, 2)), few)
    filled = np.zeros(len(graph.centroids), np.int64)
    filed = keep(_file(vectors, graph, length, False, copies, border, filled, 0).withColumn("asks", F.lit(False)), "postings")
    for row in filed.groupBy("list").count().collect():
        filled[row["list"]] = row["count"]
    tried = _sample(queries, trials, queries.count())
    reach, probes = _needed_reach(filed, vectors, *tried, graph, length, count, recall)
    enough = (count + 1) * copies  # rows that hold count vectors besides the query, if each has all its copies
    asked = keep(_file(queries, graph, length, True, probes, reach, filled, enough).withColumn("asks", F.lit(True)), "queries")
    rows = filed.union(asked)
    sizes = rows.groupBy("list").agg(
        F.ceil(F.count_if(~F.col("asks")) / VECTORS).alias("shelves"), F.ceil(F.count_if("asks") / QUERIES).alias("desks")
    )
    # a list's vectors are dealt to shelves and its queries to desks; each shelf meets each desk
    rows = rows.join(sizes.where("shelves > 0 and desks > 0"), "list")
    shelf = F.pmod(F.xxhash64("vec_id"), F.col("shelves"))
    desk = F.pmod(F.xxhash64("vec_id"), F.col("desks"))
    shelves, desks = (F.sequence(F.lit(0).cast("long"), F.col(n) - 1) for n in ("shelves", "desks"))
    cells = F.when(
        F.col("asks"), F.transform(shelves, lambda s: F.struct(s.alias("shelf"), desk.alias("desk")))
    ).otherwise(F.transform(desks, lambda d: F.struct(shelf.alias("shelf"), d.alias("desk"))))
    found = (
        rows.select("list", "vec_id", "vector", "asks", F.explode(cells).alias("cell"))
        .groupBy("list", "cell")
        .applyInArrow(_search(count), "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return _ranked(found, count)
