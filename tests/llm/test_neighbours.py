import numpy as np
import pytest

from casetrace.llm.neighbours import nearest_neighbours
from casetrace.llm.queries import nearest_vectors
from tests.helpers import data_dir

SCHEMA = "vec_id long, embedding array<float>, score string, list string"


def test_recall_and_exact_scores(spark):
    made = np.random.default_rng(5)
    centres = made.normal(size=(30, 16))
    vectors = centres[made.integers(0, 30, 3000)] + made.normal(size=(3000, 16)) * 0.6
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist(), "clash", "clash") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None, *[0.0] * 14], [float("inf"), *[0.0] * 15]]
    table = spark.createDataFrame([*rows, *((10_000 + 20 * i, v, "", "") for i, v in enumerate(odd))], SCHEMA)
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), sample=1500).collect()
    exact = vectors.astype(np.float64)
    hits = 0
    for query in range(0, 3000, 20):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        scores = exact @ exact[query]
        scores[query] = -2
        assert np.allclose([r.score for r in mine], scores[[r.vec_id for r in mine]], atol=1e-12)
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(3000), -scores.round(12)))[:20].tolist()))
    assert hits / (150 * 20) > 0.9
    assert all(r.query_id < 10_000 and r.vec_id < 10_000 for r in found)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "", ""), (0, [1.0, 0.0], "", ""), (1, [0.0, 1.0], "", "")], SCHEMA)
    found = nearest_neighbours(few, few.where("vec_id = 0")).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(0, 1, 1, 0.0)]
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def recall(found, ids, vectors, queries, count=20):
    """The share of true neighbours found; any of several equally near ones will do."""
    hits = total = 0
    scores_of = {}
    for row in found:
        scores_of.setdefault(row.query_id, []).append(row.score)
    for query in queries:
        scores = vectors[ids != ids[query]] @ vectors[query]
        least = np.sort(scores)[-count:][0]
        hits += sum(s >= least - 1e-9 * max(1, abs(least)) for s in scores_of[ids[query]])
        total += min(count, len(scores))
    return hits / total


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_recall_on_tables(spark, dataset):
    rows = spark.read.parquet(f"{data_dir(dataset)}/embeddings.parquet").collect()
    rows = [r for r in rows if r.embedding and any(r.embedding) and all(x is not None and np.isfinite(x) for x in r.embedding)]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    found = nearest_vectors(spark, data_dir(dataset)).collect()
    assert recall(found, ids, vectors, np.flatnonzero(ids % 20 == 0)) >= 0.95


def test_recall_with_vectors_of_varying_length(spark):
    made = np.random.default_rng(11)
    centres = made.normal(size=(60, 12))
    vectors = (centres[made.integers(0, 60, 6000)] + made.normal(size=(6000, 12)) * 0.3) * made.lognormal(0, 0.5, (6000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())] * 60 + [(None, vectors[7].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    assert all(len({r.vec_id for r in found if r.query_id == q}) == 20 for q in (0, 20, 40))
    assert recall(found, np.arange(6000), vectors, range(0, 6000, 20)) >= 0.95
