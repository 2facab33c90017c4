import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from casetrace.llm import ranking
from casetrace.llm.queries import RANKED_DOCUMENTS_SQL, ranked_documents
from tests.helpers import assert_same_rows, data_dir


def plain_terms(text):
    text = re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain_ranking(docs, items, count):
    """Score every document for every item."""
    found = [(i, Counter(plain_terms(t))) for i, t in docs]
    found = [(i, c, sum(c.values())) for i, c in found if c]
    total, words = len(found), sum(n for *_, n in found)
    holders = Counter(t for _, c, _ in found for t in c)
    ranked = set()
    for item, text in items:
        scores = []
        for doc, counts, n in found:
            m, score = 50 + 50 * n * total // words, 0
            for term in set(plain_terms(text)) & set(counts):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 20 * m))
            scores += [(-score, doc)] if score else []
        ranked |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:count], 1)}
    return ranked


def test_terms_of_odd_texts():
    made = random.Random(2)
    for _ in range(2000):
        text = "".join(made.choices("aZ09 éÄ٣\t\n.-_'@[{\x7f\x00\x1f 😀", k=made.randint(0, 12)))
        assert [t.decode() for t in ranking.terms(text)] == plain_terms(text), text


def test_ranking_matches_scoring_every_document(documents_of, spark, monkeypatch):
    monkeypatch.setattr(ranking, "FIRST", 30)
    made = random.Random(3)
    words = [f"w{int(made.paretovariate(0.7)) % 300}" for _ in range(5000)]
    texts = [" ".join(made.choices(words, k=made.randint(1, 60))) for _ in range(400)]
    texts += [texts[7]] * 40 + [None, "", "...", "w1 " * 30_000]
    items = [(i, " ".join(made.choices(words, k=made.randint(1, 20)))) for i in range(25)] + [(None, texts[7]), (99, "nowhere")]
    found = ranking.rank_documents(documents_of(texts), spark.createDataFrame(items, "item_id long, text string"), count=10)
    assert set(map(tuple, found.collect())) == plain_ranking(list(enumerate(texts)), items, 10)


def test_bounds_spare_most_documents():
    """A search that knows good scores already only scores documents that could beat them."""
    made = np.random.default_rng(1)
    weights, item = made.integers(100, 9000, 500), np.arange(10)
    rows = [np.sort(made.choice(500, 20, replace=False)) for _ in range(2000)] + [np.arange(10)] * 5
    impacts = [made.integers(1, 300_000, len(r)) for r in rows[:2000]] + [np.full(10, 300_000)] * 5
    lengths = [math.sqrt((weights[r] * x.astype(float) ** 2).sum()) for r, x in zip(rows, impacts, strict=True)]
    order = np.argsort(lengths)[::-1]
    bucket = pa.RecordBatch.from_pylist(
        [{"doc_id": int(i), "terms": rows[i].tolist(), "impacts": impacts[i].tolist(), "length": lengths[i]} for i in order]
    )
    scored = []

    class Counting(ranking.Search):
        def _score(self, i, near, *rest):
            scored.extend(near)
            super()._score(i, near, *rest)

    best = int(weights[item].sum()) * 300_000
    search = Counting([item], weights, np.array([best]), 5)
    search.look(bucket)
    assert sorted(search.docs[0]) == list(range(2000, 2005)) and len(scored) < 50


def test_odd_rows(odd_documents, no_documents, spark):
    items = spark.createDataFrame([(1, "The river"), (1, "der Wald"), (2, None), (3, "xyz")], "item_id long, text string")
    found = ranking.rank_documents(odd_documents, items).collect()
    assert sorted((r.item_id, r.rank, r.doc_id) for r in found) == [(1, 1, 1), (1, 2, 1)]
    assert ranking.rank_documents(no_documents, items).count() == 0
    assert ranking.rank_documents(odd_documents, items.limit(0)).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_ranked_documents_match_sql(spark, dataset):
    assert_same_rows(ranked_documents(spark, data_dir(dataset)), RANKED_DOCUMENTS_SQL, data_dir(dataset))
