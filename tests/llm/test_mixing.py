import random
from collections import defaultdict

import pytest

from casetrace.llm.mixing import mix_sources, source_targets, training_order

SCHEDULE = "source string, until double, weight double"


def test_targets_share_out_what_a_small_source_cannot_take(spark):
    sources = spark.createDataFrame([("a", 1000, 1.0), ("b", 100, 5.0), ("c", 900, 2.0), ("d", 50, None)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in source_targets(sources).collect()}
    assert found == pytest.approx({"a": 1750 / 3, "b": 300, "c": 3500 / 3, "d": 0})


def test_sources_meet_their_targets_and_their_schedule(spark, documents_of):
    made = random.Random(6)
    sources = [made.choices(["web", "books", None], [8, 2, 1])[0] for _ in range(900)]
    texts = ["w " * made.randint(0, 60) for _ in sources]
    schedule = [("web", 0.5, 0.0), ("web", 1.0, 2.0), ("books", 1.0, 2.0), (None, 0.25, 4.0), (None, 1.0, 0.0)]
    mix = mix_sources(documents_of(texts, source=sources), spark.createDataFrame(schedule, SCHEDULE))
    found = {r.doc_id: r for r in mix.collect()}
    taken, moments = defaultdict(int), defaultdict(list)
    for i, (text, source) in enumerate(zip(texts, sources)):
        assert found[i].size == len(text.split())
        assert found[i].taken == found[i].size * len(found[i].positions) <= 3 * found[i].size
        taken[source] += found[i].taken
        moments[source] += [(p, found[i].size) for p in found[i].positions]
    for i, source in enumerate(sources):
        assert abs(taken[source] - found[i].target) <= 60
    assert sum({sources[i]: found[i].target for i in found}.values()) == pytest.approx(sum(len(t.split()) for t in texts))
    assert min(moments["web"])[0] >= 0.5 and max(moments[None])[0] <= 0.25
    early = sum(size for p, size in moments["books"] if p < 0.5)
    assert abs(early - taken["books"] / 2) <= 60
    order = [r.position for r in training_order(mix).collect()]
    assert order == sorted(order) and len(order) == sum(map(len, moments.values()))
    assert {r.doc_id: r for r in mix.collect()} == found


def test_odd_rows(spark, odd_documents, no_documents):
    schedule = spark.createDataFrame([("web", 1.0, 1.0), ("books", 1.0, None), (None, 1.0, 1.0)], SCHEDULE)
    found = mix_sources(odd_documents, schedule).collect()
    assert len(found) == 10
    assert {r.doc_id: r.size for r in found if r.doc_id} == {1: 12, 2: 0, 3: 0, 4: 0, 5: 4, 6: 60_000, 7: 1}
    assert all(r.taken == 0 for r in found if r.doc_id in (4, 5, 6))
    assert mix_sources(no_documents, schedule).count() == 0
    assert all(r.taken == 0 for r in mix_sources(odd_documents, schedule.limit(0)).collect())


def test_documents_come_in_the_order_of_training(spark, documents_of):
    docs = documents_of(["w " * (i % 7) for i in range(200)], source=["web", "books"] * 100)
    schedule = spark.createDataFrame([("web", 0.5, 0.0), ("web", 1.0, 1.0), ("books", 0.5, 3.0), ("books", 1.0, 0.0)], SCHEDULE)
    first = [r.positions[0] if r.positions else 2.0 for r in mix_sources(docs, schedule).collect()]
    assert first == sorted(first) and first[0] < 0.5 < first[-1]
