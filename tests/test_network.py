"""Contact-network jobs against brute-force graph walks in plain Python."""

from collections import defaultdict, deque

import pytest

from casetrace.operators import graph as G
from casetrace.sources.model import read_table
from tests.helpers import data_dir

# Made-up contacts: two components, a repeated edge, NULL keys and an associate
# number equal to a victim number (different nodes).
SMALL = [
    (1, 10, 1), (2, 10, 1), (2, 11, 1), (3, 11, 1), (3, 11, 1),
    (4, 12, 2), (5, 4, 2), (5, None, 3), (None, 12, 3), (6, None, 4),
]


def _adjacency(rows):
    adj = defaultdict(set)
    victims = {v for v, a in rows if v is not None}
    associates = {a for v, a in rows if a is not None}
    for v, a in rows:
        if v is not None and a is not None:
            adj[("v", v)].add(("a", a))
            adj[("a", a)].add(("v", v))
    return adj, victims, associates


def _contacts(spark, rows):
    return spark.createDataFrame(
        [(i, v, a) for i, (v, a, _) in enumerate(rows)], "contact_id long, victim_id long, associate_id long"
    )


def _expected_clusters(rows):
    adj, victims, associates = _adjacency(rows)
    seen, out = set(), {}
    for start in [("v", v) for v in victims] + [("a", a) for a in associates]:
        if start in seen:
            continue
        members, queue = [start], [start]
        seen.add(start)
        while queue:
            for y in adj[queue.pop()]:
                if y not in seen:
                    seen.add(y)
                    queue.append(y)
                    members.append(y)
        vs = [m[1] for m in members if m[0] == "v"]
        for v in vs:
            out[v] = (v, min(vs), len(vs), len(members) - len(vs))
    return set(out.values())


def _expected_hops(rows, source, max_hops):
    adj, victims, _ = _adjacency(rows)
    if source not in victims:
        return set()
    dist, queue = {("v", source): 0}, deque([("v", source)])
    while queue:
        x = queue.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    return {(k[1], d // 2) for k, d in dist.items() if k[0] == "v" and d // 2 <= max_hops}


def _expected_pagerank(rows, damping=0.85):
    adj, victims, associates = _adjacency(rows)
    nodes = [("v", v) for v in victims] + [("a", a) for a in associates]
    n = len(nodes)
    score = {x: 1.0 / n for x in nodes}
    for _ in range(2000):
        new = {x: (1 - damping) / n + damping * sum(score[y] / len(adj[y]) for y in adj[x]) for x in nodes}
        if max(abs(new[x] - score[x]) for x in nodes) < 1e-15:
            return new
        score = new
    return score


def test_small_graph(spark):
    rows = [(v, a) for v, a, _ in SMALL]
    contacts = _contacts(spark, SMALL)
    assert {tuple(r) for r in G.contact_clusters(contacts).collect()} == _expected_clusters(rows)
    assert {tuple(r) for r in G.exposure_hops(contacts, 1, 3).collect()} == _expected_hops(rows, 1, 3)
    assert G.exposure_hops(contacts, 99, 3).count() == 0
    expected = _expected_pagerank(rows)
    got = {(r.node_kind[0], r.node_id): r.score for r in G.contact_pagerank(contacts).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) for k in expected) < 1e-9


@pytest.mark.parametrize("dataset", ["sf0.001"])
def test_real_contacts(spark, dataset):
    contacts = read_table(spark, data_dir(dataset), "contacts")
    rows = [(r.victim_id, r.associate_id) for r in contacts.select("victim_id", "associate_id").collect()]
    assert {tuple(r) for r in G.contact_clusters(contacts).collect()} == _expected_clusters(rows)
    assert {tuple(r) for r in G.exposure_hops(contacts, 1, 3).collect()} == _expected_hops(rows, 1, 3)


def test_pagerank_of_many_copies_is_as_exact_as_of_one(spark):
    """Made-up contacts: separate copies of one small graph share its scores equally."""
    edges, copies = [(1, 1), (1, 2), (2, 2), (3, 2), (3, 3)], 400

    def scores(count):
        rows = [(v + 10 * c, a + 10 * c) for c in range(count) for v, a in edges]
        contacts = spark.createDataFrame(rows, "victim_id long, associate_id long")
        return {(r.node_kind, r.node_id): r.score for r in G.contact_pagerank(contacts, damping=0.5).collect()}

    one, many = scores(1), scores(copies)
    assert len(many) == copies * len(one)
    for (kind, node), score in many.items():
        assert abs(score * copies / one[kind, node % 10] - 1) < 1e-7


def test_pagerank_rounds_leave_the_edges_in_place(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (1, 1, 0.0), (2, 2, 0.0)], "src long, dst long, w double")
    scores = spark.createDataFrame([(1, 0.5), (2, 0.5)], "node long, s double")
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with G.stored_edges(edges) as stored:
            plan = G.next_scores(stored, scores, 0.075, 0.85)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    assert plan.count("Exchange hashpartitioning(src") == 1, plan  # the scores
    assert "Bucketed: true" in plan


def test_pagerank_takes_few_turns(spark, monkeypatch):
    """Each turn shuffles as much as the graph is large."""
    turns, one_turn = [], G.next_scores
    monkeypatch.setattr(G, "next_scores", lambda *given: turns.append(1) or one_turn(*given))
    G.contact_pagerank(_contacts(spark, SMALL))
    assert 0 < len(turns) < 60
