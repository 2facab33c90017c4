from itertools import permutations

import pytest

from casetrace.llm.filter_audit import audit_filters, failed_rules
from casetrace.llm.queries import FILTER_INTERACTIONS_SQL, filter_interactions
from tests.helpers import assert_same_rows, data_dir


def plain_audit(docs, failing, names):
    """Apply the filters one by one, in every order."""
    rows, shapley = {}, {}
    for part in {p for p, *_ in docs.values()}:
        for order in permutations(names):
            left = {d for d, (p, *_) in docs.items() if p == part}
            everyone = set(left)
            for step, name in enumerate(order, 1):
                fails = {d for d in everyone if name in failing[d]}
                gone, left = left & fails, left - fails
                only = sum(failing[d] == {name} for d in fails)
                lost = [sum(docs[d][i] for d in gone) for i in (1, 2)]
                rows[part, "".join(order), step] = [len(left), len(gone), len(fails - gone), only, *lost]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_matches_filtering_in_every_order(spark):
    names = "XYZ"
    docs = {i: (["a", None, "b"][i % 3], i % 4 == 0, i % 5 == 0) for i in range(60)}
    failing = {i: {n for n, step in zip(names, (2, 3, 7), strict=True) if i % step == 0 and i % 3 != 2} for i in docs}
    rows = [(i, *d) for i, d in docs.items()] + [(0, *docs[0]), (None, "a", True, True)]
    table = spark.createDataFrame(rows, "doc_id long, part string, good boolean, toxic boolean")
    fails = [(i, n) for i, f in failing.items() for n in f] + [(0, "X"), (999, "X"), (None, "Y")]
    found = audit_filters(table, spark.createDataFrame(fails, "doc_id long, filter string"), names).collect()
    assert len(found) == 3 * 6 * 3
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_audit(docs, failing, names)


def test_rules_at_their_limits(documents_of):
    distinct = " ".join(f"w{i}" for i in range(200))
    texts = [
        distinct,
        distinct.rsplit(" ", 1)[0],
        " ".join(f"v{i}\n v{i}" for i in range(100)),
        " ".join(["u0"] + [f"u{i} u{i}" for i in range(100)]),
        "".join("A" if i < 30 else "b " [i % 2] for i in range(1000)),
        "".join("A" if i < 31 else "b " [i % 2] for i in range(1000)),
        distinct + " 5%",
        distinct,
        None,
        "",
    ]
    failed = {}
    for row in failed_rules(documents_of(texts)).collect():
        failed[row.doc_id] = failed.get(row.doc_id, "") + row["filter"]
    failed = {i: "".join(sorted(f)) for i, f in failed.items()}
    assert failed == {1: "A", 3: "B", 4: "B", 5: "BC", 6: "D", 7: "E", 8: "A", 9: "AE"}


def test_odd_rows(odd_documents, no_documents, spark):
    fails = sorted(map(tuple, failed_rules(odd_documents).distinct().collect()))
    assert [f for i, f in fails if i == 1] == ["A"] and [f for i, f in fails if i == 6] == ["B"]
    assert {i for i, _ in fails} == {1, 2, 3, 4, 5, 6, 7}
    none = no_documents.selectExpr("doc_id", "lang as part", "true as good", "true as toxic")
    assert audit_filters(none, failed_rules(no_documents)).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_filter_interactions_match_sql(spark, dataset):
    folder = data_dir(dataset)
    assert_same_rows(filter_interactions(spark, folder), FILTER_INTERACTIONS_SQL, folder)
