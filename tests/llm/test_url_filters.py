from datetime import datetime as at

from casetrace.llm.url_filters import filter_captures, validity_intervals

CHANGES = "list string, domain string, changed_at timestamp, listed boolean"
CAPTURES = "page_id long, url string, fetched_at timestamp, domain string, lists string"


def changes(spark):
    return spark.createDataFrame(
        [
            ("spam", "Shop.example", at(2024, 1, 10), True),
            ("spam", "shop.example", at(2024, 1, 15), True),  # already listed
            ("spam", "shop.example", at(2024, 2, 1), False),
            ("spam", "shop.example", at(2024, 3, 1), True),
            ("fraud", "pay.shop.example", at(2024, 1, 20), True),
            ("fraud", "gone.example", at(2024, 1, 1), False),  # never added
            ("fraud", None, at(2024, 1, 1), True),
            (None, "shop.example", at(2024, 1, 1), True),
        ],
        CHANGES,
    )


def test_changes_become_intervals(spark):
    found = {tuple(r) for r in validity_intervals(changes(spark)).collect()}
    assert found == {
        ("spam", "shop.example", at(2024, 1, 10), at(2024, 2, 1)),
        ("spam", "shop.example", at(2024, 3, 1), None),
        ("fraud", "pay.shop.example", at(2024, 1, 20), None),
    }


def test_captures_are_judged_at_their_fetch_time(spark):
    rows = [
        (1, "http://shop.example/a", at(2024, 1, 9), []),
        (2, "http://shop.example/a", at(2024, 1, 10), ["spam"]),
        (3, "HTTPS://user@PAY.Shop.example.:8080?x", at(2024, 1, 31), ["fraud", "spam"]),
        (4, "http://shop.example/a", at(2024, 2, 1), []),
        (5, "http://pay.shop.example", at(2024, 2, 1), ["fraud"]),
        (6, "http://notshop.example", at(2024, 1, 12), []),
        (7, None, at(2024, 1, 12), []),
        (8, "shop.example", at(2024, 1, 12), []),
        (9, "http://shop.example/", None, []),
        (None, "http://a.b.shop.example/", at(2025, 1, 1), ["spam"]),
        (11, "http://" + "shop.example." * 10_000, at(2024, 1, 12), []),
    ]
    captures = spark.createDataFrame([(*r[:3], "clash", "clash") for r in [*rows, rows[1]]], CAPTURES)
    found = filter_captures(captures, changes(spark)).collect()
    assert len(found) == len(rows) + 1
    assert {r.page_id: r.lists for r in found} == {r[0]: r[3] for r in rows}
    assert all(r.blocked == bool(r.lists) for r in found)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], CAPTURES)
    assert filter_captures(nothing, changes(spark)).count() == 0
    one = spark.createDataFrame([(1, "http://shop.example", at(2024, 1, 12), "", "")], CAPTURES)
    assert [r.blocked for r in filter_captures(one, spark.createDataFrame([], CHANGES)).collect()] == [False]
