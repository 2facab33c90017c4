"""Meetings, exposure in time order, misspelled names and histories, against plain searches and small examples."""

import datetime as dt
import random

from casetrace.operators.graph import earliest_exposure
from casetrace.operators.tracing import overlap_exposure
from casetrace.sources.model import read_table
from tests.helpers import data_dir

START = dt.datetime(2020, 5, 1)


def plain_exposure(contacts, start):
    """Pass on the infection along every contact until nothing changes."""
    at, changed = {("victim", 1): start} if start else {}, True
    while changed:
        changed = False
        for victim, associate, begins, ends in contacts:
            ends = ends or begins
            if None in (victim, associate, begins) or ends < begins:
                continue
            pair = ("victim", victim), ("associate", associate)
            for one, other in (pair, pair[::-1]):
                if one in at and at[one] <= ends and max(begins, at[one]) < at.get(other, dt.datetime.max):
                    at[other], changed = max(begins, at[one]), True
    return {(kind, key, time) for (kind, key), time in at.items()}


def test_earliest_exposure_matches_a_plain_search(spark):
    folder = data_dir("odd")
    contacts, victims = read_table(spark, folder, "contacts"), read_table(spark, folder, "victims")
    rows = [tuple(r) for r in contacts.select("victim_id", "associate_id", "started_at", "ended_at").collect()]
    start = victims.where("victim_id = 1").first()["first_suspected_at"]
    found = [tuple(r) for r in earliest_exposure(contacts, victims).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_exposure(rows, start)


def test_earlier_but_longer_chains_win(spark):
    """Victim 3 is met late by the first associate, and early by a chain over victim 2."""
    hour = [START + dt.timedelta(hours=h) for h in range(12)]
    rows = [(1, 1, hour[1], hour[2]), (3, 1, hour[9], None), (2, 1, hour[3], hour[4]), (2, 2, hour[2], hour[5]), (3, 2, hour[4], hour[6])]
    rows += [(4, 2, hour[0], hour[2]), (5, 2, hour[8], hour[7]), (None, 1, hour[3], None), (1, 1, hour[1], hour[2])]
    contacts = spark.createDataFrame(rows, "victim_id long, associate_id long, started_at timestamp_ntz, ended_at timestamp_ntz")
    victims = spark.createDataFrame([(1, hour[0]), (7, None)], "victim_id long, first_suspected_at timestamp_ntz")
    found = {tuple(r) for r in earliest_exposure(contacts, victims).collect()}
    assert found == plain_exposure(rows, hour[0]) and ("victim", 3, hour[4]) in found and ("victim", 4, hour[0]) not in found
    assert earliest_exposure(contacts, victims, source=7).count() == 0
    alone = earliest_exposure(contacts.limit(0), victims).collect()
    assert [tuple(r) for r in alone] == [("victim", 1, hour[0])]


def test_meetings_match_all_pairs(spark):
    made = random.Random(6)
    at = lambda quarter: START + dt.timedelta(minutes=15 * quarter)
    visits = [(made.randint(1, 3), made.randint(1, 12), at(a := made.randint(0, 250)), at(a + made.choice([-1, 0, 1, 3, 120]))) for _ in range(300)]
    died = {v: at(made.randint(0, 250)) for v in range(1, 13, 3)}
    expected = {}
    for place, victim, begins, ends in visits:
        day = begins.replace(hour=0, minute=0)
        while day <= ends and begins <= ends:
            last = min(ends, day + dt.timedelta(days=1, microseconds=-1))
            expected.setdefault((place, day.date()), []).append((victim, max(begins, day), last, died.get(victim, START) > begins))
            day += dt.timedelta(days=1)
    expected = {
        (place, None, day, len({v for v, *_, source in stays if source}), len({
            v for v, a, b, _ in stays for w, c, d, source in stays if source and v != w and a <= d and c <= b
        }))
        for (place, day), stays in expected.items()
        if any(source for *_, source in stays)
    }
    table = spark.createDataFrame(
        visits + visits[:9] + [(1, None, at(1), at(2)), (None, 1, at(1), at(2)), (1, 2, None, at(2))],
        "location_id long, victim_id long, arrived_at timestamp_ntz, departed_at timestamp_ntz",
    )
    victims = spark.createDataFrame([*died.items(), (2, None)], "victim_id long, died_at timestamp_ntz")
    locations = spark.createDataFrame([(9, "elsewhere")], "location_id long, location_address string")
    assert {tuple(r) for r in overlap_exposure(table, victims, locations).collect()} == expected


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]
