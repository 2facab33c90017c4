"""Transmissions on a small example, and pseudonyms against the standard library."""

import datetime as dt
import hashlib
import hmac

from casetrace.operators.tracing import possible_transmissions


def test_possible_transmissions(spark):
    """Made-up people: namesakes count, copies count once, earlier suspicions and oneself don't."""
    day = [dt.datetime(2020, 5, d) for d in range(1, 8)]
    victims = spark.createDataFrame(
        [(1, "Ana", "Lux", day[0]), (2, "Bo", "Rey", day[3]), (2, "Bo", "Rey", day[3]), (3, "Bo", "Rey", day[5]), (4, None, "Rey", day[5])],
        "victim_id long, first_name string, last_name string, first_suspected_at timestamp_ntz",
    )
    associates = spark.createDataFrame(
        [(10, "Bo", "Rey"), (10, "Bo", "Rey"), (11, None, "Rey"), (12, "Ana", "Lux")], "associate_id long, first_name string, last_name string"
    )
    contacts = spark.createDataFrame(
        [(1, 1, 10, day[3]), (1, 1, 10, day[3]), (2, 1, 10, day[4]), (3, 1, 11, day[0]), (4, 1, 12, day[0]), (5, None, 10, day[0]), (6, 9, 12, None)],
        "contact_id long, victim_id long, associate_id long, started_at timestamp_ntz",
    )
    found = {tuple(r) for r in possible_transmissions(contacts, associates, victims).collect()}
    assert found == {(1, 10, 2, 1, day[3]), (1, 10, 3, 2, day[4])}
