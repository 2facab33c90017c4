"""Warnings and alarms are the same however rows arrive, and survive restarts. All rows are made up."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from casetrace.plans import streams
from casetrace.schema import MODEL_SCHEMAS
from tests.helpers import assert_same_rows, data_dir

DAY = datetime(2020, 5, 1)


def _add(spark, folder, table, rows):
    spark.createDataFrame(rows, MODEL_SCHEMAS[table.removeprefix("crowd_")]).coalesce(1).write.mode("append").parquet(
        f"{folder}/{table}.parquet"
    )


def _visits(victims, arrived, departed, location=1):
    return [(v, location, v, DAY + timedelta(hours=arrived), DAY + timedelta(hours=departed)) for v in victims]


def _gatherings(df):
    hour = timedelta(hours=1)
    return sorted((r[0], (r[1] - DAY) / hour, (r[2] - DAY) / hour, r[3]) for r in df.collect())


def test_gatherings_grow_and_join_as_visits_arrive(spark, tmp_path):
    folder, sink, checkpoint = (str(tmp_path / name) for name in ("in", "sink", "checkpoint"))

    def alarms():
        return _gatherings(streams.stream_gathering_alarms(spark, folder, sink, checkpoint, at_least=3))

    # two parts of an evening, and three who only meet at the moment when two leave
    _add(spark, folder, "visits", _visits([1, 2, 3], 18, 20) + _visits([4, 5, 6], 22, 30) + _visits([1, 2], 1, 2, location=2))
    _add(spark, folder, "crowd_visits", _visits([3], 2, 3, location=2) + [(9, 1, None, DAY, DAY), (9, 1, 9, DAY, None)])
    first = [(1, 18.0, 20.0, 3), (1, 22.0, 30.0, 3), (2, 2.0, 2.0, 3)]
    assert alarms() == first
    assert alarms() == first
    # late visits fill the gap; one victim's overlapping visits and repeated rows count once
    _add(spark, folder, "crowd_visits", _visits([1, 2, 3], 19, 23) + _visits([1, 1], 22, 23))
    assert alarms() == [(1, 18.0, 30.0, 6), (2, 2.0, 2.0, 3)]


def test_associates_are_warned_once_whichever_row_comes_first(spark, tmp_path):
    folder, sink, checkpoint = (str(tmp_path / name) for name in ("in", "sink", "checkpoint"))

    def victim(key, ill):
        return (key, "Ana", "Ruiz", None, ill, None, None, None)

    def contact(victim_id, associate_id, day):
        return (1, victim_id, associate_id, DAY + timedelta(days=day), None, None, None)

    def warnings():
        return sorted(tuple(r) for r in streams.stream_associates_to_notify(spark, folder, sink, checkpoint).collect())

    _add(spark, folder, "associates", [(7, "Eva", "Gil"), (7, "Eva", "Gil")])
    _add(spark, folder, "victims", [victim(1, DAY), victim(3, None)])
    _add(spark, folder, "contacts", [contact(1, 7, -2), contact(1, 7, 3), contact(1, 8, 15), contact(2, 8, 14), contact(3, 7, 0)])
    assert warnings() == [(1, 7, "Eva", "Gil")]
    # the second victim arrives after the contact, the first one's other contact after the warning
    _add(spark, folder, "victims", [victim(2, DAY), victim(1, DAY)])
    _add(spark, folder, "contacts", [contact(1, 7, 4), contact(None, 7, 0), contact(1, None, 0)])
    expected = [(1, 7, "Eva", "Gil"), (2, 8, None, None)]
    assert warnings() == expected
    assert warnings() == expected


def test_gatherings_in_several_batches_match_sql(spark, tmp_path):
    source, folder = data_dir("odd"), tmp_path / "in"
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    tables = {t: spark.read.parquet(f"{source}/{t}.parquet") for t in ("visits", "crowd_visits")}
    for part in range(3):
        for name, rows in tables.items():
            rows.where(F.pmod(F.xxhash64("*"), F.lit(3)) == part).write.mode("append").parquet(f"{folder}/{name}.parquet")
        got = streams.stream_gathering_alarms(spark, str(folder), sink, checkpoint)
    assert_same_rows(got, streams.STREAM_GATHERING_ALARMS_SQL, source)
