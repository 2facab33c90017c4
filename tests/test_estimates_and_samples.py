"""Approximate jobs stay within their error bounds; samples are sub-multisets of the input."""

import math

from pyspark.sql import functions as F

from casetrace.operators import estimates as E
from casetrace.operators import profiles as P
from casetrace.operators import risk as K
from casetrace.plans import profiles as plans
from casetrace.sources.model import read_table
from tests.helpers import data_dir


def _within(pairs):
    errors = [abs(est - exact) / exact if exact else float(est != 0) for est, exact in pairs]
    return max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_estimates(spark):
    folder = data_dir("sf0.01")
    victims, contacts = read_table(spark, folder, "victims"), read_table(spark, folder, "contacts")
    dead = victims.filter("status = 'Muerte' OR died_at IS NOT NULL")
    exact = (
        contacts.join(dead, "victim_id").groupBy("first_name", "last_name", "address")
        .agg(F.count_distinct("associate_id").alias("exact"))
    )
    est = E.approx_deceased_associate_counts(victims, contacts)
    joined = est.join(exact, [est[c].eqNullSafe(exact[c]) for c in ("first_name", "last_name", "address")], "full")
    rows = joined.select("associates_estimate", "exact").collect()
    assert all(r.associates_estimate is not None and r.exact is not None for r in rows)
    assert _within([(r.associates_estimate, r.exact) for r in rows])
    visits, locations = read_table(spark, folder, "visits"), read_table(spark, folder, "locations")
    exact = visits.join(locations, "location_id").groupBy("location_id").agg(F.count_distinct("victim_id").alias("exact"))
    est = E.approx_distinct_victims_per_location(visits, locations)
    rows = est.join(exact, "location_id", "full").collect()
    assert _within([(r.victims_estimate, r.exact) for r in rows])


def test_quantiles_are_rank_bounded(spark):
    folder = data_dir("sf0.01")
    result = plans.approx_effectiveness_quantiles(spark, folder).collect()
    apps = read_table(spark, folder, "applications").join(read_table(spark, folder, "treatments"), "treatment_id")
    values = {}
    for r in apps.filter(F.col("effectiveness").isNotNull()).select("treatment_name", "effectiveness").collect():
        values.setdefault(r.treatment_name, []).append(r.effectiveness)
    assert {r.treatment_name for r in result} == set(values)
    for r in result:
        vals = values[r.treatment_name]
        n = len(vals)
        assert r.n == n
        for q, x in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert x in vals
            assert sum(v < x for v in vals) <= (q + 0.01) * n
            assert sum(v <= x for v in vals) >= (q - 0.01) * n


def test_sample_is_bounded_and_repeatable(spark):
    victims = read_table(spark, data_dir("sf0.1"), "victims")
    n = victims.count()
    first = P.sample_rows(victims, 0.01, seed=7)
    second = P.sample_rows(victims.repartition(7, "address"), 0.01, seed=7)
    got = first.count()
    assert abs(got - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert first.exceptAll(victims).count() == 0
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_risk_model_learns_planted_signal(spark):
    # Made-up victims: the deceased ones have many admissions and poor treatment outcomes.
    victims, admissions, applications = [], [], []
    for v in range(1, 401):
        dead = v % 3 == 0
        victims.append((v, f"N{v}", f"L{v}", "Muerte" if dead else "Recuperado"))
        for h in range(4 if dead else 1):
            admissions.append((len(admissions) + 1, h + 1, v))
        applications.append((len(applications) + 1, 1, v, 2 if dead else 8))
    v_df = spark.createDataFrame(victims, "victim_id long, first_name string, last_name string, status string").withColumn(
        "died_at", F.lit(None).cast("timestamp_ntz")
    )
    a_df = spark.createDataFrame(admissions, "admission_id long, hospital_id long, victim_id long")
    p_df = spark.createDataFrame(applications, "application_id long, treatment_id long, victim_id long, effectiveness long")
    t_df = spark.createDataFrame([(1, "Oxigeno", 7)], "treatment_id long, treatment_name string, general_effectiveness long")
    empty_contacts = spark.createDataFrame([], "contact_id long, victim_id long, associate_id long")
    empty_visits = spark.createDataFrame([], "visit_id long, location_id long, victim_id long")
    features = K.victim_features(v_df, empty_contacts, a_df, empty_visits, p_df, t_df)
    scored = K.score_victims(K.fit_risk_model(features), features)
    assert scored.count() == 400
    assert K.held_out_auc(scored) > 0.95
