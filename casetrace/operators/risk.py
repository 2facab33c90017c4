"""A per-victim risk-of-death model learned from the victim's links.

Features are link counts and treatment outcomes aggregated per victim_id
(contacts, distinct associates, admissions, distinct hospitals, visits,
distinct locations, applications, distinct treatments, mean and lowest
effectiveness, mean general effectiveness of the treatments received). The
label is the recorded death (status 'Muerte' or a death date). A logistic
regression is fitted on a deterministic hash split of the victims and scored
on every victim, so held-out rows measure how well the risk generalises.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrace.functions import is_deceased

FEATURES = [
    "contacts",
    "associates",
    "admissions",
    "hospitals",
    "visits",
    "locations",
    "applications",
    "treatments",
    "mean_effectiveness",
    "lowest_effectiveness",
    "mean_general_effectiveness",
]

# One victim in this many is held out of training.
HOLDOUT_BUCKETS = 5


def victim_features(
    victims: DataFrame,
    contacts: DataFrame,
    admissions: DataFrame,
    visits: DataFrame,
    applications: DataFrame,
    treatments: DataFrame,
) -> DataFrame:
    """One row per victim_id: identity, label and the link features (0 when absent)."""
    people = (
        victims.filter(F.col("victim_id").isNotNull())
        .groupBy("victim_id")
        .agg(
            F.first("first_name").alias("first_name"),
            F.first("last_name").alias("last_name"),
            F.max(F.coalesce(is_deceased(), F.lit(False)).cast("int")).alias("deceased"),
        )
    )
    per_contact = contacts.groupBy("victim_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_distinct("associate_id").alias("associates")
    )
    per_admission = admissions.groupBy("victim_id").agg(
        F.count(F.lit(1)).alias("admissions"), F.count_distinct("hospital_id").alias("hospitals")
    )
    per_visit = visits.groupBy("victim_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("location_id").alias("locations")
    )
    per_application = (
        applications.join(
            treatments.select("treatment_id", "general_effectiveness").dropDuplicates(["treatment_id"]),
            "treatment_id",
            "left",
        )
        .groupBy("victim_id")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count_distinct("treatment_id").alias("treatments"),
            F.avg("effectiveness").alias("mean_effectiveness"),
            F.min("effectiveness").alias("lowest_effectiveness"),
            F.avg("general_effectiveness").alias("mean_general_effectiveness"),
        )
    )
    joined = (
        people.join(per_contact, "victim_id", "left")
        .join(per_admission, "victim_id", "left")
        .join(per_visit, "victim_id", "left")
        .join(per_application, "victim_id", "left")
    )
    return joined.select(
        "victim_id",
        "first_name",
        "last_name",
        "deceased",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
    )


def held_out(victim_id: str = "victim_id"):
    """Deterministic hold-out flag: a fixed hash bucket of the victim key."""
    return F.pmod(F.xxhash64(F.col(victim_id)), F.lit(HOLDOUT_BUCKETS)) == 0


def fit_risk_model(features: DataFrame):
    """Fit the scaler and logistic regression on the training victims."""
    estimator = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    training = features.filter(~held_out()).withColumn("label", F.col("deceased").cast("double"))
    return estimator.fit(training)


def score_victims(model, features: DataFrame) -> DataFrame:
    """(victim_id, first_name, last_name, deceased, risk, held_out) for every victim."""
    scored = model.transform(features.withColumn("label", F.col("deceased").cast("double")))
    return scored.select(
        "victim_id",
        "first_name",
        "last_name",
        "deceased",
        vector_to_array("probability")[1].alias("risk"),
        held_out().alias("held_out"),
    )


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out victims."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label")
    test = scored.filter(F.col("held_out")).withColumn("label", F.col("deceased").cast("double"))
    return evaluator.evaluate(test)
