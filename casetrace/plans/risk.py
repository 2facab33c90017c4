"""Death-risk scoring of every victim in a model folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrace.operators import risk as K
from casetrace.sources.model import read_table


def death_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the risk model on most victims and score all of them (held-out rows flagged)."""
    tables = [read_table(spark, folder, n) for n in ("victims", "contacts", "admissions", "visits", "applications", "treatments")]
    features = K.victim_features(*tables).checkpoint(eager=True)
    return K.score_victims(K.fit_risk_model(features), features)
