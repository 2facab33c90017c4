"""Dense ordered keys, and the key checks."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from casetrace.operators.keys import assign_keys, foreign_key_violations, primary_key_violations, sort_columns


def _rows(spark, n):
    df = spark.range(n).select(
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.concat(F.lit("n"), (F.col("id") % 97).cast("string"))).alias("name"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 1013).alias("value"),
    )
    return df.distinct()


def test_distributed_keys_equal_a_global_row_number(spark):
    rows = _rows(spark, 20_000).repartition(6)
    expected = rows.select(
        F.row_number().over(Window.orderBy(*sort_columns(["name", "value"]))).cast("long").alias("k"), "name", "value"
    )
    got = assign_keys(rows, "k", ["name", "value"])
    assert got.columns == ["k", "name", "value"]
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_key_checks(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    child = spark.createDataFrame([(1, 1), (2, 3), (3, 3), (4, None), (5, 9)], "cid long, pid long")
    pk = {(r.key_value, r.copies) for r in primary_key_violations(parent, "id").collect()}
    assert pk == {(2, 2), (None, 1)}
    fk = {(r.key_value, r.row_count) for r in foreign_key_violations(child, "pid", parent, "id").collect()}
    assert fk == {(3, 2), (9, 1)}
