"""Order statistics of columns that few values fill, and of spread ones, against sorted lists."""

import pytest
from pyspark.sql import functions as F

from clueflow.operators.quantiles import exact_quantiles, order_statistics


@pytest.fixture(scope="module")
def columns(spark):
    rows = spark.range(20_000)
    return rows.select(
        (F.col("id") % 2).cast("double").alias("halves"),
        F.when(F.col("id") % 10 == 0, F.col("id") % 700).otherwise(3).cast("double").alias("mostly_three"),
        (F.xxhash64("id") % 100_000).cast("double").alias("spread"),
        F.lit(5.0).alias("constant"),
    ).cache()


def test_order_statistics_with_ties(columns):
    ranks = [0, 1, 4_999, 9_999, 10_000, 15_000, 19_998, 19_999]
    found = order_statistics(columns, {c: ranks for c in columns.columns}, gather_limit=100)
    for c in columns.columns:
        values = sorted(columns.select(c).toPandas()[c])
        assert found[c] == {k: values[k] for k in ranks}, c


def test_coarse_sketch_still_exact(columns):
    found = order_statistics(columns, {"spread": range(0, 20_000, 1_999)}, gather_limit=10, accuracy=20)
    values = sorted(columns.select("spread").toPandas()["spread"])
    assert found["spread"] == {k: values[k] for k in range(0, 20_000, 1_999)}


def test_median_between_two_values(columns):
    assert exact_quantiles(columns, ["halves"], [0.5], gather_limit=100) == {"halves": [0.5]}
