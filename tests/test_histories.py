"""Jobs over ordered session events equal SQL or a plain loop, however finely sessions are split into buckets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from clueflow.operators.quantiles import grouped_quantiles
from clueflow.plans import histories, reference_sql
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("bucket_rows", [1, 4, 1 << 16])
@pytest.mark.parametrize("job", ["events_type_history", "level_progress_report"])
def test_jobs_equal_their_sql(spark, odd, job, bucket_rows):
    assert_matches_sql(getattr(histories, job)(spark, odd, bucket_rows=bucket_rows), odd, reference_sql(job))


@pytest.mark.parametrize("job", ["events_type_history", "level_progress_report"])
def test_jobs_equal_their_sql_on_more_events(spark, sf01, job):
    assert_matches_sql(getattr(histories, job)(spark, sf01), sf01, reference_sql(job))


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_grouped_quantiles_equal_numpy(spark, accuracy):
    random = np.random.default_rng(1)
    groups = {"a": random.normal(size=3000), "b": random.integers(0, 3, 2000), "c": np.array([4.0]), "d": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("a", None), ("b", float("nan")), ("e", None)]
    points = {"low": 0.0, "mid": 0.5, "high": 0.9, "top": 1.0}
    found = {r["g"]: r for r in grouped_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", points, accuracy).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        np.testing.assert_allclose([found[g][name] for name in points], np.quantile(values, list(points.values())), rtol=1e-12)
