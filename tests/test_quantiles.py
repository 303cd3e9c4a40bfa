"""Exact grouped quantiles equal NumPy's and Spark's ``percentile`` on skewed
groups with long runs of equal values, nulls and single-value groups."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from backcast.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy_and_percentile(spark):
    rng = np.random.default_rng(5)
    rows = []
    # one hot group holding most rows, with many ties
    for i in range(3000):
        rows.append(("hot", f"m{i}", float(rng.integers(0, 20))))
    for g in range(6):
        for i in range(int(rng.integers(1, 40))):
            rows.append((f"g{g}", f"m{i}", float(rng.normal(100, 30))))
    rows.append(("single", "m0", 7.5))
    rows.append(("hot", "m-null", None))
    df = spark.createDataFrame(rows, "grp string, merchant_id string, x double")
    probs = (0.25, 0.5, 0.75, 0.9)
    got = {
        r["grp"]: [r[f"q{i}"] for i in range(len(probs))]
        for r in exact_quantiles(df, ["grp"], "x", probs).collect()
    }
    ref = {
        r["grp"]: list(r["qs"])
        for r in df.groupBy("grp")
        .agg(F.percentile("x", F.array(*[F.lit(p) for p in probs])).alias("qs"))
        .collect()
    }
    assert set(got) == set(ref)
    for g, vals in got.items():
        xs = np.array([x for grp, _, x in rows if grp == g and x is not None])
        assert vals == pytest.approx(list(np.quantile(xs, probs)), rel=1e-12, abs=1e-12)
        assert vals == pytest.approx(ref[g], rel=1e-12, abs=1e-12)
