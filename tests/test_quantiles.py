"""The bounded-memory exact median against a brute-force median."""

from __future__ import annotations

import random
import statistics

from tripstack.operators.quantiles import exact_median


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    # Made-up groups: one hot group with many distinct values and ties, small
    # groups of odd and even size, and nulls that must be ignored.
    for i in range(30_000):
        rows.append(("hot", float(rng.randint(0, 5000)) / 7.0))
    for g, size in (("odd", 7), ("even", 8), ("one", 1), ("two", 2)):
        for i in range(size):
            rows.append((g, float(rng.random())))
    rows.append(("odd", None))
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "x", accuracy=200).collect()}
    for g in ("hot", "odd", "even", "one", "two"):
        values = [x for k, x in rows if k == g and x is not None]
        assert got[g][0] == len(values)
        assert abs(got[g][1] - statistics.median(values)) < 1e-12
