"""The histogram-based exact median against a brute-force median of small made-up groups."""

from __future__ import annotations

import random
import statistics

from recenseo.operators.aggregation import exact_median_by


def test_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # made-up groups: odd and even sizes, repeats, negatives, nulls, a single value, an all-null group
    for g in range(40):
        size = rng.randint(1, 30)
        for _ in range(size):
            v = rng.choice([None, float(rng.randint(-5, 5)), rng.randint(0, 1000) / 8, 3.0])
            rows.append((f"g{g % 7}", g, v))
    rows += [("solo", 1, 2.5), ("empty", 1, None), ("empty", 1, None)]
    df = spark.createDataFrame(rows, "a string, b long, v double")
    got = {(r["a"], r["b"]): r["mediana"] for r in exact_median_by(df, ["a", "b"], "v").collect()}
    expected = {}
    for a, b, v in rows:
        expected.setdefault((a, b), []).append(v)
    expected = {k: statistics.median([x for x in vs if x is not None]) for k, vs in expected.items() if any(x is not None for x in vs)}
    assert got.keys() == expected.keys()
    for k in expected:
        assert abs(got[k] - expected[k]) <= 1e-12 * max(1.0, abs(expected[k])), k
