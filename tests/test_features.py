"""Drift of features from their baseline, against a count at every value."""

import random

import pytest

from ledgerlens.operators.features import feature_drift


def drift(spark, rows):
    panel = spark.createDataFrame([(k, "trust_spend", m, p) for k, (m, p, _) in enumerate(rows)], "record_id long, record_type string, year_month string, period string")
    values = spark.createDataFrame([(k, v, 1.0) for k, (*_, v) in enumerate(rows)], "record_id long, x double, same double")
    return {(r.year_month, r.feature): r for r in feature_drift(values, panel, ["x", "same"]).collect()}


def test_distance_is_the_largest_difference_of_shares(spark):
    rng = random.Random(2)
    rows = [("2019-01", "pre_covid", float(rng.randrange(9))) for _ in range(80)]
    rows += [("2020-03", ("pre_covid", "covid")[k % 2], float(rng.randrange(4, 12))) for k in range(50)]
    rows += [("2021-01", "covid", 5.0)] * 70 + [("2022-01", "covid", 99.0)]
    got = drift(spark, rows)
    early = [v for _, p, v in rows if p == "pre_covid"]
    share = lambda values, v: sum(x <= v for x in values) / len(values)
    for month in {m for m, *_ in rows}:
        mine = [v for m, _, v in rows if m == month]
        r = got[month, "x"]
        assert r.n == len(mine) and r.mean == pytest.approx(sum(mine) / len(mine))
        assert r.baseline_mean == pytest.approx(sum(early) / len(early))
        assert r.distance == pytest.approx(max(abs(share(mine, v) - share(early, v)) for *_, v in rows))
        assert got[month, "same"].distance == 0
    assert got["2022-01", "x"].distance == 1


def test_without_a_baseline_there_is_no_distance(spark):
    got = drift(spark, [("2021-01", "covid", 5.0), ("2021-02", None, None)])
    assert {(r.baseline_mean, r.distance) for r in got.values()} == {(None, None)}
    assert got["2021-02", "x"].n == 1 and got["2021-02", "x"].mean is None
