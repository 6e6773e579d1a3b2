"""Hard negatives against brute force, and the matrix product against numpy's."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 41), (130, 64, 257), (0, 5, 3), (100, 0, 40)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(1)
    a = rng.integers(-(2**40), 2**40, shape[:2])
    b = rng.integers(-(2**40), 2**40, shape[1:])  # sums beyond 64 bits wrap in the same way
    assert np.array_equal(hard_negatives.strassen(a, b), a @ b)


def plain_mine(rows, anchors):
    """Each anchor against all rows, with Python integers."""
    out = set()
    for a in anchors:
        label, v = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, (m, w) in rows.items() if i != a)
        for s, p, _ in [row for row in scored if row[2] == label][:5]:
            fit = [(i, t) for t, i, m in scored if m != label and 30 * -s <= 100 * -t <= 90 * -s][:10]
            out |= {(a, p, k, i, -s, -t) for k, (i, t) in enumerate(fit, 1)}
    return out


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 50)
    rng = np.random.default_rng(2)
    x = rng.normal(0.2, 1, size=(400, 40)).astype("float32")
    x[100:130] = x[7]  # many equal vectors: ties go to the smaller id
    x[60] = 0
    labels = rng.choice(4, 400, p=[0.6, 0.2, 0.19, 0.01]).tolist()
    rows = [(k, labels[k], v.tolist()) for k, v in enumerate(x)]
    odd = [(500, None, x[0].tolist()), (510, 1, None), (520, 1, [float("nan")] * 40), (530, 1, [None] * 40), (None, 1, x[1].tolist())]
    odd += [(540, 1, [1.0, 2.0]), (550, 1, []), (560, 1, [1e300] * 40), rows[3]]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<float>, rank string").repartition(3)
    got = {tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % 10 == 0).collect()}
    whole = {k: (labels[k], np.floor(256 * v.astype(float)).astype(int).tolist()) for k, v in enumerate(x)}
    assert got == plain_mine(whole, range(0, 400, 10)) and len(got) > 500
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(df, F.lit(None).cast("boolean")).count() == 0
