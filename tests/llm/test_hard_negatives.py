"""Hard negatives against a search through all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from budgetlens.llm import hard_negatives


def brute_force(rows, chosen, positives, negatives):
    known = [(k, i, label, np.floor(np.array([*v, *[0] * (6 - len(v))], "float64") * 256).astype(int))
             for k, (i, label, v) in enumerate(rows)
             if None not in (i, label, v) and all(x is not None and np.isfinite(x) and abs(x) < 2**20 for x in v)]
    out = []
    for k, i, label, v in known:
        if i in chosen:
            scored = sorted((-int(v @ w), j, m) for n, j, m, w in known if n != k)
            for p, j, _ in [s for s in scored if s[2] == label][:positives]:
                fits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
                out += [(i, j, r, s[1], -p, -s[0]) for r, s in enumerate(fits[:negatives], 1)]
    return sorted(out)


def test_equals_a_search_through_all_pairs(spark):
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(4, 6))
    rows = [(k, int(pick.integers(3)), (centres[k % 4] + pick.normal(size=6) * 0.3).tolist()) for k in range(400)]
    rows += [(500 + k, k % 3, rows[7][2]) for k in range(40)]
    odd = [(None, 1, [1.0] * 6), (600, None, [1.0] * 6), (601, 1, None), (602, 1, [1.0, None]), (603, 1, [float("nan")]),
           (604, 1, [float("inf")] * 6), (605, 1, [2.0**21]), (606, 1, []), (607, 2, [0.0] * 6), (608, 0, [1.0, -1.0]), rows[10]]
    frame = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, label int, embedding array<double>, score string")
    chosen = {*range(0, 609, 20), 10, 608}
    got = hard_negatives.hard_negatives(frame, F.col("vec_id").isin(*chosen), 4, 3)
    assert sorted(map(tuple, got.collect())) == brute_force(rows + odd, chosen, 4, 3)
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_bounds_hold_every_score():
    pick = np.random.default_rng(2)
    x, y, axes = (pick.normal(size=(n, 5)) * pick.integers(1, 90, (n, 1)) for n in (300, 40, 4))
    axes /= np.linalg.norm(axes, axis=1, keepdims=True)
    long_x, long_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    angle_x, angle_y = (np.arccos(v @ axes.T / n[:, None]) for v, n in ((x, long_x), (y, long_y)))
    order, missed = angle_x[:, 0].argsort(), 0
    for at in np.array_split(order, 60):
        low, high = hard_negatives.score_bounds(angle_y, long_y, angle_x[at].min(0), angle_x[at].max(0),
                                                long_x[at].min(), long_x[at].max())
        scores = y @ x[at].T
        assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all()
        missed += (high < 0.9 * long_y * long_x[at].max()).sum()
    assert missed > 0
