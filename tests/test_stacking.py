import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import stacking as st
from quarry.plans.propensity_models import _period_order, period_column


def test_thirty_three_distinct_subsets():
    subsets = st.block_subsets(st.STACK_BLOCKS)
    assert len(subsets) == 33 == len(set(subsets))


def _table(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        year = 2008 + i % 5
        x1, x2 = rng.normal(), rng.normal()
        label = None if i % 17 == 0 else int(x1 + 0.5 * rng.normal() > 0.3)
        # A constant column and NULL labels are odd rows on purpose.
        rows.append((f"p{i:04d}", f"{year}-0{1 + i % 9}-15", label, x1, x2, 1.0))
    return (spark.createDataFrame(rows, "proposal_id string, d string, label int, x1 double, "
                                        "x2 double, c double")
            .withColumn("date_posted", F.to_date("d")).drop("d"))


def _direct_ridge(rows, cols, reg):
    x = np.array([[r[c] for c in cols] for r in rows])
    y = np.array([r["label"] for r in rows], dtype=float)
    mu, sd = x.mean(0), x.std(0)
    live = sd > 1e-12
    z = (x[:, live] - mu[live]) / sd[live]
    wz = np.linalg.solve(z.T @ z / len(y) + reg * np.eye(live.sum()), z.T @ (y - y.mean()) / len(y))
    coef = np.zeros(len(cols))
    coef[live] = wz / sd[live]
    return y.mean() - mu @ coef, coef


def test_moment_ridge_matches_direct_fit(spark):
    table = _table(spark)
    feats = ["x1", "x2", "c"]
    out = {r.proposal_id: (r.period, r.scores)
           for r in st.past_only_subset_scores(table, feats, [[1], [1, 2, 3]]).collect()}
    data = [r.asDict() for r in table.withColumn("period", period_column()).collect()]
    periods = sorted({r["period"] for r in data}, key=_period_order)
    for target in periods[1:4]:
        train = [r for r in data if r["label"] is not None
                 and _period_order(r["period"]) < _period_order(target)]
        for s, cols in enumerate([["x1"], ["x1", "x2", "c"]]):
            b, w = _direct_ridge(train, cols, 1.0)
            for r in data:
                if r["period"] == target:
                    want = min(1.0, max(0.0, b + sum(w[i] * r[c] for i, c in enumerate(cols))))
                    assert out[r["proposal_id"]][1][s] == pytest.approx(want, abs=1e-9)
    first = [v for v in out.values() if v[0] == periods[0]]
    assert first and all(v[1] == [-1.0, -1.0] for v in first)


def test_scores_ignore_own_and_later_labels(spark):
    table = _table(spark)
    feats = ["x1", "x2", "c"]
    base = {r.proposal_id: r for r in
            st.past_only_subset_scores(table, feats, [[1, 2]]).collect()}
    cut = "2010-1"
    later = period_column() >= F.lit(cut)
    flipped = table.withColumn("label", F.when(later & F.col("label").isNotNull(),
                                               1 - F.col("label")).otherwise(F.col("label")))
    again = st.past_only_subset_scores(flipped, feats, [[1, 2]]).collect()
    checked = 0
    for r in again:
        if _period_order(r.period) <= _period_order(cut):
            assert r.scores == pytest.approx(base[r.proposal_id].scores, abs=1e-12)
            checked += 1
    assert checked > 0
