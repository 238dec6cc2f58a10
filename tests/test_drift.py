import math

import pytest

from quarry.plans.drift import scoring_drift_report


def shares(values):
    return {v: values.count(v) / len(values) for v in set(values)}


def expected(month, training, number):
    m, t = ([v for v in side if v is not None and v == v] for side in (month, training))
    nulls = [1 - len(known) / len(side) if side else None for known, side in ((m, month), (t, training))]
    unseen = None if number or not m else sum(v not in set(t) for v in m) / len(m)
    drift = None
    if m and t and number:
        drift = max(abs(sum(x <= v for x in m) / len(m) - sum(x <= v for x in t) / len(t)) for v in {*m, *t})
    elif m and t:
        a, b = shares(m), shares(t)
        drift = sum(abs(a.get(v, 0) - b.get(v, 0)) for v in {*a, *b}) / 2
    return [len(month), *nulls, unseen, drift]


def close(a, b):
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


@pytest.mark.parametrize("which", ["sf01", "odd", "untrained"])
def test_equals_comparing_all_values(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue("odd" if which == "untrained" else which)
    proposals = spark.read.parquet(f"{data_dir}/proposals.parquet")
    outcomes = spark.read.parquet(f"{data_dir}/proposal_outcomes.parquet")
    if which == "untrained":
        proposals.write.parquet(f"{tmp_path}/proposals.parquet")
        outcomes = outcomes.limit(0)
        outcomes.write.parquet(f"{tmp_path}/proposal_outcomes.parquet")
        data_dir = str(tmp_path)
    labeled, rows = {r["proposal_id"] for r in outcomes.collect()}, proposals.collect()
    training = [r for r in rows if r["proposal_id"] in labeled and "2010-01-01" <= str(r["date_posted"]) < "2014-01-01"]
    months = {}
    for r in rows:
        if str(r["date_posted"]) >= "2014-01-01":
            months.setdefault(str(r["date_posted"])[:7], []).append(r)
    columns = [(name, kind == "double") for name, kind in proposals.dtypes if name not in ("proposal_id", "date_posted")]
    got = {(r[0], r[1]): list(r)[2:] for r in scoring_drift_report(spark, data_dir).collect()}
    assert got.keys() == {(m, c) for m in months for c, _ in columns}
    for month, inside in months.items():
        for column, number in columns:
            want = expected([r[column] for r in inside], [r[column] for r in training], number)
            assert all(map(close, got[month, column], want)), (month, column, got[month, column], want)
