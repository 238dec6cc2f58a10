"""Feature jobs against plain Python over the same rows."""

import bisect
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.operators import tagging as tg
from quarry.plans import forecast, forecast_models, propensity, propensity_models, tagging
from quarry.plans.tagging import Corpus

CORE = ["temperature", "fuel_price", "cpi", "unemployment"]


@pytest.fixture(params=["sf01", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def conditions(spark, data_dir):
    return {(r["store_id"], r["week_date"]): r for r in spark.read.parquet(f"{data_dir}/store_conditions.parquet").collect()}


def test_interactions_of_conditions(spark, data_dir):
    rows = conditions(spark, data_dir)
    ratios = {(r[0], r[1]): r[2] for r in forecast.ratio_interactions(spark, data_dir).collect()}
    bases = {(r[0], r[1]): r[2] for r in forecast.basis_interactions(spark, data_dir).collect()}
    assert ratios.keys() == bases.keys() == rows.keys()
    for key in sorted(rows)[::17]:
        x = [rows[key][c] or 0.0 for c in CORE]
        want = [v for a in x for v in (a, a * a)]
        want += [v for a, b in combinations(x, 2) for v in (a * b, a / b if b else 0, b / a if a else 0)]
        assert ratios[key] == pytest.approx(want)
        f = [[a, a ** 2, a ** 3, math.exp(a)] for a in x]
        want = sum(f, []) + [v for p, q in combinations(f, 2) for a, b in zip(p, q) for v in (a * b, a / max(1, b), b / max(1, a))]
        assert bases[key] == pytest.approx(want)


def test_approximate_medians_are_near_the_middle(spark, data_dir):
    rows, known = conditions(spark, data_dir), defaultdict(list)
    names = [f"markdown{k}" for k in range(1, 6)]
    for r in rows.values():
        for c in names:
            if r[c] is not None:
                bisect.insort(known[r["store_id"], c], r[c])
    for r in forecast.approx_group_median_impute(spark, data_dir).collect():
        for c in names:
            old, values = rows[r["store_id"], r["week_date"]][c], known[r["store_id"], c]
            if old is not None or not values:
                assert r[c] == old
            else:
                low, high = bisect.bisect_left(values, r[c]), bisect.bisect_right(values, r[c])
                slack = max(1, 0.01 * len(values))
                assert low - slack <= len(values) / 2 <= high + slack


def test_tag_popularity(spark, data_dir):
    exact = Counter(r["tag"] for r in tg.question_tags(Corpus(spark, data_dir).questions).collect())
    got = {r["tag"]: r for r in tagging.approx_tag_popularity(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    near = sum(abs(r["approx_questions"] - exact[t]) <= 0.05 * exact[t] for t, r in got.items())
    assert near >= 0.95 * len(got) and sum(r["is_top"] for r in got.values()) == min(100, len(got))


def test_essay_terms(spark, data_dir):
    essays = {r[0]: re.findall(r"[^\W]{2,}", (r[1] or "").lower())
              for r in spark.read.parquet(f"{data_dir}/proposal_essays.parquet").select("proposal_id", "essay").collect()}
    df, total, n = Counter(), Counter(), len(essays)
    for words in essays.values():
        df.update(set(words))
        total.update(words)
    kept = sorted((t for t in df if 2 <= df[t] <= 0.95 * n), key=lambda t: (-total[t], t))[:5000]
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in kept}
    got = defaultdict(dict)
    for p, t, w in propensity.tfidf_smooth(spark, data_dir).collect():
        got[p][t] = w
    sums = {r["proposal_id"]: r for r in propensity.tfidf_summary(spark, data_dir).collect()}
    assert sums.keys() == essays.keys()
    for p, words in essays.items():
        raw = {t: k * idf[t] for t, k in Counter(words).items() if t in idf}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        want = {t: w / norm for t, w in raw.items()}
        assert got[p] == pytest.approx(want)
        assert sums[p]["n_terms"] == len(want) and sums[p]["weight_sum"] == pytest.approx(sum(want.values()))


def test_rank_bands(spark, data_dir):
    weights = defaultdict(list)
    for r in Corpus(spark, data_dir).tfidf(("body",)).collect():
        weights[r["question_id"]].append((round(r["weight"], 9), r["term"]))
    want = set()
    for q, terms in weights.items():
        n = len(terms)
        for rank, (_, term) in enumerate(sorted(terms)):
            if n <= 10 or rank < 3 or rank >= n - 3 or abs(rank - n // 2) <= 1:
                want.add((q, term, rank))
    assert {tuple(r)[:3] for r in tagging.rank_band_sample(spark, data_dir).collect()} == want


def test_forecast_features_cover_panel_and_requests(spark, odd):
    rows = forecast_models.forecast_feature_table(spark, odd)
    counts = {r[0]: r[1] for r in rows.groupBy("split").count().collect()}
    assert counts == {"panel": forecast.panel(spark, odd).count(), "request": forecast.requests(spark, odd).count()}
    assert rows.filter(" or ".join(f"{c} is null" for c in forecast_models.WEEK_FEATURES)).isEmpty()


def test_a_periods_labels_do_not_change_its_scores(spark, odd):
    table, features = propensity_models.feature_table(spark, odd, propensity_models.LOGISTIC_BLOCKS)
    period = propensity_models.period_column()
    few = table.filter(period.isin("2011-1", "2011-2", "2011-3"))
    flipped = few.withColumn("label", F.when(period == "2011-2", 1 - F.col("label")).otherwise(F.col("label")))
    a, b = ({r["proposal_id"]: r["score"] for r in propensity_models.period_scores(
        t, features, propensity_models.logistic_estimator, past_only=False).filter("period = '2011-2'").collect()} for t in (few, flipped))
    assert a and a == pytest.approx(b, abs=1e-9)
