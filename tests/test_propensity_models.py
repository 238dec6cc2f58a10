import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.metrics import roc_auc
from quarry.plans import propensity_models as pm
from quarry.plans.propensity import expanding_target_rate, labeled_proposals
from tests.conftest import data_root

def holdout_rows():
    return (F.col("label").isNotNull() & (F.col("date_posted") >= "2013-10-01")
            & (F.col("date_posted") < "2014-01-01"))


@pytest.fixture(scope="module")
def sf1():
    return os.path.join(data_root(), "sf0.1")


def _holdout_auc(spark, data_dir, blocks, estimator):
    table, feats = pm.feature_table(spark, data_dir, blocks)
    scored = pm.fit_and_score(table, feats, estimator, pm.is_train("2013-10-01"), holdout_rows())
    labels = labeled_proposals(spark, data_dir, []).select("proposal_id", "label")
    return roc_auc(scored.join(labels, "proposal_id"), "score", "label").first().auc


def test_boosted_beats_logistic_on_latest_quarter(spark, sf1):
    logistic = _holdout_auc(spark, sf1, pm.LOGISTIC_BLOCKS, pm.logistic_estimator())
    boosted = _holdout_auc(spark, sf1, pm.BOOSTED_BLOCKS, pm.boosted_estimator())
    assert logistic > 0.55
    assert boosted > logistic


def test_scores_are_probabilities(spark, sf01):
    for job in (pm.logistic_score, pm.text_score, pm.naive_bayes_score):
        out = job(spark, sf01)
        assert out.count() == 1000
        assert out.filter((F.col("score") < 0) | (F.col("score") > 1)
                          | F.col("score").isNull()).count() == 0


def test_excitement_submission(spark, sf01):
    out = pm.score_proposal_excitement(spark, sf01)
    scored = labeled_proposals(spark, sf01, []).filter(F.col("date_posted") >= "2014-01-01")
    assert out.count() == scored.count()
    assert out.filter((F.col("is_exciting") < 0) | (F.col("is_exciting") > 1)).count() == 0


def test_past_only_scores_ignore_later_labels(spark, sf01):
    base = pm.past_only_score(spark, sf01).collect()
    assert all(r.score == -1.0 or 0.0 <= r.score <= 1.0 for r in base)
    periods = sorted({r.period for r in base if r.period not in ("pre2008", "2014+")})
    cut = periods[len(periods) // 2]
    before = {r.proposal_id: r.score for r in base
              if r.period == "pre2008" or (r.period != "2014+" and r.period <= cut)}
    # Flip the labels of later periods only: earlier scores must not move.
    table, feats = pm.feature_table(spark, sf01, pm.LOGISTIC_BLOCKS)
    later = pm.period_column() > F.lit(cut)
    flipped = table.withColumn("label", F.when(later & (pm.period_column() != "pre2008")
                                               & F.col("label").isNotNull(),
                                               1 - F.col("label")).otherwise(F.col("label")))
    again = pm.period_scores(flipped, feats, pm.logistic_estimator, past_only=True).collect()
    for r in again:
        if r.proposal_id in before:
            assert r.score == pytest.approx(before[r.proposal_id], abs=1e-9)


def test_cross_validation_report_shape(spark, sf01):
    out = pm.cross_validation_report(spark, sf01).collect()
    stats = [r.stat for r in out]
    assert stats[-4:] == ["min", "mean", "max", "sd"]
    assert all(0 <= r.test_auc <= 1 for r in out if r.stat != "sd")


def test_feature_table_export_round_trip(spark, odd):
    table = pm.proposal_feature_table(spark, odd)
    back = pm.feature_table_export(spark, odd)
    assert back.columns == table.columns
    want, got = table.collect(), back.collect()
    assert [(r.date_posted, r.proposal_id) for r in got] == \
        sorted((r.date_posted, r.proposal_id) for r in want)
    by_id = {r.proposal_id: r for r in want}
    for r in got:
        assert r.asDict() == pytest.approx(by_id[r.proposal_id].asDict(), nan_ok=True)


def test_design_table_holds_the_history_of_every_category(spark, sf01):
    table = pm.proposal_feature_table(spark, sf01)
    assert len(table.columns) > 400 and table.count() == 1000
    names = {"teacher_acctid": ("teacher_acctid_is_exciting_rate", "teacher_acctid_cnt"),
             "school_state": ("school_state_is_exciting_rate", "school_state_cnt")}
    for category, (rate, count) in names.items():
        want = expanding_target_rate(spark, sf01, category)
        both = table.select("proposal_id", rate, count).join(want, "proposal_id")
        assert both.filter((F.abs(F.col(rate) - F.col("rate")) > 1e-9) | (F.col(count) != F.col("cnt"))).isEmpty()
