import pytest
from pyspark.sql import functions as F

from quarry.operators.metrics import regression_errors
from quarry.plans import forecast_models as fm
from quarry.plans.forecast import panel
from quarry.sources.tables import Tables


@pytest.fixture(scope="module")
def holdout(spark, sf01):
    t = Tables(spark, sf01)
    train, test = fm.holdout_split(panel(spark, sf01))
    score = test.select(*fm.KEY, "is_holiday")
    return train, test, score, t.store_conditions, t.holiday_calendar


def _wmae(pred, test):
    return fm.holdout_wmae(pred, test).first().wmae


def test_linear_beats_training_mean(holdout):
    train, test, score, c, h = holdout
    mean = train.filter("weekly_amount > 0").agg(F.avg("weekly_amount").alias("weekly_sales"))
    baseline = _wmae(score.crossJoin(mean), test)
    linear = _wmae(fm.linear_fit_predict(train, score, c, h), test)
    assert linear < baseline
    boosted = _wmae(fm.boosted_fit_predict(train, score, c, h), test)
    assert boosted < linear
    factor = _wmae(fm.factorization_fit_predict(train, score, c, h), test)
    assert factor < baseline


def test_fallback_forecast_beats_group_median(holdout):
    train, test, score, c, h = holdout
    med = train.groupBy("store_id", "dept_id").agg(F.median("weekly_amount").alias("weekly_sales"))
    base = score.join(med, ["store_id", "dept_id"], "left").fillna(0.0, ["weekly_sales"])
    pred = fm.forecast_with_fallback(train, score, c, h)
    assert pred.count() == score.count()
    assert pred.filter(F.col("weekly_sales").isNull() | F.isnan("weekly_sales")).count() == 0
    assert _wmae(pred, test) < _wmae(base, test)


def test_series_without_history_take_the_department_model(holdout):
    train, test, _, c, h = holdout
    unseen = F.pmod(F.xxhash64("store_id", "dept_id"), F.lit(5)) == 0
    train, test = train.filter(~unseen), test.filter(unseen)
    score = test.select(*fm.KEY, "is_holiday")
    pred = fm.forecast_with_fallback(train, score, c, h)
    med = train.groupBy("dept_id").agg(F.median("weekly_amount").alias("weekly_sales"))
    assert _wmae(pred, test) < _wmae(score.join(med, "dept_id"), test)
    assert pred.agg(F.median("weekly_sales")).first()[0] > 0


def test_store_conditions_change_forecasts(holdout):
    train, test, score, c, h = holdout
    warmer = c.withColumn("temperature", F.when(F.col("week_date") >= "2012-08-01", F.col("temperature") + 30)
                          .otherwise(F.col("temperature")))
    a, b = (fm.forecast_with_fallback(train, score, x, h) for x in (c, warmer))
    moved = a.join(b.withColumnRenamed("weekly_sales", "other"), fm.KEY).filter("abs(weekly_sales - other) > 0.01")
    assert moved.count() > score.count() / 2


def test_per_group_models_report_training_error(spark, sf01):
    out = fm.per_group_models(spark, sf01)
    rows = out.collect()
    assert all(r.weekly_sales == 0.0 for r in rows if not r.trained)
    assert all(r.train_wmae is not None and r.train_wmae >= 0 for r in rows if r.trained)
    span = {(r[0], r[1]): r[2:] for r in panel(spark, sf01).filter("weekly_amount > 0").groupBy("store_id", "dept_id")
            .agg(F.min("weekly_amount"), F.max("weekly_amount")).collect()}
    for r in rows:
        if r.trained:
            low, high = span[r.store_id, r.dept_id]
            assert low - (high - low) <= r.weekly_sales <= high + (high - low)


def test_forecasts_use_no_statistics_of_the_amounts(holdout):
    train, _, score, c, h = holdout
    names = set(fm.week_features(score, c, h).columns)
    assert set(fm.WEEK_FEATURES) <= names and not names & set(fm.TARGET_STATS)
    assert {f"{n}_scaled" for n in fm.CALENDAR} <= set(fm.GROUP_FEATURES)


def test_grouped_least_squares_recovers_planted_lines(spark):
    from quarry.operators.models import apply_wls, grouped_wls
    # Made-up groups: y = 2 + 3x for group 1 and y = -1 + 0.5x for group 2.
    data = [(1, float(x), 2 + 3.0 * x) for x in range(6)] + \
           [(2, float(x), -1 + 0.5 * x) for x in range(6)]
    df = spark.createDataFrame(data, "g int, x double, y double")
    coefs = {r.g: (r._b0, r._b1) for r in grouped_wls(df, ["g"], ["x"], "y", ridge=0.0).collect()}
    assert coefs[1] == pytest.approx((2.0, 3.0), abs=1e-6)
    assert coefs[2] == pytest.approx((-1.0, 0.5), abs=1e-6)
    scored = apply_wls(df, grouped_wls(df, ["g"], ["x"], "y", ridge=0.0), ["g"], ["x"], "p")
    assert all(abs(r.p - r.y) < 1e-6 for r in scored.collect())


def test_model_impute_keeps_values_and_fills(spark, sf01):
    t = Tables(spark, sf01)
    filled, report = fm.model_impute_table(t.store_conditions)
    src = t.store_conditions.dropDuplicates(["store_id", "week_date"])
    j = src.alias("a").join(filled.alias("b"), ["store_id", "week_date"])
    assert j.count() == src.count()
    for m in ("markdown1", "markdown5"):
        assert j.filter(F.col(f"a.{m}").isNotNull() & (F.col(f"a.{m}") != F.col(f"b.{m}"))).count() == 0
    assert report.count() == 5


def test_regression_errors_match_brute_force(spark):
    rows = [(1, 10.0, 12.0, 1.0), (1, 5.0, 1.0, 5.0), (2, -3.0, 0.0, 1.0), (2, 0.0, 0.0, 1.0),
            (3, 7.5, 7.0, 5.0)]
    df = spark.createDataFrame(rows, "dept_id int, y double, p double, w double")
    got = {r.dept_id: (r.wmae, r.mae, r.mse, r.n_rows)
           for r in regression_errors(df, "y", "p", "w", "dept_id").collect()}

    def stats(part):
        e = [y - p for _, y, p, _ in part]
        w = [x[3] for x in part]
        return (sum(wi * abs(ei) for wi, ei in zip(w, e)) / sum(w),
                sum(abs(x) for x in e) / len(e), sum(x * x for x in e) / len(e), len(e))

    want = {d: stats([r for r in rows if r[0] == d]) for d in (1, 2, 3)}
    want[None] = stats(rows)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_regression_errors_report(spark, odd):
    out = fm.regression_errors(spark, odd).collect()
    overall = [r for r in out if r.dept_id is None]
    assert len(overall) == 1 and overall[0].n_rows == sum(r.n_rows for r in out if r.dept_id)
    assert all(r.wmae >= 0 and r.mse >= 0 for r in out)
