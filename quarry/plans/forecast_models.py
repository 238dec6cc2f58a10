"""Revenue forecasting models and the end-to-end weekly forecast.

Every model here is a ``fit_predict(train, score, conditions, holidays)``
function: ``train`` holds panel rows (with ``weekly_amount``), ``score`` the
rows to forecast.  Training uses rows with a positive amount, weighted 5 in
holiday weeks.  Features are the calendar parts, the holiday code and the
store conditions of the week (NULL as 0).  The weekly forecast itself also uses
seasonal profiles, fitted on the training rows only.
"""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import calendar as cal
from quarry.operators import models, revenue, seasonal
from quarry.operators import metrics
from quarry.operators.metrics import weighted_mae
from quarry.plans.forecast import panel, requests, submission_id, trainable
from quarry.session import cut_lineage, scratch_path
from quarry.sources.tables import Tables

KEY = revenue.PANEL_KEY
CALENDAR = ["week_year", "week_month", "month0", "week_a", "month_a", "season_a", "year_a"]
HOLIDAYS = ["holiday_1", "holiday_2", "holiday_3", "holiday_4"]
TARGET_STATS = ["series_median", "series_profile", "dept_profile"]
WEEK_FEATURES = CALENDAR + HOLIDAYS + revenue.CONDITIONS


def training_rows(rows: DataFrame) -> DataFrame:
    """Positive-amount rows with weight 5 in holiday weeks, else 1."""
    return (rows.filter(F.col("weekly_amount") > 0)
            .withColumn("weight", F.when(F.col("is_holiday"), 5.0).otherwise(1.0)))


def target_statistics(train: DataFrame) -> dict[str, DataFrame]:
    """Series median and week-of-year profiles, fitted on training rows."""
    week = cal.week_of_year("week_date")
    return {
        "median": train.groupBy(*revenue.SERIES).agg(
            F.median("weekly_amount").alias("series_median")),
        "series": seasonal.exponential_profile(train, revenue.SERIES, week, "weekly_amount",
                                               52, 0.5, 0.0, "series_profile"),
        "dept": seasonal.exponential_profile(train, ["dept_id"], week, "weekly_amount",
                                             52, 0.8, 0.0, "dept_profile"),
    }


def week_features(rows: DataFrame, conditions: DataFrame, holidays: DataFrame) -> DataFrame:
    """``WEEK_FEATURES`` for panel or request rows: calendar, holiday and store conditions, NULL as 0."""
    parts = cal.calendar_parts("week_date")
    out = rows.withColumns({c: parts[c] for c in CALENDAR})
    codes = holidays.select(F.col("holiday_date").alias("week_date"), "holiday_code")
    out = out.join(F.broadcast(codes), "week_date", "left").withColumn(
        "holiday_code", F.coalesce(F.col("holiday_code"), F.lit(0)))
    out = out.withColumns({h: (F.col("holiday_code") == i + 1).cast("double")
                           for i, h in enumerate(HOLIDAYS)})
    out = revenue.covariate_join(out, conditions, "left")
    return out.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in WEEK_FEATURES})


def design(rows: DataFrame, conditions: DataFrame, holidays: DataFrame,
           stats: dict[str, DataFrame]) -> DataFrame:
    """Feature columns for panel or request rows (one output row per input row)."""
    out = week_features(rows, conditions, holidays)
    out = out.withColumn("phase", F.pmod(F.col("week_year").cast("int"), F.lit(52)))
    out = (out.join(stats["median"], revenue.SERIES, "left")
           .join(stats["series"], revenue.SERIES + ["phase"], "left")
           .join(stats["dept"], ["dept_id", "phase"], "left"))
    return out.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in TARGET_STATS})


def _finite(c: str) -> F.Column:
    x = F.col(c)
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), 0.0).otherwise(x)


def _prepare(train_panel: DataFrame, score: DataFrame, conditions: DataFrame,
             holidays: DataFrame) -> tuple[DataFrame, DataFrame]:
    train = training_rows(train_panel)
    stats = target_statistics(train)
    return (design(train, conditions, holidays, stats),
            design(score, conditions, holidays, stats))


def linear_fit_predict(train_panel: DataFrame, score: DataFrame, conditions: DataFrame,
                       holidays: DataFrame) -> DataFrame:
    """One weighted linear regression over calendar, holiday and condition features."""
    tr, sc = (week_features(rows, conditions, holidays) for rows in (training_rows(train_panel), score))
    lr = LinearRegression(featuresCol="features", labelCol="weekly_amount", weightCol="weight",
                          regParam=1e-3, maxIter=100)
    model = lr.fit(models.assemble(tr, WEEK_FEATURES))
    pred = model.transform(models.assemble(sc, WEEK_FEATURES))
    return pred.select(*KEY, _finite("prediction").alias("weekly_sales"))


def boosted_fit_predict(train_panel: DataFrame, score: DataFrame, conditions: DataFrame,
                        holidays: DataFrame, max_iter: int = 60, depth: int = 6) -> DataFrame:
    """Weighted gradient-boosted trees with store and department as features."""
    tr, sc = (week_features(rows, conditions, holidays) for rows in (training_rows(train_panel), score))
    feats = WEEK_FEATURES + ["store_id", "dept_id"]
    gbt = GBTRegressor(featuresCol="features", labelCol="weekly_amount", weightCol="weight",
                       maxIter=max_iter, maxDepth=depth, stepSize=0.1, seed=7, maxBins=128)
    model = gbt.fit(models.assemble(tr, feats))
    pred = model.transform(models.assemble(sc, feats))
    return pred.select(*KEY, _finite("prediction").alias("weekly_sales"))


# Typical sizes of the store conditions, so that one ridge suits all features of a group's fit.
CALENDAR_SCALE = {"week_year": 52.0, "week_month": 5.0, "month0": 12.0, "week_a": 150.0, "month_a": 35.0, "season_a": 12.0,
                  "year_a": 3.0}
CONDITION_SCALE = {"temperature": 100.0, "fuel_price": 5.0, "cpi": 200.0, "unemployment": 10.0,
                   **{m: 20000.0 for m in revenue.MARKDOWNS}}
SHARED_FEATURES = ["dept_profile_scaled", "month0_scaled", "week_month_scaled", *HOLIDAYS,
                   *(f"{c}_scaled" for c in revenue.CONDITIONS)]
SERIES_FEATURES = ["series_profile_scaled", *SHARED_FEATURES]
GROUP_FEATURES = [*HOLIDAYS, *(f"{c}_scaled" for c in (*CALENDAR, *revenue.CONDITIONS))]


def group_design(train_panel: DataFrame, score: DataFrame, conditions: DataFrame,
                 holidays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and request rows with the features of the per-group fits, written once for all levels.

    Unknown consumer prices and unemployment take the store's median, since
    requests reach beyond the weeks for which they were reported.
    """
    known = revenue.distinct_conditions(conditions)
    medians = known.groupBy("store_id").agg(F.median("cpi").alias("_cpi"), F.median("unemployment").alias("_jobs"))
    known = (known.join(medians, "store_id", "left")
             .withColumns({"cpi": F.coalesce("cpi", "_cpi"), "unemployment": F.coalesce("unemployment", "_jobs")})
             .drop("_cpi", "_jobs"))

    def scaled(rows: DataFrame) -> DataFrame:
        return cut_lineage(rows.withColumns({
            **{f"{c}_scaled": F.col(c) / size for c, size in (CALENDAR_SCALE | CONDITION_SCALE).items()},
            "series_profile_scaled": F.col("series_profile") / 10000, "dept_profile_scaled": F.col("dept_profile") / 10000}))

    tr, sc = _prepare(train_panel, score, known, holidays)
    return scaled(tr), scaled(sc)


def grouped_forecast(tr: DataFrame, sc: DataFrame, group: list[str], features: list[str],
                     min_rows: int = 5) -> DataFrame:
    """One weighted least-squares model per group with at least ``min_rows`` rows in ``tr``.

    Returns the rows of ``sc`` with ``weekly_sales`` (0 without a model), ``trained``
    and the group's training ``train_wmae``.
    """
    groups = trainable(tr, min_rows, group).select(*group)
    tr = tr.join(groups, group, "left_semi")
    coefs = models.grouped_wls(tr, group, features, "weekly_amount", "weight", ridge=1e-2)
    fitted = models.apply_wls(tr, coefs, group, features, "_fit", how="inner")
    err = weighted_mae(fitted, "weekly_amount", "_fit", "weight", group, "train_wmae") \
        .drop("n_rows")
    scored = models.apply_wls(sc, coefs, group, features, "_p").join(err, group, "left")
    return scored.select(*KEY, F.col("_p").isNotNull().alias("trained"),
                         F.coalesce(_finite("_p"), F.lit(0.0)).alias("weekly_sales"),
                         "train_wmae")


def per_group_fit_predict(train_panel: DataFrame, score: DataFrame, conditions: DataFrame,
                          holidays: DataFrame, min_rows: int = 5) -> DataFrame:
    """``grouped_forecast`` with one model per store department.

    A series of few weeks can't tell a trend from chance, so forecasts stay within
    the series' own range and half its width beyond.
    """
    tr, sc = group_design(train_panel, score, conditions, holidays)
    out = grouped_forecast(tr, sc, revenue.SERIES, GROUP_FEATURES, min_rows)
    width = (F.max("weekly_amount") - F.min("weekly_amount")) / 2
    span = tr.groupBy(*revenue.SERIES).agg((F.min("weekly_amount") - width).alias("_low"), (F.max("weekly_amount") + width).alias("_high"))
    inside = F.greatest(F.least("weekly_sales", "_high"), "_low")
    return (out.join(span, revenue.SERIES, "left").withColumn("weekly_sales", F.when(F.col("trained"), inside).otherwise(0.0))
            .drop("_low", "_high"))


def factorization_fit_predict(train_panel: DataFrame, score: DataFrame, conditions: DataFrame,
                              holidays: DataFrame) -> DataFrame:
    """One linear model of all rows plus a factor of the store times a factor of the department.

    The factors are fitted to what the linear part leaves; stores and
    departments without training rows add nothing to it.
    """
    tr, sc = (week_features(rows, conditions, holidays) for rows in (training_rows(train_panel), score))
    model = LinearRegression(featuresCol="features", labelCol="weekly_amount", weightCol="weight",
                             regParam=1e-3, maxIter=100).fit(models.assemble(tr, WEEK_FEATURES))
    rest = model.transform(models.assemble(tr, WEEK_FEATURES)).withColumn(
        "_rest", F.col("weekly_amount") - F.col("prediction"))
    stores, depts = models.rank_one_factors(rest, "store_id", "dept_id", "_rest", "weight")
    scored = (model.transform(models.assemble(sc, WEEK_FEATURES))
              .join(stores, "store_id", "left").join(depts, "dept_id", "left"))
    return scored.select(*KEY, (_finite("prediction") + F.coalesce(F.col("u") * F.col("v"), F.lit(0.0)))
                         .alias("weekly_sales"))


def forecast_with_fallback(train_panel: DataFrame, score: DataFrame, conditions: DataFrame,
                           holidays: DataFrame, min_rows: int = 5) -> DataFrame:
    """Per-series models; the department model where a series has none or |forecast| <= 0.1.

    The department model uses no feature of the series itself, so it holds for
    series without history.
    """
    tr, sc = group_design(train_panel, score, conditions, holidays)
    series = grouped_forecast(tr, sc, revenue.SERIES, SERIES_FEATURES, min_rows)
    dept = grouped_forecast(tr, sc, ["dept_id"], SHARED_FEATURES, min_rows).select(
        *KEY, F.col("weekly_sales").alias("_dept"), F.col("trained").alias("_dept_trained"))
    joined = series.join(dept, KEY)
    primary_ok = F.col("trained") & (F.abs(F.col("weekly_sales")) > 0.1)
    value = (F.when(primary_ok, F.col("weekly_sales"))
             .when(F.col("_dept_trained"), F.col("_dept")).otherwise(F.lit(0.0)))
    return joined.select(*KEY, value.alias("weekly_sales"))


def holdout_split(rows: DataFrame, weeks: int = 13) -> tuple[DataFrame, DataFrame]:
    """Panel rows before and within the final ``weeks`` weeks."""
    last = rows.agg(F.max("week_date").alias("_last"))
    tagged = rows.crossJoin(F.broadcast(last)).withColumn(
        "_test", F.col("week_date") > F.date_sub("_last", 7 * weeks))
    return (tagged.filter(~F.col("_test")).drop("_last", "_test"),
            tagged.filter(F.col("_test")).drop("_last", "_test"))


def holdout_wmae(predictions: DataFrame, actual: DataFrame) -> DataFrame:
    """Holiday-weighted MAE of forecasts against held-out panel rows."""
    j = actual.select(*KEY, "weekly_amount", "is_holiday").join(
        predictions.select(*KEY, "weekly_sales"), KEY).withColumn(
        "_w", F.when(F.col("is_holiday"), 5.0).otherwise(1.0))
    return weighted_mae(j, "weekly_amount", "weekly_sales", "_w")


def _inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return panel(spark, data_dir), requests(spark, data_dir), t.store_conditions, t.holiday_calendar


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request weeks forecast by one weighted linear regression."""
    p, r, c, h = _inputs(spark, data_dir)
    return linear_fit_predict(p, r.select(*KEY, "is_holiday"), c, h)


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request weeks forecast by one weighted gradient-boosted tree ensemble."""
    p, r, c, h = _inputs(spark, data_dir)
    return boosted_fit_predict(p, r.select(*KEY, "is_holiday"), c, h)


def per_group_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regression per store department with enough history, with its training error."""
    p, r, c, h = _inputs(spark, data_dir)
    return per_group_fit_predict(p, r.select(*KEY, "is_holiday"), c, h).select(
        *KEY, "weekly_sales", "trained", "train_wmae")


def factorization_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request weeks forecast by a rank-one store x department factor model."""
    p, r, c, h = _inputs(spark, data_dir)
    return factorization_fit_predict(p, r.select(*KEY, "is_holiday"), c, h)


def forecast_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every requested week and write the ``id,weekly_sales`` submission CSV."""
    p, r, c, h = _inputs(spark, data_dir)
    fc = forecast_with_fallback(p, r.select(*KEY, "is_holiday"), c, h)
    out = fc.select(submission_id().alias("id"), *KEY, "weekly_sales")
    folder = scratch_path(spark, "forecast_weekly_revenue")
    out.write.mode("overwrite").parquet(f"{folder}/forecast")
    written = spark.read.parquet(f"{folder}/forecast")
    (written.select("id", "weekly_sales").write.mode("overwrite").option("header", True)
     .csv(f"{folder}/submission"))
    return written


def forecast_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design table of panel and request rows: calendar, holiday, covariate, kernel, cross features."""
    p, r, c, h = _inputs(spark, data_dir)
    stats = target_statistics(training_rows(p))
    rows = (p.select(*KEY, "is_holiday", "weekly_amount").withColumn("split", F.lit("panel"))
            .unionByName(r.select(*KEY, "is_holiday").withColumn("split", F.lit("request")),
                         allowMissingColumns=True))
    d = design(rows, c, h, stats)
    return d.select(
        *KEY, "split", "weekly_amount", "is_holiday", "holiday_code", *WEEK_FEATURES, *TARGET_STATS,
        (F.col("dept_id") * 2 + F.col("is_holiday").cast("int")).alias("dept_holiday"),
        (F.col("dept_id") * 53 + F.col("week_year")).alias("dept_week"),
        F.when(F.col("is_holiday"), 5).otherwise(1).alias("weight"))


def model_impute_table(conditions: DataFrame, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Fill markdown NULLs by regression on the other conditions, else store-holiday medians.

    For each markdown column a boosted regression on the other eight
    conditions and the holiday flag is trained on all rows where all of them are
    known and fills the NULLs of rows whose predictors are complete.  The error
    report comes from an earlier fit with a fifth of those rows held out.  Returns the filled table and a report of
    the holdout mean absolute error per column.
    """
    rows = revenue.distinct_conditions(conditions).select(
        "store_id", "week_date", "is_holiday", *revenue.CONDITIONS)
    medians = revenue.store_medians(rows, revenue.MARKDOWNS, ["store_id", "is_holiday"])
    out = rows.join(medians, ["store_id", "is_holiday"], "left")
    reports = []
    for m in revenue.MARKDOWNS:
        preds = [c for c in revenue.CONDITIONS if c != m] + ["_hol"]
        base = rows.withColumn("_hol", F.col("is_holiday").cast("double"))
        complete = F.lit(True)
        for c in preds:
            complete = complete & F.col(c).isNotNull()
        known = models.assemble(base.filter(complete & F.col(m).isNotNull()), preds)
        fit_part, test_part = known.randomSplit([0.8, 0.2], seed)
        gbt = GBTRegressor(featuresCol="features", labelCol=m, maxIter=20, maxDepth=4, seed=seed)
        err = gbt.fit(fit_part).transform(test_part).agg(
            F.avg(F.abs(F.col("prediction") - F.col(m))).alias("mae"),
            F.count(F.lit(1)).alias("n_test"))
        reports.append(err.select(F.lit(m).alias("column"), "mae", "n_test"))
        model = gbt.fit(known)
        fill = model.transform(models.assemble(base.filter(complete & F.col(m).isNull()), preds)) \
            .select("store_id", "week_date", F.col("prediction").alias(f"_fill_{m}"))
        out = out.join(fill, ["store_id", "week_date"], "left")
    filled = out.select("store_id", "week_date", *[
        F.coalesce(F.col(m), F.col(f"_fill_{m}"), F.col(f"_med_{m}")).alias(m)
        for m in revenue.MARKDOWNS])
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return filled, report


def model_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markdowns filled by regression with a store-holiday median fallback; error report written."""
    filled, report = model_impute_table(Tables(spark, data_dir).store_conditions)
    report.write.mode("overwrite").parquet(f"{scratch_path(spark, 'model_impute')}/report")
    return filled


def regression_errors(spark: SparkSession, data_dir: str, weeks: int = 13) -> DataFrame:
    """Errors of the per-series forecast with department fallback on the final ``weeks`` weeks.

    Models are fitted on the earlier panel rows only; the report holds the
    holiday-weighted MAE, plain MAE and MSE overall (``dept_id`` NULL) and per
    department.
    """
    rows, _, conditions, holidays = _inputs(spark, data_dir)
    train, test = holdout_split(rows, weeks)
    pred = forecast_with_fallback(train, test.select(*KEY, "is_holiday"), conditions, holidays)
    j = (test.select(*KEY, "weekly_amount", "is_holiday").join(pred, KEY)
         .withColumn("_w", F.when(F.col("is_holiday"), 5.0).otherwise(1.0)))
    return metrics.regression_errors(j, "weekly_amount", "weekly_sales", "_w", "dept_id")
