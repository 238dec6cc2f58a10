"""Weekly revenue panel and store covariates: clean-up, joins, imputation, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["store_id", "dept_id"]
PANEL_KEY = ["store_id", "dept_id", "week_date"]
CONDITIONS = ["temperature", "fuel_price", "markdown1", "markdown2", "markdown3",
              "markdown4", "markdown5", "cpi", "unemployment"]
MARKDOWNS = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]
CORE_CONDITIONS = ["temperature", "fuel_price", "cpi", "unemployment"]


def latest_reports(reports: DataFrame, key: list[str] = PANEL_KEY) -> DataFrame:
    """One row per key: the report with the greatest ``reported_at``.

    Exact repeats collapse; two different reports with the same time keep
    the larger amount.  A single grouped ``max`` over a struct whose first
    fields are the ordering, so it combines map-side before the shuffle.
    """
    other = [c for c in reports.columns if c not in key + ["reported_at", "weekly_amount"]]
    best = F.max(F.struct("reported_at", "weekly_amount", *other)).alias("_best")
    return reports.groupBy(*key).agg(best).select(
        *key, *[F.col(f"_best.{c}").alias(c) for c in ["weekly_amount", *other, "reported_at"]])


def distinct_conditions(conditions: DataFrame) -> DataFrame:
    """Store conditions with exact repeats removed (one row per store week)."""
    return conditions.dropDuplicates(["store_id", "week_date"])


def covariate_join(panel: DataFrame, conditions: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the store's conditions of the week on (store, week, holiday flag)."""
    c = distinct_conditions(conditions).select("store_id", "week_date", "is_holiday", *CONDITIONS)
    return panel.join(c, ["store_id", "week_date", "is_holiday"], how)


def store_medians(conditions: DataFrame, columns: list[str], by: list[str],
                  approx_accuracy: int | None = None) -> DataFrame:
    """Exact (or approximate) median of each column per group, NULLs skipped."""
    if approx_accuracy:
        aggs = [F.percentile_approx(c, 0.5, approx_accuracy).alias(f"_med_{c}") for c in columns]
    else:
        aggs = [F.median(c).alias(f"_med_{c}") for c in columns]
    return conditions.groupBy(*by).agg(*aggs)


def median_impute(rows: DataFrame, columns: list[str], by: list[str],
                  medians: DataFrame | None = None,
                  approx_accuracy: int | None = None) -> DataFrame:
    """Fill NULLs with the group median; a group without values keeps NULL."""
    med = medians if medians is not None else store_medians(rows, columns, by, approx_accuracy)
    joined = rows.join(med, by, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in columns}) \
        .drop(*[f"_med_{c}" for c in columns])


def group_normalize(rows: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """``(x - mean) / sample variance`` per group; NULL where the variance is 0 or undefined."""
    stats = rows.groupBy(*by).agg(*[F.avg(c).alias(f"_m_{c}") for c in columns],
                                  *[F.var_samp(c).alias(f"_v_{c}") for c in columns])
    joined = rows.join(stats, by, "left")
    return joined.withColumns({
        c: F.when(F.col(f"_v_{c}") != 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_v_{c}"))
        for c in columns}).drop(*[f"_m_{c}" for c in columns], *[f"_v_{c}" for c in columns])
