"""Revenue forecasting jobs: panel clean-up, covariates, calendar, kernels and crosses.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame over
the revenue tables in ``data_dir``.  SQL constants beside them state the same
results over tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import calendar as cal
from quarry.functions import numeric
from quarry.operators import encode, revenue, seasonal
from quarry.operators.metrics import weighted_mae
from quarry.session import cut_lineage
from quarry.sources.tables import Tables

CORE = revenue.CORE_CONDITIONS


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned weekly panel: the latest report per (store, dept, week)."""
    return revenue.latest_reports(Tables(spark, data_dir).dept_weekly_revenue)


# Shared CTE: the latest report per store department week.
_PANEL_SQL = """
  SELECT store_id, dept_id, week_date,
         arg_max(weekly_amount, (reported_at, weekly_amount)) AS weekly_amount,
         arg_max(is_holiday, (reported_at, weekly_amount)) AS is_holiday
  FROM dept_weekly_revenue GROUP BY 1, 2, 3"""


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).revenue_forecast_requests.dropDuplicates(revenue.PANEL_KEY)


def covariate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with their store's conditions of the week (inner join)."""
    t = Tables(spark, data_dir)
    out = revenue.covariate_join(panel(spark, data_dir), t.store_conditions)
    return out.select(*revenue.PANEL_KEY, "weekly_amount", "is_holiday", *revenue.CONDITIONS)


COVARIATE_JOIN_SQL = f"""
WITH p AS ({_PANEL_SQL}),
c AS (SELECT DISTINCT * FROM store_conditions)
SELECT p.store_id, p.dept_id, p.week_date, p.weekly_amount, p.is_holiday,
  {", ".join("c." + x for x in revenue.CONDITIONS)}
FROM p JOIN c ON p.store_id = c.store_id AND p.week_date = c.week_date
  AND p.is_holiday = c.is_holiday
"""


def group_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing store conditions filled with the store's median of that column."""
    rows = revenue.distinct_conditions(Tables(spark, data_dir).store_conditions)
    out = revenue.median_impute(rows, revenue.CONDITIONS, ["store_id"])
    return out.select("store_id", "week_date", *revenue.CONDITIONS)


GROUP_MEDIAN_IMPUTE_SQL = """
WITH c AS (SELECT DISTINCT * FROM store_conditions),
m AS (SELECT store_id, """ + ", ".join(f"median({x}) AS m_{x}" for x in revenue.CONDITIONS) + """
      FROM c GROUP BY 1)
SELECT c.store_id, c.week_date, """ + ", ".join(
    f"coalesce(c.{x}, m.m_{x}) AS {x}" for x in revenue.CONDITIONS) + """
FROM c JOIN m USING (store_id)
"""


def approx_group_median_impute(spark: SparkSession, data_dir: str,
                               accuracy: int = 10000) -> DataFrame:
    """Missing markdowns filled with an approximate per-store median.

    ``percentile_approx`` keeps a bounded sketch per store instead of all
    values, with rank error about ``1 / accuracy``.
    """
    rows = revenue.distinct_conditions(Tables(spark, data_dir).store_conditions)
    out = revenue.median_impute(rows, revenue.MARKDOWNS, ["store_id"], approx_accuracy=accuracy)
    return out.select("store_id", "week_date", *revenue.MARKDOWNS)


def group_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store conditions imputed by store median, centred and divided by the store variance."""
    imputed = group_median_impute(spark, data_dir)
    out = revenue.group_normalize(imputed, revenue.CONDITIONS, ["store_id"])
    return out.select("store_id", "week_date", *revenue.CONDITIONS)


GROUP_NORMALIZE_SQL = f"""
WITH i AS ({GROUP_MEDIAN_IMPUTE_SQL}),
s AS (SELECT store_id, """ + ", ".join(
    f"avg({x}) AS m_{x}, var_samp({x}) AS v_{x}" for x in revenue.CONDITIONS) + """
      FROM i GROUP BY 1)
SELECT i.store_id, i.week_date, """ + ", ".join(
    f"CASE WHEN v_{x} <> 0 THEN (i.{x} - m_{x}) / v_{x} END AS {x}" for x in revenue.CONDITIONS) + """
FROM i JOIN s USING (store_id)
"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week, month and elapsed-period numbers of every requested week."""
    weeks = Tables(spark, data_dir).revenue_forecast_requests.select("week_date").distinct()
    return weeks.select("week_date", *[c.alias(n) for n, c in
                                       cal.calendar_parts("week_date").items()])


CALENDAR_PARTS_SQL = """
SELECT DISTINCT week_date,
  CAST((dayofyear(week_date) - 1) // 7 AS INTEGER) AS week_year,
  CAST((day(week_date) - 1) // 7 AS INTEGER) AS week_month,
  CAST(month(week_date) - 1 AS INTEGER) AS month0,
  CAST(floor((week_date - DATE '2010-01-01') / 7) AS INTEGER) AS week_a,
  CAST(floor((week_date - DATE '2010-01-01') / 30) AS INTEGER) AS month_a,
  CAST(floor((week_date - DATE '2010-01-01') / 90) AS INTEGER) AS season_a,
  CAST(floor((week_date - DATE '2010-01-01') / 365) AS INTEGER) AS year_a
FROM revenue_forecast_requests
"""


def shifted_seasons(spark: SparkSession, data_dir: str, window_length: int = 4,
                    shift_length: int = 1, shift_time: int = 4) -> DataFrame:
    """Overlapping shifted seasonal windows of each panel week."""
    weeks = Tables(spark, data_dir).dept_weekly_revenue.select("week_date").distinct()
    return weeks.select("week_date", cal.shifted_seasons("week_date", window_length,
                                                         shift_length, shift_time).alias("seasons"))


SHIFTED_SEASONS_SQL = """
SELECT DISTINCT week_date, [CAST(((((dayofyear(week_date) - 1) // 7) + k) // 4) % 13 AS INTEGER)
                            FOR k IN range(4)] AS seasons
FROM dept_weekly_revenue
"""


def holiday_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday code (0 for none) and sample weight of every panel or request week."""
    t = Tables(spark, data_dir)
    weeks = (t.dept_weekly_revenue.select("week_date")
             .union(t.revenue_forecast_requests.select("week_date")).distinct())
    return with_holiday_code(weeks, t.holiday_calendar)


def with_holiday_code(rows: DataFrame, holidays: DataFrame, date: str = "week_date") -> DataFrame:
    """Left join to the holiday calendar: ``holiday_code`` and weight 5 for holiday weeks.

    The calendar holds one row per holiday date (a few per year), so it is
    broadcast.
    """
    h = holidays.select(F.col("holiday_date").alias(date), "holiday_code")
    out = rows.join(F.broadcast(h), date, "left")
    code = F.coalesce(F.col("holiday_code"), F.lit(0)).cast("int")
    return out.withColumn("holiday_code", code).withColumn(
        "weight", F.when(code > 0, 5).otherwise(1).cast("int"))


HOLIDAY_CODE_SQL = """
WITH w AS (SELECT week_date FROM dept_weekly_revenue UNION SELECT week_date
           FROM revenue_forecast_requests)
SELECT w.week_date, CAST(coalesce(h.holiday_code, 0) AS INTEGER) AS holiday_code,
  CAST(CASE WHEN coalesce(h.holiday_code, 0) > 0 THEN 5 ELSE 1 END AS INTEGER) AS weight
FROM w LEFT JOIN holiday_calendar h ON h.holiday_date = w.week_date
"""


def row_id_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission id, sample weight and group key of every request row."""
    r = requests(spark, data_dir)
    return r.select(*revenue.PANEL_KEY, submission_id().alias("id"),
                    F.when(F.col("is_holiday"), 5).otherwise(1).cast("int").alias("weight"),
                    F.concat_ws("-", "store_id", "dept_id").alias("group_key"))


def submission_id():
    return F.concat_ws("_", "store_id", "dept_id", F.date_format("week_date", "yyyy-MM-dd"))


ROW_ID_WEIGHT_SQL = """
SELECT DISTINCT store_id, dept_id, week_date,
  store_id || '_' || dept_id || '_' || strftime(week_date, '%Y-%m-%d') AS id,
  CAST(CASE WHEN is_holiday THEN 5 ELSE 1 END AS INTEGER) AS weight,
  store_id || '-' || dept_id AS group_key
FROM revenue_forecast_requests
"""


def trainable_groups(spark: SparkSession, data_dir: str, min_rows: int = 5) -> DataFrame:
    """Store departments with at least ``min_rows`` positive panel weeks."""
    return trainable(panel(spark, data_dir), min_rows)


def trainable(rows: DataFrame, min_rows: int = 5, by: list[str] = revenue.SERIES) -> DataFrame:
    return (rows.filter(F.col("weekly_amount") > 0).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= min_rows))


TRAINABLE_GROUPS_SQL = f"""
WITH p AS ({_PANEL_SQL})
SELECT store_id, dept_id, count(*) AS n_rows FROM p WHERE weekly_amount > 0
GROUP BY 1, 2 HAVING count(*) >= 5
"""


def group_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' median and sample sd of weekly revenue, attached to its requests."""
    stats = panel(spark, data_dir).groupBy(*revenue.SERIES).agg(
        F.median("weekly_amount").alias("amount_median"),
        F.stddev_samp("weekly_amount").alias("amount_sd"))
    return requests(spark, data_dir).select(*revenue.PANEL_KEY).join(stats, revenue.SERIES)


GROUP_TARGET_STATS_SQL = f"""
WITH p AS ({_PANEL_SQL}),
s AS (SELECT store_id, dept_id, median(weekly_amount) AS amount_median,
        stddev_samp(weekly_amount) AS amount_sd FROM p GROUP BY 1, 2),
r AS (SELECT DISTINCT store_id, dept_id, week_date FROM revenue_forecast_requests)
SELECT r.*, s.amount_median, s.amount_sd FROM r JOIN s USING (store_id, dept_id)
"""


def exponential_kernel(spark: SparkSession, data_dir: str, cycle: int = 365,
                       base: float = 0.8, c: float = 0.0) -> DataFrame:
    """Seasonal profile per series with exponential weights by in-cycle distance."""
    p = panel(spark, data_dir)
    return seasonal.exponential_profile(p, revenue.SERIES, cal.days_since("week_date"),
                                        "weekly_amount", cycle, base, c)


EXPONENTIAL_KERNEL_SQL = f"""
WITH p AS ({_PANEL_SQL}),
t AS (SELECT store_id, dept_id, (week_date - DATE '2010-01-01') AS t, weekly_amount AS y FROM p),
x AS (SELECT t.*, ph AS phase, pow(0.8, abs(t - ph) % 365) AS w
      FROM t, range(365) r(ph))
SELECT store_id, dept_id, CAST(phase AS INTEGER) AS phase, sum(w * y) / sum(w) AS value
FROM x GROUP BY 1, 2, 3
"""


def triangular_kernel(spark: SparkSession, data_dir: str, cycle: int = 365, window: int = 7,
                      a: float = 1.0, b: float = 2.0) -> DataFrame:
    """Seasonal profile per series spreading each week over neighbouring phases."""
    p = panel(spark, data_dir)
    return seasonal.triangular_profile(p, revenue.SERIES, cal.days_since("week_date"),
                                       "weekly_amount", cycle, window, a, b)


TRIANGULAR_KERNEL_SQL = f"""
WITH p AS ({_PANEL_SQL}),
t AS (SELECT store_id, dept_id, (week_date - DATE '2010-01-01') AS t, weekly_amount AS y FROM p),
m AS (SELECT max(t) AS mt FROM t),
x AS (SELECT t.*, d, 1 + (2 - 1) * (1 - abs(d) / 7.0) AS w
      FROM t, m, range(-7, 8) r(d) WHERE t - d >= 0 AND t - d <= m.mt)
SELECT store_id, dept_id, CAST((t - d) % 365 AS INTEGER) AS phase, sum(w * y) / sum(w) AS value
FROM x GROUP BY 1, 2, 3
"""


# Part of a date, length of its cycle and kernel base of each seasonal profile; SQL for the part.
CYCLES = {
    "day": (cal.days_since, 365, 0.8, "week_date - DATE '2010-01-01'"),
    "season": (lambda date: cal.elapsed(date, 90), 4, 0.1, "(week_date - DATE '2010-01-01') // 90"),
    "week_year": (cal.week_of_year, 52, 0.8, "(dayofyear(week_date) - 1) // 7"),
    "week_month": (cal.week_of_month, 4, 0.8, "(day(week_date) - 1) // 7"),
    "month": (cal.month0, 12, 0.8, "month(week_date) - 1"),
}
PROFILE_GROUPS = {"series": revenue.SERIES, "dept": ["dept_id"], "store": ["store_id"]}


def profiles_by_phase(rows: DataFrame, group: list[str]) -> DataFrame:
    """One row per group with an array over the phases of each of ``CYCLES``."""
    out = rows.select(*group).distinct()
    for name, (part, cycle, base, _) in CYCLES.items():
        out = out.join(seasonal.exponential_profiles(rows, group, part("week_date"), "weekly_amount", cycle, base,
                                                     out=f"_{name}"), group)
    return out


def seasonal_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal revenue profiles of every panel and request week's series, department and store over five cycles."""
    p = cut_lineage(panel(spark, data_dir).select(*revenue.PANEL_KEY, "weekly_amount"))
    out = p.select(*revenue.PANEL_KEY).union(requests(spark, data_dir).select(*revenue.PANEL_KEY)).distinct()
    for level, group in PROFILE_GROUPS.items():
        out = out.join(profiles_by_phase(p, group), group, "left").withColumns({
            f"{level}_{name}": F.col(f"_{name}")[F.pmod(part("week_date"), F.lit(cycle))]
            for name, (part, cycle, *_) in CYCLES.items()}).drop(*(f"_{name}" for name in CYCLES))
    return out.select(*revenue.PANEL_KEY, *(f"{level}_{name}" for name in CYCLES for level in PROFILE_GROUPS))


_PROFILES = [(f"{level}_{name}", keys, part, cycle, base) for name, (_, cycle, base, part) in CYCLES.items()
             for level, keys in PROFILE_GROUPS.items()]
SEASONAL_PROFILE_TABLE_SQL = f"""
WITH p AS ({_PANEL_SQL}),
r AS (SELECT store_id, dept_id, week_date FROM p
      UNION SELECT store_id, dept_id, week_date FROM revenue_forecast_requests),
""" + ",\n".join(f"""{name} AS (
  SELECT {', '.join(keys)}, phase, sum(w * weekly_amount) / sum(w) AS {name}
  FROM (SELECT p.*, phase, pow({base}, abs({part} - phase) % {cycle}) AS w FROM p, range({cycle}) c(phase))
  GROUP BY {', '.join(keys)}, phase)""" for name, keys, part, cycle, base in _PROFILES) + f"""
SELECT r.store_id, r.dept_id, r.week_date, {', '.join(name for name, *_ in _PROFILES)}
FROM r
""" + "\n".join(f"LEFT JOIN {name} ON {' AND '.join(f'r.{k} = {name}.{k}' for k in keys)} "
                f"AND {name}.phase = ({part.replace('week_date', 'r.week_date')}) % {cycle}"
                for name, keys, part, cycle, _ in _PROFILES)


def dept_week_profile(rows: DataFrame, base: float = 0.8) -> DataFrame:
    """Department profile over week-of-year (cycle 52), all stores pooled."""
    return seasonal.exponential_profile(rows, ["dept_id"], cal.week_of_year("week_date"),
                                        "weekly_amount", 52, base, 0.0, "dept_week_profile")


def timeline_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's week-of-year profile attached to the forecast requests."""
    prof = dept_week_profile(panel(spark, data_dir))
    r = requests(spark, data_dir).select(*revenue.PANEL_KEY).withColumn(
        "phase", F.pmod(cal.week_of_year("week_date"), F.lit(52)))
    return r.join(prof, ["dept_id", "phase"]).select(*revenue.PANEL_KEY, "dept_week_profile")


TIMELINE_KERNEL_SQL = f"""
WITH p AS ({_PANEL_SQL}),
t AS (SELECT dept_id, (dayofyear(week_date) - 1) // 7 AS t, weekly_amount AS y FROM p),
x AS (SELECT t.*, ph AS phase, pow(0.8, abs(t - ph) % 52) AS w FROM t, range(52) r(ph)),
prof AS (SELECT dept_id, phase, sum(w * y) / sum(w) AS v FROM x GROUP BY 1, 2),
r AS (SELECT DISTINCT store_id, dept_id, week_date FROM revenue_forecast_requests)
SELECT r.store_id, r.dept_id, r.week_date, prof.v AS dept_week_profile
FROM r JOIN prof ON prof.dept_id = r.dept_id AND prof.phase = ((dayofyear(r.week_date) - 1) // 7) % 52
"""


def nonlinear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square, cube, exponential and shifted log of temperature, fuel price, CPI, unemployment."""
    rows = revenue.distinct_conditions(Tables(spark, data_dir).store_conditions)
    mins = rows.agg(*[F.min(c).alias(f"_min_{c}") for c in CORE])
    joined = rows.crossJoin(F.broadcast(mins))
    cols = []
    for c in CORE:
        for suffix, expr in numeric.nonlinear(F.col(c), F.col(f"_min_{c}")).items():
            cols.append(expr.cast("double").alias(f"{c}_{suffix}"))
    return joined.select("store_id", "week_date", *cols)


NONLINEAR_FEATURES_SQL = """
WITH c AS (SELECT DISTINCT * FROM store_conditions),
m AS (SELECT """ + ", ".join(f"min({x}) AS n_{x}" for x in CORE) + """ FROM c)
SELECT store_id, week_date, """ + ", ".join(
    f"pow({x}, 2) AS {x}_sq, pow({x}, 3) AS {x}_cube, exp({x}) AS {x}_exp, "
    f"ln({x} - n_{x} + 1) AS {x}_log" for x in CORE) + """
FROM c, m
"""


def ratio_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares, pairwise products and guarded ratios of the four core conditions."""
    rows = revenue.distinct_conditions(Tables(spark, data_dir).store_conditions)
    xs = [F.coalesce(F.col(c), F.lit(0.0)) for c in CORE]
    return rows.select("store_id", "week_date", numeric.ratio_interactions(xs).alias("features"))


def basis_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polynomial-exponential basis of the core conditions with guarded pair terms."""
    rows = revenue.distinct_conditions(Tables(spark, data_dir).store_conditions)
    xs = [F.coalesce(F.col(c), F.lit(0.0)) for c in CORE]
    return rows.select("store_id", "week_date", numeric.basis_interactions(xs).alias("features"))


def _with_store_index(rows: DataFrame, stores_from: DataFrame) -> DataFrame:
    idx = encode.store_index(stores_from)
    return rows.join(idx, "store_id")


def category_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store x department, department x holiday and department x week codes."""
    p = panel(spark, data_dir)
    out = _with_store_index(p, p)
    return out.select(
        *revenue.PANEL_KEY,
        (F.col("store_index") * 100 + F.col("dept_id")).cast("long").alias("store_dept"),
        (F.col("dept_id") * 2 + F.col("is_holiday").cast("int")).cast("int").alias("dept_holiday"),
        (F.col("dept_id") * 53 + cal.week_of_year("week_date")).cast("int").alias("dept_week"))


CATEGORY_CROSS_SQL = f"""
WITH p AS ({_PANEL_SQL}),
s AS (SELECT store_id, dense_rank() OVER (ORDER BY store_id) - 1 AS si
      FROM (SELECT DISTINCT store_id FROM p))
SELECT p.store_id, p.dept_id, p.week_date, CAST(si * 100 + p.dept_id AS BIGINT) AS store_dept,
  CAST(p.dept_id * 2 + CASE WHEN p.is_holiday THEN 1 ELSE 0 END AS INTEGER) AS dept_holiday,
  CAST(p.dept_id * 53 + (dayofyear(p.week_date) - 1) // 7 AS INTEGER) AS dept_week
FROM p JOIN s USING (store_id)
"""


def missingness_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bit mask of missing markdowns per store week, crossed with the store."""
    rows = revenue.distinct_conditions(Tables(spark, data_dir).store_conditions)
    mask = sum(F.col(m).isNull().cast("int") * (1 << i) for i, m in enumerate(revenue.MARKDOWNS))
    out = _with_store_index(rows, rows)
    return out.select("store_id", "week_date", mask.cast("int").alias("missing_mask"),
                      (F.col("store_index") * 32 + mask).cast("long").alias("store_missing_code"))


MISSINGNESS_CROSS_SQL = """
WITH c AS (SELECT DISTINCT * FROM store_conditions),
s AS (SELECT store_id, dense_rank() OVER (ORDER BY store_id) - 1 AS si
      FROM (SELECT DISTINCT store_id FROM c)),
m AS (SELECT store_id, week_date, """ + " + ".join(
    f"CASE WHEN {x} IS NULL THEN {1 << i} ELSE 0 END" for i, x in enumerate(revenue.MARKDOWNS)) + """
      AS mask FROM c)
SELECT m.store_id, m.week_date, CAST(mask AS INTEGER) AS missing_mask,
  CAST(si * 32 + mask AS BIGINT) AS store_missing_code
FROM m JOIN s USING (store_id)
"""


def median_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each core condition from its median in half standard deviations."""
    rows = revenue.distinct_conditions(Tables(spark, data_dir).store_conditions)
    out = encode.median_bins(rows, CORE)
    return out.select("store_id", "week_date", *[f"{c}_bin" for c in CORE])


MEDIAN_BINS_SQL = """
WITH c AS (SELECT DISTINCT * FROM store_conditions),
s AS (SELECT """ + ", ".join(f"median({x}) AS m_{x}, stddev_samp({x}) AS s_{x}" for x in CORE) + """
      FROM c)
SELECT store_id, week_date, """ + ", ".join(
    f"CAST(CASE WHEN {x} IS NULL THEN 0 ELSE coalesce(floor(least(21, greatest(1, "
    f"2 * ({x} - m_{x}) / nullif(s_{x}, 0) + 10))), 0) END AS INTEGER) AS {x}_bin" for x in CORE) + """
FROM c, s
"""


def seasonal_naive_wmae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday-weighted MAE of a same-week-last-year forecast, overall and per department."""
    p = panel(spark, data_dir)
    prev = p.select(*revenue.SERIES, F.date_add("week_date", 364).alias("week_date"),
                    F.col("weekly_amount").alias("forecast"))
    scored = p.join(prev, revenue.PANEL_KEY).withColumn(
        "w", F.when(F.col("is_holiday"), 5.0).otherwise(1.0))
    err = F.abs(F.col("weekly_amount") - F.col("forecast"))
    return scored.rollup("dept_id").agg(
        (F.sum(F.col("w") * err) / F.sum("w")).alias("wmae"),
        F.count(F.lit(1)).alias("n_rows"))


SEASONAL_NAIVE_WMAE_SQL = f"""
WITH p AS ({_PANEL_SQL}),
s AS (SELECT a.dept_id, a.weekly_amount - b.weekly_amount AS e,
        CASE WHEN a.is_holiday THEN 5.0 ELSE 1.0 END AS w
      FROM p a JOIN p b ON a.store_id = b.store_id AND a.dept_id = b.dept_id
        AND b.week_date = a.week_date - INTERVAL 364 DAY)
SELECT dept_id, sum(w * abs(e)) / sum(w) AS wmae, count(*) AS n_rows FROM s
GROUP BY ROLLUP (dept_id)
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator positions of store, department, week of year and month per panel row."""
    p = panel(spark, data_dir)
    idx = encode.store_index(p)
    n_stores = idx.agg(F.count(F.lit(1)).alias("_S"))
    out = p.join(idx, "store_id").crossJoin(F.broadcast(n_stores))
    s = F.col("_S")
    positions = F.array(F.col("store_index"), s + F.col("dept_id") - 1,
                        s + 99 + cal.week_of_year("week_date"), s + 152 + cal.month0("week_date"))
    return out.select(*revenue.PANEL_KEY,
                      F.array_sort(F.transform(positions, lambda x: x.cast("int"))).alias("positions"))


ONE_HOT_SQL = f"""
WITH p AS ({_PANEL_SQL}),
s AS (SELECT store_id, dense_rank() OVER (ORDER BY store_id) - 1 AS si
      FROM (SELECT DISTINCT store_id FROM p)),
n AS (SELECT count(*) AS S FROM s)
SELECT p.store_id, p.dept_id, p.week_date,
  list_sort([CAST(si AS INTEGER), CAST(S + dept_id - 1 AS INTEGER),
             CAST(S + 99 + (dayofyear(week_date) - 1) // 7 AS INTEGER),
             CAST(S + 152 + month(week_date) - 1 AS INTEGER)]) AS positions
FROM p JOIN s USING (store_id), n
"""
