"""Proposal scoring jobs: point-in-time history, encodings and text features.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame
over the four proposal tables found in ``data_dir``.  The SQL constants next
to them state the same results in plain SQL over tables registered under
their own names; the test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import encode, history, proposals as prop
from quarry.operators.metrics import roc_auc
from quarry.operators import text as text_ops
from quarry.operators.text import smooth_tfidf
from quarry.sources.tables import Tables


def labeled_proposals(spark: SparkSession, data_dir: str, columns: list[str] | None = None
                      ) -> DataFrame:
    """Proposals with ``label`` 1/0 (NULL without an outcome row)."""
    t = Tables(spark, data_dir)
    p = t.proposals
    if columns is not None:
        p = p.select("proposal_id", "date_posted", *[c for c in columns
                                                      if c not in ("proposal_id", "date_posted")])
    return prop.with_label(p, t.proposal_outcomes)


# Shared CTE of the SQL statements: proposals with a 0/1 label (unlabeled as 0).
_LABELED_SQL = """
  SELECT p.*, CASE WHEN o.is_exciting = 't' THEN 1 ELSE 0 END AS y,
         CASE WHEN o.is_exciting = 't' THEN 1 WHEN o.is_exciting = 'f' THEN 0 END AS label
  FROM proposals p LEFT JOIN proposal_outcomes o USING (proposal_id)"""


def expanding_target_rate(spark: SparkSession, data_dir: str,
                          category: str = "teacher_acctid") -> DataFrame:
    """Smoothed exciting rate of the category on strictly earlier days, with running count."""
    rows = labeled_proposals(spark, data_dir, [category])
    out = history.expanding_target_rate(rows, category, "date_posted", "label")
    return out.select("proposal_id", "rate", "cnt")


EXPANDING_TARGET_RATE_SQL = f"""
WITH p AS ({_LABELED_SQL}),
daily AS (SELECT teacher_acctid AS k, date_posted AS d, count(*) AS n, sum(y) AS s
          FROM p GROUP BY 1, 2),
w AS (SELECT k, d,
        coalesce(sum(s) OVER (PARTITION BY k ORDER BY d
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sp,
        coalesce(sum(n) OVER (PARTITION BY k ORDER BY d
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS np,
        sum(n) OVER (PARTITION BY k ORDER BY d ROWS UNBOUNDED PRECEDING) AS nu,
        row_number() OVER (PARTITION BY k ORDER BY d) AS rn
      FROM daily)
SELECT p.proposal_id, CAST(w.sp AS DOUBLE) / (w.np + 1) AS rate,
       CAST(CASE WHEN w.rn = 1 THEN 0 ELSE 1 + w.nu END AS BIGINT) AS cnt
FROM p JOIN w ON p.teacher_acctid IS NOT DISTINCT FROM w.k AND p.date_posted = w.d
"""


def target_rate_since(spark: SparkSession, data_dir: str, category: str = "teacher_acctid",
                      start: str = "2010-04-01") -> DataFrame:
    """Earlier-day exciting rate counting only history from ``start``."""
    rows = labeled_proposals(spark, data_dir, [category])
    out = history.target_rate_since(rows, category, "date_posted", "label", start)
    return out.select("proposal_id", "rate", "cnt")


TARGET_RATE_SINCE_SQL = f"""
WITH p AS ({_LABELED_SQL}),
r AS (SELECT * FROM p WHERE date_posted >= DATE '2010-04-01'),
daily AS (SELECT teacher_acctid AS k, date_posted AS d, count(*) AS n, sum(y) AS s
          FROM r GROUP BY 1, 2),
w AS (SELECT k, d,
        coalesce(sum(s) OVER (PARTITION BY k ORDER BY d
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sp,
        coalesce(sum(n) OVER (PARTITION BY k ORDER BY d
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS np,
        sum(n) OVER (PARTITION BY k ORDER BY d ROWS UNBOUNDED PRECEDING) AS nu,
        row_number() OVER (PARTITION BY k ORDER BY d) AS rn
      FROM daily)
SELECT r.proposal_id, CAST(w.sp AS DOUBLE) / (w.np + 1) AS rate,
       CAST(CASE WHEN w.rn = 1 THEN 0 ELSE 1 + w.nu END AS BIGINT) AS cnt
FROM r JOIN w ON r.teacher_acctid IS NOT DISTINCT FROM w.k AND r.date_posted = w.d
UNION ALL
SELECT proposal_id, 0.0, CAST(0 AS BIGINT) FROM p WHERE date_posted < DATE '2010-04-01'
"""


HISTORY_CATEGORIES = [
    "resource_type", "teacher_prefix", "teacher_acctid", "schoolid", "school_city", "school_state", "school_metro",
    "school_district", "school_county", "primary_focus_subject", "primary_focus_area", "secondary_focus_subject",
    "secondary_focus_area", "poverty_level", "grade_level"]
HISTORY_STARTS = [None, "2010-01-01", "2011-01-01", "2012-01-01", "2013-01-01", "2013-07-01", "2013-10-01"]


def categories_and_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every proposal's date, fifteen categories and eleven outcomes."""
    t = Tables(spark, data_dir)
    outcomes = prop.label_join(t.proposals, t.proposal_outcomes).drop("date_posted")
    return t.proposals.select("proposal_id", "date_posted", *HISTORY_CATEGORIES).join(outcomes, "proposal_id")


def outcome_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier-day rates of all eleven outcomes by fifteen categories, each counted from every start date."""
    return history.target_rates_by_category(
        categories_and_outcomes(spark, data_dir), "proposal_id", HISTORY_CATEGORIES, "date_posted",
        prop.OUTCOME_FLAGS + prop.OUTCOME_NUMBERS, HISTORY_STARTS).drop("date_posted")


def rolling_row_rate(spark: SparkSession, data_dir: str, category: str = "teacher_acctid",
                     window: int = 20, shift: int = 0) -> DataFrame:
    """Mean label of the category's latest proposals, as known on earlier days."""
    rows = labeled_proposals(spark, data_dir, [category])
    out = history.rolling_row_rate(rows, category, "date_posted", "label", "proposal_id",
                                   window, shift)
    return out.select("proposal_id", "rate")


ROLLING_ROW_RATE_SQL = f"""
WITH p AS ({_LABELED_SQL}),
r AS (SELECT teacher_acctid AS k, date_posted AS d, proposal_id,
        avg(y) OVER (PARTITION BY teacher_acctid ORDER BY date_posted, proposal_id
                     ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS r
      FROM p),
daily AS (SELECT k, d, avg(r) AS m FROM r GROUP BY 1, 2),
lagged AS (SELECT k, d, coalesce(lag(m, 1) OVER (PARTITION BY k ORDER BY d), 0) AS rate
           FROM daily)
SELECT p.proposal_id, lagged.rate
FROM p JOIN lagged ON p.teacher_acctid IS NOT DISTINCT FROM lagged.k AND p.date_posted = lagged.d
"""


def expanding_daily_mean(spark: SparkSession, data_dir: str,
                         category: str = "teacher_acctid") -> DataFrame:
    """Mean daily exciting count over the category's earlier active days."""
    rows = labeled_proposals(spark, data_dir, [category])
    out = history.expanding_daily_mean(rows, category, "date_posted", "label")
    return out.select("proposal_id", "mean_daily", "n_days")


EXPANDING_DAILY_MEAN_SQL = f"""
WITH p AS ({_LABELED_SQL}),
daily AS (SELECT teacher_acctid AS k, date_posted AS d, sum(y) AS s FROM p GROUP BY 1, 2),
w AS (SELECT k, d,
        coalesce(avg(s) OVER (PARTITION BY k ORDER BY d
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mean_daily,
        CAST(row_number() OVER (PARTITION BY k ORDER BY d) - 1 AS BIGINT) AS n_days
      FROM daily)
SELECT p.proposal_id, w.mean_daily, w.n_days
FROM p JOIN w ON p.teacher_acctid IS NOT DISTINCT FROM w.k AND p.date_posted = w.d
"""


def rolling_daily_mean(spark: SparkSession, data_dir: str, category: str = "teacher_acctid",
                       latest: int = 2) -> DataFrame:
    """Mean daily exciting count over the latest ``latest`` earlier active days."""
    rows = labeled_proposals(spark, data_dir, [category])
    out = history.rolling_daily_mean(rows, category, "date_posted", "label", latest)
    return out.select("proposal_id", "mean_daily")


ROLLING_DAILY_MEAN_SQL = f"""
WITH p AS ({_LABELED_SQL}),
daily AS (SELECT teacher_acctid AS k, date_posted AS d, sum(y) AS s FROM p GROUP BY 1, 2),
w AS (SELECT k, d,
        coalesce(avg(s) OVER (PARTITION BY k ORDER BY d
                 ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), 0) AS mean_daily
      FROM daily)
SELECT p.proposal_id, w.mean_daily
FROM p JOIN w ON p.teacher_acctid IS NOT DISTINCT FROM w.k AND p.date_posted = w.d
"""


def activity_cumulative(spark: SparkSession, data_dir: str,
                        category: str = "teacher_acctid") -> DataFrame:
    """Proposals of the same category up to and including the proposal's day."""
    rows = Tables(spark, data_dir).proposals.select("proposal_id", "date_posted", category)
    out = history.activity_cumulative(rows, category, "date_posted")
    return out.select("proposal_id", "n_so_far")


ACTIVITY_CUMULATIVE_SQL = """
SELECT a.proposal_id, count(*) AS n_so_far
FROM proposals a JOIN proposals b
  ON a.teacher_acctid IS NOT DISTINCT FROM b.teacher_acctid AND b.date_posted <= a.date_posted
GROUP BY a.proposal_id
"""


def activity_rolling_mean(spark: SparkSession, data_dir: str, category: str = "teacher_acctid",
                          k: int = 2) -> DataFrame:
    """Mean daily proposal count over the category's latest ``k`` active days."""
    rows = Tables(spark, data_dir).proposals.select("proposal_id", "date_posted", category)
    out = history.activity_rolling_mean(rows, category, "date_posted", k)
    return out.select("proposal_id", "mean_count")


ACTIVITY_ROLLING_MEAN_SQL = """
WITH daily AS (SELECT teacher_acctid AS k, date_posted AS d, count(*) AS n
               FROM proposals GROUP BY 1, 2),
w AS (SELECT k, d, avg(n) OVER (PARTITION BY k ORDER BY d
                                ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS mean_count
      FROM daily)
SELECT p.proposal_id, CAST(w.mean_count AS DOUBLE) AS mean_count
FROM proposals p JOIN w ON p.teacher_acctid IS NOT DISTINCT FROM w.k AND p.date_posted = w.d
"""


def activity_trailing_days(spark: SparkSession, data_dir: str,
                           category: str = "schoolid") -> DataFrame:
    """Proposals of the category in the previous 90, 180 and 360 days."""
    rows = Tables(spark, data_dir).proposals.select("proposal_id", "date_posted", category)
    out = history.activity_trailing_days(rows, category, "date_posted")
    return out.select("proposal_id", "n_90", "n_180", "n_360")


ACTIVITY_TRAILING_DAYS_SQL = """
SELECT a.proposal_id,
  count(b.proposal_id) FILTER (WHERE b.date_posted >= a.date_posted - INTERVAL 90 DAY) AS n_90,
  count(b.proposal_id) FILTER (WHERE b.date_posted >= a.date_posted - INTERVAL 180 DAY) AS n_180,
  count(b.proposal_id) AS n_360
FROM proposals a LEFT JOIN proposals b
  ON a.schoolid IS NOT DISTINCT FROM b.schoolid
 AND b.date_posted < a.date_posted AND b.date_posted >= a.date_posted - INTERVAL 360 DAY
GROUP BY a.proposal_id
"""


def trailing_days_rate(spark: SparkSession, data_dir: str, category: str = "teacher_acctid",
                       window: int = 30, shift: int = 0) -> DataFrame:
    """Exciting rate over a trailing calendar window, lagged and carried forward."""
    rows = labeled_proposals(spark, data_dir, [category])
    out = history.trailing_days_rate(rows, category, "date_posted", "label", window, shift)
    return out.select("proposal_id", "rate", "cnt")


TRAILING_DAYS_RATE_SQL = f"""
WITH p AS ({_LABELED_SQL}),
daily AS (SELECT teacher_acctid AS k, date_posted AS d, count(*) AS n, sum(y) AS s
          FROM p GROUP BY 1, 2),
win AS (SELECT a.k, a.d, coalesce(sum(b.n), 0) AS sn, coalesce(sum(b.s), 0) AS ss
        FROM daily a LEFT JOIN daily b ON a.k IS NOT DISTINCT FROM b.k
          AND b.d < a.d AND b.d >= a.d - INTERVAL 30 DAY
        GROUP BY a.k, a.d),
v AS (SELECT k, d, sn, CASE WHEN sn > 0 THEN CAST(ss AS DOUBLE) / sn END AS v FROM win),
f AS (SELECT a.k, a.d,
        (SELECT b.v FROM v b WHERE b.k IS NOT DISTINCT FROM a.k AND b.d <= a.d
           AND b.v IS NOT NULL ORDER BY b.d DESC LIMIT 1) AS rate,
        (SELECT b.sn FROM v b WHERE b.k IS NOT DISTINCT FROM a.k AND b.d <= a.d
           AND b.v IS NOT NULL ORDER BY b.d DESC LIMIT 1) AS cnt
      FROM v a)
SELECT p.proposal_id, coalesce(f.rate, 0.0) AS rate, CAST(coalesce(f.cnt, 0) AS BIGINT) AS cnt
FROM p JOIN f ON p.teacher_acctid IS NOT DISTINCT FROM f.k AND p.date_posted = f.d
"""


def child_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and max over a proposal's items of the vendor's earlier-day mean daily exciting count."""
    t = Tables(spark, data_dir)
    labeled = labeled_proposals(spark, data_dir, [])
    items = t.proposal_resources.select("proposal_id", "vendor_id").join(
        labeled.select("proposal_id", "date_posted", "label"), "proposal_id")
    valued = history.expanding_daily_mean(items, "vendor_id", "date_posted", "label",
                                          mean="_v", days="_nd")
    agg = valued.groupBy("proposal_id").agg(F.avg("_v").alias("vendor_rate_mean"),
                                            F.max("_v").alias("vendor_rate_max"))
    out = labeled.select("proposal_id").join(agg, "proposal_id", "left")
    return out.select("proposal_id",
                      F.coalesce(F.col("vendor_rate_mean"), F.lit(0.0)).alias("vendor_rate_mean"),
                      F.coalesce(F.col("vendor_rate_max"), F.lit(0.0)).alias("vendor_rate_max"))


CHILD_HISTORY_ROLLUP_SQL = f"""
WITH p AS ({_LABELED_SQL}),
items AS (SELECT r.proposal_id, r.vendor_id, p.date_posted AS d, p.y
          FROM proposal_resources r JOIN p USING (proposal_id)),
daily AS (SELECT vendor_id AS k, d, sum(y) AS s FROM items GROUP BY 1, 2),
w AS (SELECT k, d, coalesce(avg(s) OVER (PARTITION BY k ORDER BY d
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS v FROM daily),
iv AS (SELECT i.proposal_id, w.v FROM items i
       JOIN w ON i.vendor_id IS NOT DISTINCT FROM w.k AND i.d = w.d),
agg AS (SELECT proposal_id, avg(v) AS m, max(v) AS x FROM iv GROUP BY 1)
SELECT p.proposal_id, coalesce(agg.m, 0.0) AS vendor_rate_mean,
       coalesce(agg.x, 0.0) AS vendor_rate_max
FROM p LEFT JOIN agg USING (proposal_id)
"""


def repeated_text_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track record of identical essay text: earlier-day rate, running and 90-day counts.

    The category key is the SHA-256 of the essay, so the shuffles carry a
    fixed 64-character key instead of the full text; NULL and missing
    essays share the NULL key.
    """
    t = Tables(spark, data_dir)
    labeled = labeled_proposals(spark, data_dir, [])
    rows = labeled.join(t.proposal_essays.select("proposal_id", "essay"), "proposal_id", "left")
    rows = rows.withColumn("_text", F.sha2(F.col("essay"), 256)).drop("essay")
    a = history.expanding_target_rate(rows, "_text", "date_posted", "label", "rate", "_cnt")
    b = history.activity_cumulative(a, "_text", "date_posted", "n_so_far")
    c = history.activity_trailing_days(b, "_text", "date_posted", (90,))
    return c.select("proposal_id", "rate", "n_so_far", "n_90")


REPEATED_TEXT_HISTORY_SQL = f"""
WITH p AS (SELECT l.*, e.essay AS txt FROM ({_LABELED_SQL}) l
           LEFT JOIN proposal_essays e USING (proposal_id)),
daily AS (SELECT txt AS k, date_posted AS d, count(*) AS n, sum(y) AS s FROM p GROUP BY 1, 2),
w AS (SELECT k, d,
        coalesce(sum(s) OVER (PARTITION BY k ORDER BY d
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sp,
        coalesce(sum(n) OVER (PARTITION BY k ORDER BY d
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS np,
        sum(n) OVER (PARTITION BY k ORDER BY d ROWS UNBOUNDED PRECEDING) AS nu,
        coalesce(sum(n) OVER (PARTITION BY k ORDER BY d RANGE BETWEEN INTERVAL 90 DAY PRECEDING
                 AND INTERVAL 1 DAY PRECEDING), 0) AS n90
      FROM daily)
SELECT p.proposal_id, CAST(w.sp AS DOUBLE) / (w.np + 1) AS rate,
       CAST(w.nu AS BIGINT) AS n_so_far, CAST(w.n90 AS BIGINT) AS n_90
FROM p JOIN w ON p.txt IS NOT DISTINCT FROM w.k AND p.date_posted = w.d
"""


def label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome labels of each proposal as integers; NULL outcome values as 0."""
    t = Tables(spark, data_dir)
    return prop.label_join(t.proposals, t.proposal_outcomes)


LABEL_JOIN_SQL = """
SELECT p.proposal_id, p.date_posted,
""" + ",\n".join(
    f"  CASE WHEN o.proposal_id IS NULL THEN NULL WHEN o.{c} = 't' THEN 1 ELSE 0 END AS {c}"
    for c in prop.OUTCOME_FLAGS) + ",\n" + ",\n".join(
    f"  CASE WHEN o.proposal_id IS NULL THEN NULL ELSE coalesce(CAST(trunc(o.{c}) AS BIGINT), 0) END AS {c}"
    for c in prop.OUTCOME_NUMBERS) + """
FROM proposals p LEFT JOIN proposal_outcomes o USING (proposal_id)
"""


def child_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct vendors and types, quantities and prices of each proposal's items."""
    t = Tables(spark, data_dir)
    return prop.child_rollup(t.proposals, t.proposal_resources)


CHILD_ROLLUP_SQL = """
WITH a AS (
  SELECT proposal_id, count(*) AS n_items,
    count(DISTINCT vendor_id) + max(CASE WHEN vendor_id IS NULL THEN 1 ELSE 0 END) AS n_vendors,
    count(DISTINCT project_resource_type)
      + max(CASE WHEN project_resource_type IS NULL THEN 1 ELSE 0 END) AS n_types,
    sum(item_quantity) AS qty_sum, max(item_quantity) AS qty_max,
    avg(item_unit_price) AS price_mean, max(item_unit_price) AS price_max
  FROM proposal_resources GROUP BY proposal_id)
SELECT p.proposal_id, CAST(coalesce(n_items, 0) AS BIGINT) AS n_items,
  CAST(coalesce(n_vendors, 0) AS BIGINT) AS n_vendors,
  CAST(coalesce(n_types, 0) AS BIGINT) AS n_types,
  coalesce(qty_sum, 0.0) AS qty_sum, coalesce(qty_max, 0.0) AS qty_max,
  coalesce(price_mean, 0.0) AS price_mean, coalesce(price_max, 0.0) AS price_max
FROM proposals p LEFT JOIN a USING (proposal_id)
"""


def target_mean_encode(spark: SparkSession, data_dir: str, column: str = "school_city",
                       atleast: int = 10) -> DataFrame:
    """Whole-table mean exciting label of the proposal's category, rare values pooled."""
    rows = labeled_proposals(spark, data_dir, [column])
    out = encode.target_mean_encode(rows, column, "label", atleast)
    return out.select("proposal_id", "value")


TARGET_MEAN_ENCODE_SQL = f"""
WITH p AS ({_LABELED_SQL}),
c AS (SELECT school_city, count(*) AS n FROM p GROUP BY 1),
k AS (SELECT p.proposal_id, p.y,
        CASE WHEN p.school_city IS NULL THEN 'n' WHEN c.n < 10 THEN 'r'
             ELSE 'v' || p.school_city END AS cat
      FROM p JOIN c ON p.school_city IS NOT DISTINCT FROM c.school_city)
SELECT proposal_id, avg(y) OVER (PARTITION BY cat) AS value FROM k
"""


def category_index(spark: SparkSession, data_dir: str, column: str = "school_state") -> DataFrame:
    """Codes of the proposal's category in order of first appearance in time."""
    rows = Tables(spark, data_dir).proposals.select("proposal_id", "date_posted", column)
    out = encode.category_index(rows, column, ["date_posted", "proposal_id"])
    return out.select("proposal_id", "code")


CATEGORY_INDEX_SQL = """
WITH f AS (SELECT school_state, min(date_posted || ' ' || proposal_id) AS first
           FROM proposals GROUP BY 1),
c AS (SELECT school_state, CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) AS code FROM f)
SELECT p.proposal_id, c.code
FROM proposals p JOIN c ON p.school_state IS NOT DISTINCT FROM c.school_state
"""


def frequency_index(spark: SparkSession, data_dir: str, column: str = "teacher_acctid",
                    atleast: int = 100, atmost: int = 1000) -> DataFrame:
    """Frequent values coded 1..k by falling count; all others 0."""
    rows = Tables(spark, data_dir).proposals.select("proposal_id", column)
    out = encode.frequency_index(rows, column, atleast, atmost)
    return out.select("proposal_id", "code")


FREQUENCY_INDEX_SQL = """
WITH c AS (SELECT teacher_acctid, count(*) AS n FROM proposals
           WHERE teacher_acctid IS NOT NULL GROUP BY 1 HAVING count(*) > 100),
r AS (SELECT teacher_acctid, CAST(row_number() OVER (ORDER BY n DESC, teacher_acctid) AS INTEGER)
        AS code FROM c),
k AS (SELECT * FROM r WHERE code <= 1000)
SELECT p.proposal_id, coalesce(k.code, 0) AS code
FROM proposals p LEFT JOIN k USING (teacher_acctid)
"""


ZSCORE_COLUMNS = ["total_price_excluding_optional_support", "students_reached",
                  "school_latitude"]


def zscore_bins(spark: SparkSession, data_dir: str, dim: int = 40, step: float = 0.2
                ) -> DataFrame:
    """Fixed-width z-score bins of price, students reached and latitude."""
    rows = Tables(spark, data_dir).proposals.select("proposal_id", *ZSCORE_COLUMNS)
    out = encode.zscore_bins(rows, ZSCORE_COLUMNS, dim, step)
    return out.select("proposal_id", *[f"{c}_bin" for c in ZSCORE_COLUMNS])


ZSCORE_BINS_SQL = """
WITH s AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{i}, stddev_samp({c}) AS s_{i}" for i, c in enumerate(ZSCORE_COLUMNS)) + """
           FROM proposals)
SELECT proposal_id, """ + ", ".join(
    f"CAST(coalesce(floor(least(41, greatest(0, ({c} - m_{i}) / nullif(s_{i} * 0.2, 0) + 20))), 0)"
    f" AS INTEGER) AS {c}_bin" for i, c in enumerate(ZSCORE_COLUMNS)) + """
FROM proposals, s
"""


def ordinal_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poverty and grade levels as ordinal integers, -1 for anything else."""
    rows = Tables(spark, data_dir).proposals.select("proposal_id", "poverty_level", "grade_level")
    out = encode.ordinal_map(rows, {"poverty_code": ("poverty_level", prop.POVERTY_LEVELS),
                                    "grade_code": ("grade_level", prop.GRADE_LEVELS)})
    return out.select("proposal_id", "poverty_code", "grade_code")


ORDINAL_MAP_SQL = """
SELECT proposal_id,
  CASE poverty_level WHEN 'highest poverty' THEN 1 WHEN 'high poverty' THEN 2
    WHEN 'moderate poverty' THEN 3 WHEN 'low poverty' THEN 4 ELSE -1 END AS poverty_code,
  CASE grade_level WHEN 'Grades PreK-2' THEN 1 WHEN 'Grades 3-5' THEN 2
    WHEN 'Grades 6-8' THEN 3 WHEN 'Grades 9-12' THEN 4 ELSE -1 END AS grade_code
FROM proposals
"""


def posting_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, day and season numbers of the posting date."""
    return prop.posting_date_parts(Tables(spark, data_dir).proposals)


POSTING_DATE_PARTS_SQL = """
SELECT proposal_id, CAST(month(date_posted) AS INTEGER) AS month,
  CAST(day(date_posted) AS INTEGER) AS day,
  CAST(month(date_posted) // 4 AS INTEGER) AS season,
  CAST(month(date_posted) // 4 + 4 * (year(date_posted) % 100) AS INTEGER) AS abs_season
FROM proposals
"""


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 byte lengths of the four essay texts."""
    t = Tables(spark, data_dir)
    return prop.text_lengths(t.proposals, t.proposal_essays)


TEXT_LENGTHS_SQL = """
SELECT p.proposal_id, """ + ", ".join(
    f"CAST(octet_length(encode(coalesce(e.{c}, ''))) AS BIGINT) AS {c}_len"
    for c in prop.ESSAY_FIELDS) + """
FROM proposals p LEFT JOIN proposal_essays e USING (proposal_id)
"""


def tfidf_smooth(spark: SparkSession, data_dir: str, min_df: int = 2,
                 max_df_share: float = 0.95, max_features: int = 5000) -> DataFrame:
    """Smoothed TF-IDF weights of each essay over the most frequent terms."""
    essays = Tables(spark, data_dir).proposal_essays.select("proposal_id", "essay")
    return smooth_tfidf(essays, "proposal_id", "essay", min_df, max_df_share, max_features)


def tfidf_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of retained terms and summed smoothed TF-IDF weight per essay."""
    essays = Tables(spark, data_dir).proposal_essays.select("proposal_id", "essay")
    weights = smooth_tfidf(essays, "proposal_id", "essay")
    return text_ops.tfidf_summary(essays, weights, "proposal_id")


def fold_assignment(spark: SparkSession, data_dir: str, k: int = 14) -> DataFrame:
    """Fourteen contiguous time-ordered folds of the labeled proposals."""
    return prop.fold_assignment(labeled_proposals(spark, data_dir, []), k)


FOLD_ASSIGNMENT_SQL = f"""
WITH p AS ({_LABELED_SQL}),
r AS (SELECT proposal_id, row_number() OVER (ORDER BY date_posted, proposal_id) - 1 AS pos,
             count(*) OVER () AS n
      FROM p WHERE label IS NOT NULL),
q AS (SELECT proposal_id, pos, n // 14 AS q, n % 14 AS r FROM r)
SELECT proposal_id, CAST(CASE WHEN pos < r * (q + 1) THEN pos // (q + 1)
                              ELSE r + (pos - r * (q + 1)) // q END AS INTEGER) AS fold
FROM q
"""


def roc_auc_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting year, AUC of the teacher's earlier-day exciting rate."""
    rows = labeled_proposals(spark, data_dir, ["teacher_acctid"])
    scored = history.expanding_target_rate(rows, "teacher_acctid", "date_posted", "label")
    scored = scored.withColumn("year", F.year("date_posted"))
    return roc_auc(scored, F.round("rate", 12), "label", ["year"]).select(
        F.col("year").cast("int"), "auc", "n")


def date_split(spark: SparkSession, data_dir: str, cut: str = "2014-01-01",
               since: str | None = None) -> DataFrame:
    """Train / score / none split by posting date and label presence."""
    return prop.date_split(labeled_proposals(spark, data_dir, []), cut, since)


DATE_SPLIT_SQL = f"""
WITH p AS ({_LABELED_SQL})
SELECT proposal_id, date_posted,
  CASE WHEN date_posted >= DATE '2014-01-01' THEN 'score'
       WHEN label IS NOT NULL THEN 'train' ELSE 'none' END AS split
FROM p
"""
