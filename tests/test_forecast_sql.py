import pytest

from quarry.plans import forecast as q
from tests.oracle import assert_matches

KEY = ["store_id", "dept_id", "week_date"]
STORE_WEEK = ["store_id", "week_date"]
SERIES_PHASE = ["store_id", "dept_id", "phase"]

CASES = [
    (q.covariate_join, q.COVARIATE_JOIN_SQL, KEY),
    (q.group_median_impute, q.GROUP_MEDIAN_IMPUTE_SQL, STORE_WEEK),
    (q.group_normalize, q.GROUP_NORMALIZE_SQL, STORE_WEEK),
    (q.calendar_parts, q.CALENDAR_PARTS_SQL, ["week_date"]),
    (q.shifted_seasons, q.SHIFTED_SEASONS_SQL, ["week_date"]),
    (q.holiday_code, q.HOLIDAY_CODE_SQL, ["week_date"]),
    (q.row_id_weight, q.ROW_ID_WEIGHT_SQL, KEY),
    (q.trainable_groups, q.TRAINABLE_GROUPS_SQL, ["store_id", "dept_id"]),
    (q.group_target_stats, q.GROUP_TARGET_STATS_SQL, KEY),
    (q.exponential_kernel, q.EXPONENTIAL_KERNEL_SQL, SERIES_PHASE),
    (q.triangular_kernel, q.TRIANGULAR_KERNEL_SQL, SERIES_PHASE),
    (q.timeline_kernel, q.TIMELINE_KERNEL_SQL, KEY),
    (q.seasonal_profile_table, q.SEASONAL_PROFILE_TABLE_SQL, KEY),
    (q.nonlinear_features, q.NONLINEAR_FEATURES_SQL, STORE_WEEK),
    (q.category_cross, q.CATEGORY_CROSS_SQL, KEY),
    (q.missingness_cross, q.MISSINGNESS_CROSS_SQL, STORE_WEEK),
    (q.median_bins, q.MEDIAN_BINS_SQL, STORE_WEEK),
    (q.seasonal_naive_wmae, q.SEASONAL_NAIVE_WMAE_SQL, ["dept_id"]),
    (q.one_hot, q.ONE_HOT_SQL, KEY),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql, key, tol=1e-7)
