import pytest

from quarry.plans import propensity as q
from tests.oracle import assert_matches

CASES = [
    (q.expanding_target_rate, q.EXPANDING_TARGET_RATE_SQL),
    (q.target_rate_since, q.TARGET_RATE_SINCE_SQL),
    (q.rolling_row_rate, q.ROLLING_ROW_RATE_SQL),
    (q.expanding_daily_mean, q.EXPANDING_DAILY_MEAN_SQL),
    (q.rolling_daily_mean, q.ROLLING_DAILY_MEAN_SQL),
    (q.activity_cumulative, q.ACTIVITY_CUMULATIVE_SQL),
    (q.activity_rolling_mean, q.ACTIVITY_ROLLING_MEAN_SQL),
    (q.activity_trailing_days, q.ACTIVITY_TRAILING_DAYS_SQL),
    (q.trailing_days_rate, q.TRAILING_DAYS_RATE_SQL),
    (q.child_history_rollup, q.CHILD_HISTORY_ROLLUP_SQL),
    (q.repeated_text_history, q.REPEATED_TEXT_HISTORY_SQL),
    (q.label_join, q.LABEL_JOIN_SQL),
    (q.child_rollup, q.CHILD_ROLLUP_SQL),
    (q.target_mean_encode, q.TARGET_MEAN_ENCODE_SQL),
    (q.category_index, q.CATEGORY_INDEX_SQL),
    (q.frequency_index, q.FREQUENCY_INDEX_SQL),
    (q.zscore_bins, q.ZSCORE_BINS_SQL),
    (q.ordinal_map, q.ORDINAL_MAP_SQL),
    (q.posting_date_parts, q.POSTING_DATE_PARTS_SQL),
    (q.text_lengths, q.TEXT_LENGTHS_SQL),
    (q.fold_assignment, q.FOLD_ASSIGNMENT_SQL),
    (q.date_split, q.DATE_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql, ["proposal_id"])
