from datetime import date

import pytest
from pyspark.sql import functions as F

from quarry.operators import history, models, proposals as prop
from quarry.plans import propensity as q
from quarry.sources.tables import Tables

OUTCOMES = prop.OUTCOME_FLAGS + prop.OUTCOME_NUMBERS


@pytest.mark.parametrize("category,start,outcome", [
    ("schoolid", "2010-01-01", "fully_funded"),
    ("teacher_prefix", None, "is_exciting"),
    ("secondary_focus_area", "2013-07-01", "non_teacher_referred_count"),
])
def test_history_of_many_outcomes_agrees_with_single_rates(spark, sf01, category, start, outcome):
    t = Tables(spark, sf01)
    rows = prop.label_join(t.proposals, t.proposal_outcomes).join(t.proposals.select("proposal_id", category), "proposal_id")
    one = (history.target_rate_since(rows, category, "date_posted", outcome, start) if start
           else history.expanding_target_rate(rows, category, "date_posted", outcome))
    expected = {r["proposal_id"]: (r["rate"], r["cnt"]) for r in one.collect()}
    table = q.outcome_history_table(spark, sf01)
    place = q.HISTORY_CATEGORIES.index(category) * 7 + q.HISTORY_STARTS.index(start)
    found = table.select("proposal_id", F.col("rates")[place * 11 + OUTCOMES.index(outcome)], F.col("counts")[place],
                         F.size("rates"), F.size("counts")).collect()
    assert {tuple(r[3:]) for r in found} == {(1155, 105)}
    assert len(found) == len(expected)
    for name, rate, count, *_ in found:
        assert (rate, count) == (pytest.approx(expected[name][0]), expected[name][1])


def test_rates_of_many_categories_are_made_where_they_stay(spark):
    days = [date(2012, 1, 1 + k % 5) for k in range(40)]
    rows = spark.createDataFrame([(f"p{k}", day, "ab"[k % 2], None if k % 3 else "c", k % 4, f"note {k}") for k, day in enumerate(days)],
                                 "id string, day date, u string, v string, y int, note string")
    found = history.target_rates_by_category(rows, "id", ["u", "v"], "day", ["y"], [None, "2012-01-03"], ("note",)).orderBy("day", "id")
    for j, (category, start) in enumerate([("u", None), ("u", "2012-01-03"), ("v", None), ("v", "2012-01-03")]):
        one = history.target_rate_since(rows, category, "day", "y", start) if start else history.expanding_target_rate(rows, category, "day", "y")
        want = {r["id"]: (r["note"], pytest.approx(r["rate"]), r["cnt"]) for r in one.collect()}
        assert {r["id"]: (r["note"], r["rates"][j], r["counts"][j]) for r in found.collect()} == want
    # The last shuffle comes before any rate is known, and sorting needs none.
    plan = found._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("Exchange")]
    assert "Sort" in above and "first(_known" in above and "collect_list" in above


def test_texts_and_items_are_measured_before_any_join(spark):
    proposals = spark.createDataFrame([("p",), ("q",)], "proposal_id string")
    essays = spark.createDataFrame([("p", "é", None, "abc", "")], ", ".join(f"{c} string" for c in ["proposal_id", *prop.ESSAY_FIELDS]))
    lengths = prop.text_lengths(proposals, essays)
    plan = lengths._jdf.queryExecution().executedPlan().toString()
    assert plan.index("octet_length") > plan.index("Join")
    assert {tuple(r) for r in lengths.collect()} == {("p", 2, 0, 3, 0), ("q", 0, 0, 0, 0)}
    items = spark.createDataFrame([("p", "v", None, 1.0, 2.0), ("p", "w", None, 3.0, 4.0), ("p", None, "t", None, None)],
                                  "proposal_id string, vendor_id string, project_resource_type string, item_quantity double, item_unit_price double")
    rollup = prop.child_rollup(proposals, items)
    assert "Expand" not in rollup._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in rollup.collect()} == {("p", 3, 3, 2, 4.0, 3.0, 3.0, 4.0), ("q", 0, 0, 0, 0.0, 0.0, 0.0, 0.0)}


def test_rank_one_factors_recover_planted_products(spark):
    stores, depts = {1: 2.0, 2: -1.0, 3: 0.5, 4: -1.5}, {7: 10.0, 8: -4.0, 9: 0.0}
    rows = spark.createDataFrame([(s, d, u * v, 1.0 + s) for s, u in stores.items() for d, v in depts.items() if s != d - 6],
                                 "s int, d int, y double, w double")
    u, v = (dict(map(tuple, f.collect())) for f in models.rank_one_factors(rows, "s", "d", "y", "w", rounds=12))
    assert all(u[s] * v[d] == pytest.approx(stores[s] * depts[d], abs=1e-3) for s in stores for d in depts)
