import random

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import decode_entities
from quarry.operators import seasonal
from quarry.operators.metrics import roc_auc
from quarry.operators.ranking import exact_median, global_row_number, sum_before
from quarry.plans.forecast import CYCLES, profiles_by_phase


def test_ranks_hold_whichever_columns_are_read(spark):
    rows = spark.range(20000).select(F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("key"), "id",
                                     F.repeat(F.lit("x"), 20).alias("payload"))
    ranked = global_row_number(rows, [F.col("key"), F.col("id")], "rank", 8)
    found = [r["rank"] for r in ranked.select("payload", "rank").collect()]
    assert sorted(found) == list(range(20000))
    keys = [r["key"] for r in ranked.select("key", "rank").orderBy("rank").collect()]
    assert keys == sorted(keys)


def test_running_sum_and_median(spark):
    values = [random.Random(1).randint(0, 50) for _ in range(301)] + [None]
    rows = spark.createDataFrame(list(enumerate(values[:-1])), "id int, v int")
    before = {r["id"]: r["b"] for r in sum_before(rows, [F.col("id")], "v", "b", 5).collect()}
    assert before == {k: sum(values[:k]) for k in range(301)}
    for n in (301, 300, 1):
        part = spark.createDataFrame([(v,) for v in [*values[:n], None]], "v int")
        known = sorted(values[:n])
        assert exact_median(part, "v", "m").first()["m"] == (known[(n - 1) // 2] + known[n // 2]) / 2


def test_auc_with_ties_equals_pair_count(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 9) / 10, rng.randint(0, 1)) for _ in range(200)]
    wins = [(p > q) + 0.5 * (p == q) for p, y in rows if y for q, z in rows if not z]
    got = roc_auc(spark.createDataFrame(rows, "s double, y int"), "s", "y").first()
    assert got["auc"] == pytest.approx(sum(wins) / len(wins)) and got["n"] == 200


def test_entities_are_decoded_once(spark):
    cases = {"caf&eacute; &hellip;": "café …", "&#8217;&#x1F600;": "’😀", "&amp;lt;": "&lt;", "a&nbsp;b": "a b",
             "&bogus; &#0; & &lt": "&bogus; &#0; & &lt", "": "", "&lt;&gt;": "<>"}
    rows = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r["t"]: r["d"] for r in rows.select("t", decode_entities(F.col("t")).alias("d")).collect()} == cases


def _explained(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_exponential_profile_shuffles_no_row_per_phase(spark):
    rows = spark.createDataFrame([(1, -9, 5.0), (1, 1, 10.0), (1, 6, 20.0), (2, 3, None)], "g int, t int, y double")
    profile = seasonal.exponential_profile(rows, ["g"], F.col("t"), "y", cycle=4, base=0.5)
    assert "Exchange" not in _explained(profile).split("Generate")[0]
    found = {(r["g"], r["phase"]): r["value"] for r in profile.collect()}
    for p in range(4):
        weights = [0.5 ** (abs(t - p) % 4) for t in (-9, 1, 6)]
        want = sum(w * y for w, y in zip(weights, (5.0, 10.0, 20.0))) / sum(weights)
        assert abs(found.pop((1, p)) - want) < 1e-12
    assert found == {(2, p): None for p in range(4)}


def test_profiles_over_all_cycles_make_no_row_per_phase(spark):
    rows = spark.createDataFrame([(1, "2011-03-04", 5.0)], "store_id long, week_date string, weekly_amount double")
    profiles = profiles_by_phase(rows.withColumn("week_date", F.to_date("week_date")), ["store_id"])
    assert "Generate" not in _explained(profiles)
    assert [len(profiles.first()[f"_{name}"]) for name in CYCLES] == [cycle for _, cycle, *_ in CYCLES.values()]
