import pytest
from pyspark.sql import functions as F
from quarry.operators import models
from quarry.operators.models import low_rank_scores
from quarry.operators.tagging import word_tag_association

KEY = ["question_id", "term"]


def test_planted_factors_are_found(spark):
    rows = [(f"u{a}", f"v{b}", (a % 5 + 1) * (b % 3 + 1) / 10.0) for a in range(40) for b in range(30) if (a * b) % 4]
    out = low_rank_scores(spark.createDataFrame(rows, "u string, v string, r double"), "u", "v", "r", rank=2, ridge=1e-4)
    assert out.count() == len(rows)
    assert out.filter(F.abs(F.col("r") - F.col("score")) > 0.02).isEmpty()
    assert low_rank_scores(spark.createDataFrame([], "u string, v string, r double"), "u", "v", "r").isEmpty()


def test_tied_tags_are_kept_by_name(spark):
    # Every question has all twelve tags, so their weights only differ by the order of addition.
    tags = " ".join(f"tag{k:02d}" for k in reversed(range(12)))
    questions = spark.createDataFrame([(k, "t", "b", tags) for k in range(200)], "question_id long, title string, body string, tags string")
    for seed in range(3):
        weights = questions.orderBy(F.rand(seed)).select("question_id", F.lit("w").alias("term"), (1 / (F.col("question_id") + 3)).alias("weight"))
        kept = word_tag_association(questions, weights.repartition(5 + seed)).select("tag").collect()
        assert sorted(r["tag"] for r in kept) == [f"tag{k:02d}" for k in range(10)]


def test_each_side_has_blocks_for_its_own_keys(spark, monkeypatch):
    made, solver = [], models.ALS
    monkeypatch.setattr(models, "ALS", lambda **given: made.append(given) or solver(**given))
    rows = spark.createDataFrame([(f"u{k}", f"v{k % 2}", 1.0 + k % 3) for k in range(40)], "u string, v string, r double")
    assert low_rank_scores(rows, "u", "v", "r", rank=2, rounds=1, rows_in_block=10).count() == 40
    assert [(given["numUserBlocks"], given["numItemBlocks"]) for given in made] == [(13, 10)]
