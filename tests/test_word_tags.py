"""Words' strongest tags by hand, also where ids repeat or are missing and where a question has no tag."""

from collections import Counter, defaultdict

import pytest

from quarry.operators import tagging as tg
from quarry.operators import text as tx
from quarry.session import cut_lineage

# Made up for these tests: ids, tags, and each question's weights.
QUESTIONS = [(1, "a b"), (2, "b  c b"), (3, ""), (4, None), (5, "c"), (5, "c d"), (None, "a")]
WEIGHTS = [(1, "x", 0.5), (1, "y", 0.25), (2, "x", 0.75), (3, "x", 0.125), (3, "z", 1.0), (4, "x", 0.5), (5, "y", 0.5), (None, "y", 0.5)]


def final_plan(rows) -> str:
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture()
def questions(spark):
    return spark.createDataFrame(QUESTIONS, "question_id long, tags string")


@pytest.fixture()
def weights(spark):
    return cut_lineage(spark.createDataFrame(WEIGHTS, "question_id long, term string, weight double"))


@pytest.mark.parametrize("k", [1, 2, 10])
def test_strongest_tags(questions, weights, k):
    sums, totals = defaultdict(Counter), Counter()
    for question, term, weight in WEIGHTS:
        rows = [tags.split() for q, tags in QUESTIONS if q == question and q is not None and tags is not None]
        totals[term] += weight if rows else 0
        for tag in (t for tags in rows for t in set(tags)):
            sums[term][tag] += weight
    want = {}
    for term, tags in sums.items():
        best = sorted(tags.items(), key=lambda e: (-e[1], e[0]))[:k]
        want |= {(term, tag): (w, totals[term], w / sum(x for _, x in best)) for tag, w in best}
    got = {(r["term"], r["tag"]): (r["weight"], r["total"], r["score"]) for r in tg.word_tag_association(questions, weights, k).collect()}
    assert got.keys() == want.keys() and all(got[key] == pytest.approx(want[key]) for key in want)


def test_weights_are_read_once(questions, weights):
    assert final_plan(tg.word_tag_association(questions, weights)).count("FileScan parquet") == 1


def test_tokens_are_shuffled_once(spark):
    rows = [(1, "title", "x"), (1, "body", "x"), (1, "body", "y"), (2, "body", "y"), (2, "body", "z"), (None, "title", "x"), (None, "body", "x")]
    tokens = spark.createDataFrame(rows, "question_id long, field string, token string")
    df = spark.createDataFrame([("x", 2), ("y", 2)], "term string, _df long").hint("broadcast")
    counts = tx.bag_of_words(tokens, df)
    assert {tuple(r) for r in counts.collect()} == {(1, "x", 2), (1, "y", 1), (2, "y", 1), (None, "x", 2)}
    weights = tx.tfidf_log2(counts, spark.createDataFrame([(4,)], "_N long"), df=df)
    assert final_plan(weights).count("Exchange hashpartitioning") == 1
    got = {(r["question_id"], r["term"]): r["weight"] for r in weights.collect()}
    assert got == pytest.approx({(1, "x"): 2 / 5 ** 0.5, (1, "y"): 1 / 5 ** 0.5, (2, "y"): 1.0, (None, "x"): 1.0})
