"""Smoothed TF-IDF by hand, also where ids repeat or are missing."""

import math
from collections import Counter, defaultdict

import pytest

from quarry.operators import text as tx

SCHEMA = "id string, text string"


def final_plan(rows) -> str:
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def weights_by_hand(rows: list[tuple], min_df: int = 2, share: float = 0.95) -> dict:
    counts = defaultdict(Counter)
    for key, text in rows:
        counts[key].update(w for w in (text or "").lower().split() if len(w) > 1)
    df = Counter(t for words in counts.values() for t in words)
    idf = {t: math.log((1 + len(rows)) / (1 + n)) + 1 for t, n in df.items() if min_df <= n <= share * len(rows)}
    out = {}
    for key, words in counts.items():
        raw = {t: n * idf[t] for t, n in words.items() if t in idf}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        out |= {(key, t): w / norm for t, w in raw.items()}
    return out


ROWS = [("a", "red red blue"), ("b", "Blue green x"), ("c", None), ("d", "green red yellow"), ("e", ""), ("f", "only once")]


@pytest.mark.parametrize("more", [[], [("a", "blue green green")], [(None, "red blue"), (None, "red"), ("b", "Blue green x")],
                                  [(None, "red blue")]])
def test_weights_with_repeated_and_missing_ids(spark, more):
    rows = ROWS + more
    docs = spark.createDataFrame(rows, SCHEMA)
    got = tx.smooth_tfidf(docs, "id", "text")
    assert {(r["id"], r["term"]): r["weight"] for r in got.collect()} == pytest.approx(weights_by_hand(rows))
    assert got.count() == len(weights_by_hand(rows))


@pytest.mark.parametrize("rows", [[], [("a", None)], [("a", "red"), ("b", "blue")]])
def test_no_term_is_retained(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = tx.smooth_tfidf(docs, "id", "text")
    assert weights.isEmpty()
    assert [tuple(r)[1:] for r in tx.tfidf_summary(docs, weights, "id").collect()] == [(0, 0.0)] * len(rows)


def test_texts_are_weighed_where_they_are_read(spark):
    assert "Exchange hashpartitioning" not in final_plan(tx.smooth_tfidf(spark.createDataFrame(ROWS, SCHEMA), "id", "text"))
    repeated = spark.createDataFrame([*ROWS, ("a", "blue")], SCHEMA)
    assert "Exchange hashpartitioning" in final_plan(tx.smooth_tfidf(repeated, "id", "text"))


def test_terms_are_counted_where_texts_are_read(spark):
    assert "hashpartitioning(id" not in final_plan(tx.smooth_terms(spark.createDataFrame(ROWS, SCHEMA), "id", "text"))
    repeated = spark.createDataFrame([*ROWS, ("a", "blue")], SCHEMA)
    assert "hashpartitioning(id" in final_plan(tx.smooth_terms(repeated, "id", "text"))
