import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import bags as b

# Made-up questions; id 2 has two rows.
QUESTIONS = [(1, "x y"), (2, "y"), (2, "y z"), (3, None), (4, "x"), (5, "")]
TOKENS = {(1, "title"): "a b", (1, "body"): "b c x a a", (2, "title"): "c", (2, "body"): "c d q", (3, "title"): "a d", (4, "body"): "d x d"}
TERMS = "abcdxyz"


@pytest.fixture(scope="module")
def terms(spark):
    holders = {t: len({q for (q, _), text in TOKENS.items() if t in text.split()}) for t in TERMS}
    rows = [(t, i, math.log2(6 / holders[t]) if holders[t] else None) for i, t in enumerate(TERMS)]
    return spark.createDataFrame(rows, "term string, word int, idf double")


@pytest.fixture(scope="module")
def bags(spark, terms):
    questions = spark.createDataFrame(QUESTIONS, "question_id long, tags string")
    tokens = spark.createDataFrame([(q, f, i, t) for (q, f), text in TOKENS.items() for i, t in enumerate(text.split())],
                                   "question_id long, field string, position int, token string")
    return b.question_bags(questions, tokens, terms).cache()


def _weights(terms):
    idf = {r["term"]: r["idf"] for r in terms.collect() if r["idf"]}
    out = {}
    for field in ("both", "title", "body"):
        for q in (1, 2, 3, 4):
            words = Counter(t for (i, f), text in TOKENS.items() if i == q and field in ("both", f) for t in text.split() if t in idf)
            norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in words.items()))
            out |= {(q, t, field): n * idf[t] / norm for t, n in words.items()}
    return out


def test_weights_and_statistics_equal_sums_over_tokens(bags, terms):
    want = _weights(terms)
    got = {(r["question_id"], TERMS[r["word"]], field): r[f"tfidf_{field}"] for r in b.bag_weights(bags).collect() for field in b.FIELDS}
    assert {k: v for k, v in got.items() if v} == pytest.approx(want)

    stats = {r["term"]: tuple(r)[1:] for r in b.term_tag_stats(bags, terms).collect()}
    found = {t: [0, 0, 0, 0.0, 0.0] for t in TERMS}
    for q, tags in QUESTIONS:
        for tag in (tags or "").split():
            found[tag][0] += 1
        for at, field in enumerate(("title", "body")):
            words = TOKENS.get((q, field), "").split() if tags is not None else []
            rows = sum(i == q for i, _ in QUESTIONS)
            for t in words:
                if t in found:
                    found[t][1 + at] += 1
                    found[t][3 + at] += len(tags.split()) / (rows * len(words))
    assert stats == {t: pytest.approx(tuple(v)) for t, v in found.items()}


def test_candidates_equal_brute_force_and_words_are_not_shuffled(bags, terms, capsys):
    weights = _weights(terms)
    half = F.pmod("question_id", F.lit(2))
    parts = b.associated_tags(bags, "tfidf_both", 2, half).cache()
    tags = [(q, tag) for q, text in QUESTIONS for tag in (text or "").split()]
    for part, ids in (("all", {1, 2, 4}), ("0", {2, 4}), ("1", {1})):
        sums = defaultdict(Counter)
        for q, tag in tags:
            for (i, t, field), w in weights.items():
                if i == q and field == "both" and q in ids:
                    sums[t][tag] += w
        best = {t: sorted(found.items(), key=lambda e: (-round(e[1], 9), e[0]))[:2] for t, found in sums.items()}
        scores = {(t, tag): w / sum(v for _, v in found) for t, found in best.items() for tag, w in found}
        got = parts.filter(F.col("part") == part)
        assert {(TERMS[r["word"]], TERMS[r["tag"]]): r["score"] for r in got.collect()} == pytest.approx(scores)

        want = {}
        for q in (1, 2, 3, 4):
            own = {t for i, t, _ in weights if i == q}
            strong = sorted((t for i, t, f in weights if i == q and f == "body"), key=lambda t: (-round(weights[q, t, "body"], 9), t))[:1]
            led = {tag for t, found in best.items() if t in strong for tag, _ in found[:1]}
            want |= {(q, c): sum(weights[q, t, "both"] * scores.get((t, c), 0) for t in own) for c in own | led}
        found = b.led_candidates(bags.repartition("question_id"), b.edge_lists(got), title_words=0, body_words=1, body_tags=1)
        assert {(r["question_id"], TERMS[r["word"]]): r["assoc_score"] for r in found.collect()} == pytest.approx(want)
    found.explain()
    plan = capsys.readouterr().out.split("InMemoryRelation")[0]
    assert "hashpartitioning(question_id" in plan and "hashpartitioning(question_id, word" not in plan
