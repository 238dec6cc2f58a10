import random
from collections import Counter

import numpy as np

from quarry.llm.quality_rules import COUNTS, CUTOFFS, judged, surely_within, tightest_cutoffs
from tests.llm.samples import SCHEMA, frame, groups_of_copies, prose, words_of


def counted(text):
    words = words_of(text)
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    inside = {k + i for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for i in range(5)}
    seen, repeats = set(), 0
    for line in (text or "").split("\n"):
        if words_of(line):
            repeats += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), repeats, len(inside))


def test_counts_equal_brute_force(spark):
    texts = [*groups_of_copies(5), "a\nb\na\n\na", "a\n a\na", "x y z u v x y z u v w", "a a a a a a", "é#é $\n\n",
             "\n", "same\nsame", "é\u2003é"]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = {r["doc_id"]: tuple(r[c] for c in COUNTS) for r in judged(frame(spark, texts), labels).collect()}
    assert found == {k: counted(t) for k, t in enumerate(texts)}


def test_cutoffs_reject_noise_and_spare_good_documents(spark):
    rng = random.Random(6)
    good = [prose(rng, 40) for _ in range(2000)]
    noisy = [" ".join(w + "###" for w in prose(rng, 40).split()) for _ in range(50)]
    labels = spark.createDataFrame([(k, int(k < 2000)) for k in range(0, 2050)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    rows = judged(frame(spark, good + noisy), labels).collect()
    assert all(r["kept"] for r in rows if r["doc_id"] < 2000 and not r["base_failed"])
    assert not any(r["kept"] for r in rows if r["doc_id"] >= 2000)


def test_217_good_labels_are_enough_in_each_of_four_languages(spark):
    rng = random.Random(7)
    good = [" ".join(f"{w}{k}" for k, w in enumerate(prose(rng, 20).split())) for _ in range(217)]
    texts = good + [" ".join(w + "###" for w in t.split()) for t in good[:9]]
    docs = frame(spark, texts * 4).selectExpr("doc_id", f"concat('l', doc_id div {len(texts)}) as lang", "text")
    labels = docs.selectExpr("doc_id", f"int(doc_id % {len(texts)} < 217) as quality")
    rows = judged(docs, labels).collect()
    assert [r["doc_id"] for r in rows if r["base_failed"]] == []
    assert all(r["kept"] == (r["doc_id"] % len(texts) < 217) for r in rows)


def test_a_rule_that_does_not_suit_a_language_leaves_the_others():
    # All good documents have long words; nothing else is beyond any cutoff.
    first = np.array([[0 if rule == "chars_per_word" else len(cuts) for rule, cuts in CUTOFFS.items()]])
    chosen = dict(zip(CUTOFFS, tightest_cutoffs(np.array([1000]), first, 0.02, 0.05)))
    assert chosen == {rule: None if rule == "chars_per_word" else cuts[-1] for rule, cuts in CUTOFFS.items()}


def test_all_rules_together_stay_within_the_risk():
    # Each rule alone rejects 1% of the good documents, and always others.
    first = np.array([[len(c) for c in CUTOFFS.values()]] * 6)
    np.fill_diagonal(first[:5], 0)
    chosen = tightest_cutoffs(np.array([100] * 5 + [9500]), first, 0.02, 0.05)
    assert sum(cut is not None for cut in chosen) == 1


def test_without_labels_only_the_base_rules_reject(spark):
    docs = frame(spark, ["## " * 40, None, " ".join(f"###{k}" for k in range(30))], lang=None)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["doc_id"]: r["kept"] for r in judged(docs, labels).collect()} == {0: False, 1: False, 2: True}
    assert judged(spark.createDataFrame([], SCHEMA), labels).count() == 0


def test_exact_binomial_bound():
    # 0.98 ** 148 is just above 0.05, 0.98 ** 149 just below.
    assert not surely_within(0, 148, 0.02, 0.05)
    assert surely_within(0, 149, 0.02, 0.05)
    assert not surely_within(5, 149, 0.02, 0.05)
    assert not surely_within(0, 0, 0.02, 0.05)
