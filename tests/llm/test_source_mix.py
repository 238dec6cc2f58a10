import random

import numpy as np
import pytest

from quarry.llm.source_mix import LENGTH_PULL, RIDGE, balanced_rates, mixed, ranked, repeated, source_targets, word_count
from pyspark.sql import functions as F
from tests.llm.samples import SCHEMA, prose, words_of


def table(spark):
    rng = random.Random(7)
    rows = [(k, prose(rng, rng.randint(1, 60)), source) for source, n in (("b", 400), ("a", 30), ("é", 200), (None, 300))
            for k in range(n)]
    rows += [(9, None, "a"), (9, None, "a"), (8, "", "zero")] + [(k, "same size here", "b") for k in range(1500)]
    return spark.createDataFrame([(k, t, s, "n", 1) for k, t, s in rows], "doc_id long, text string, source string, n string, size int")


def expected_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    left, free, out = sum(sizes.values()), list(names), {}
    while over := [s for s in free if left / sum(weight[x] for x in free) * weight[s] > 3 * sizes[s]]:
        out |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free = [s for s in free if s not in over]
    return out | {s: left / sum(weight[x] for x in free) * weight[s] for s in free}


def test_sources_come_near_their_targets(spark):
    docs = table(spark)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("mark"))
    sizes = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    targets = {r["source"]: r["target"] for r in source_targets(sized).collect()}
    assert targets == pytest.approx(expected_targets(sizes))
    rows = mixed(sized)
    taken = {r[0]: r[1] for r in rows.groupBy("source").agg(F.sum(F.col("size") * F.col("copies"))).collect()}
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02, abs=2)
    assert rows.count() == docs.count() and rows.filter("copies > 3").isEmpty()
    assert sorted(map(str, rows.collect())) == sorted(map(str, mixed(sized).collect()))


def test_copies_are_repeated_with_their_columns(spark):
    docs = table(spark)
    out = repeated(docs)
    assert out.columns == [*docs.columns, "copy"]
    assert out.filter("copy not between 1 and 3").isEmpty()
    words = sum(len(words_of(r["text"])) for r in out.collect())
    assert words == pytest.approx(sum(len(words_of(r["text"])) for r in docs.collect()), rel=0.02)
    assert repeated(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_documents_make_up_for_a_long_one(spark):
    sizes = [("long", 5000)] + [("long", k % 40 + 1) for k in range(300)] + [("other", 30)] * 400
    sized = spark.createDataFrame([(k, s, n) for k, (s, n) in enumerate(sizes)], "doc_id long, source string, size long") \
        .withColumn("mark", F.xxhash64("doc_id"))
    for weights in ((5, 2), (1, 2), (1, 5)):
        off = mixed(sized, weights).groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
        for row in off.collect():
            assert row["taken"] == pytest.approx(row["target"], abs=30)


def test_large_groups_are_ranked_exactly(spark):
    sizes = [("a", 7)] * 5200 + [("a", 8)] * 40 + [(None, 7)] * 1300
    rows = spark.createDataFrame([(k, s, n, sizes.count((s, n))) for k, (s, n) in enumerate(sizes)], "doc_id long, source string, size long, n long")
    got = ranked(rows.withColumn("mark", F.xxhash64("doc_id"))).select("source", "size", "rank", "mark").collect()
    for key in set(sizes):
        own = sorted((r["rank"], r["mark"] % (1 << 30)) for r in got if (r["source"], r["size"]) == key)
        assert [rank for rank, _ in own] == list(range(1, sizes.count(key) + 1))


def test_rates_solve_the_constraints(spark):
    docs = table(spark)
    sized = docs.select("source", word_count(F.col("text")).alias("size"))
    sizes = [tuple(r) for r in sized.collect()]
    everything = np.array([n for _, n in sizes], float)
    octaves = np.array([n.bit_length() or 1 for _, n in sizes], float)
    mean = (everything * octaves).sum() / everything.sum()
    rates, differ = {}, 0
    for r in balanced_rates(sized, source_targets(sized)).collect():
        rates.setdefault((r["source"], r["target"]), {})[r["octave"]] = r["rate"]
    for (source, target), found in rates.items():
        own = np.array([s == source for s, _ in sizes])
        words, total = everything[own], everything[own].sum()
        if not total or target >= 3 * total:
            assert set(found.values()) == {3.0 if total else 0.0}
            continue
        x = octaves[own] - (words * octaves[own]).sum() / total
        lean = LENGTH_PULL * (mean - (words * octaves[own]).sum() / total)

        def level(tilt):
            """By bisection: the level at which the source supplies its words."""
            low, high = -60.0, 60.0
            for _ in range(100):
                middle = (low + high) / 2
                low, high = (middle, high) if (words * 3 / (1 + np.exp(-middle - tilt * x))).sum() < target else (low, middle)
            return low

        low, high = -30.0, 30.0
        for _ in range(100):
            tilt = (low + high) / 2
            rate = 3 / (1 + np.exp(-level(tilt) - tilt * x))
            off = (words * rate * x).sum() - target * lean + 3 * total * RIDGE * tilt
            low, high = (tilt, high) if off < 0 else (low, tilt)
        assert [found[o] for o in octaves[own].astype(int)] == pytest.approx(rate.tolist(), abs=1e-6)
        differ += len(set(found.values())) > 1
    assert differ
