import itertools
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.hilbert_shards import coordinates, curve_index, runs_of_equal_size, shard_plan, write_shards
from tests.llm.samples import SCHEMA, prose


@pytest.mark.parametrize("n,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_and_moves_by_one_step(spark, n, bits):
    cells = list(itertools.product(range(1 << bits), repeat=n))
    names = [f"c{k}" for k in range(n)]
    rows = spark.createDataFrame(cells, names).withColumn("at", curve_index([F.col(c) for c in names], bits)).collect()
    by_place = {r["at"]: tuple(r[c] for c in names) for r in rows}
    assert sorted(by_place) == list(range(len(cells)))
    walk = [by_place[k] for k in range(len(cells))]
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(walk, walk[1:]))


def documents(spark):
    rng = random.Random(3)
    langs, sources = ["en"] * 6 + ["de", "fr", None], ["hot"] * 5 + [f"s{k}" for k in range(9)] + [None]
    rows = []
    for k in range(1500):
        text = prose(rng, rng.choice([1, 5, 30, 120]))
        rows.append((k, text, rng.choice(langs), rng.choice(sources), len(text), "x", "y", "z"))
    rows += [(k, "the same text", "en", "hot", 13, None, None, None) for k in range(2000, 2600)]
    rows += [(1, None, None, None, None, "a", "b", "c")] * 5 + [(7, "", "en", "hot", 0, "a", "b", "c"), (8, prose(rng, 3000), "en", "hot", 9, "", "", "")]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_steps_follow_the_share_of_smaller_values(spark):
    docs, rows = documents(spark)
    found = docs.select("lang", "n_chars", *(c.alias(f"step{k}") for k, c in enumerate(coordinates(docs)))).collect()
    for column, at, step in (("lang", 2, "step0"), ("n_chars", 4, "step2")):
        values = [(r[at] is not None, r[at] or (0 if at == 4 else "")) for r in rows]
        for value, got in {((r[column] is not None, r[column] or (0 if at == 4 else "")), r[step]) for r in found}:
            assert got == sum(v < value for v in values) * 32 // len(values)


def test_shards_are_runs_of_nearly_equal_size(spark):
    docs, rows = documents(spark)
    plan = shard_plan(docs).collect()
    assert sorted((r["id"], r["size"]) for r in plan) == sorted((r[0], len((r[1] or "").encode()) + 1) for r in rows)
    longest, total = max(r["size"] for r in plan), sum(r["size"] for r in plan)
    last = -1
    for shard in range(16):
        inside = sorted((r for r in plan if r["shard"] == shard), key=lambda r: r["slot"])
        assert [r["slot"] for r in inside] == list(range(len(inside)))
        assert abs(sum(r["size"] for r in inside) - total / 16) < longest
        places = [r["curve"] for r in inside]
        assert places == sorted(places) and places[0] >= last
        last = places[-1]
    assert shard_plan(docs).exceptAll(shard_plan(docs)).isEmpty()


def test_few_rows_and_empty_tables(spark):
    assert shard_plan(spark.createDataFrame([], SCHEMA)).count() == 0
    one = shard_plan(spark.createDataFrame([(1, None, None, None, None, None, None, None)], SCHEMA)).collect()
    assert [(r["size"], r["text_crc32"], r["slot"]) for r in one] == [(1, 0, 0)]
    equal = runs_of_equal_size(spark.createDataFrame([(1, 4)] * 32, "id int, size long"), ["id"], 8)
    assert [r[1] for r in equal.groupBy("shard").count().collect()] == [4] * 8


def test_written_shards_can_be_skipped_by_any_dimension(spark, tmp_path):
    docs, rows = documents(spark)
    path = f"{tmp_path}/shards"
    write_shards(docs, path)
    back = spark.read.parquet(path)
    assert sorted(map(str, back.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    spans = back.groupBy("shard").agg(F.min("source").alias("s0"), F.max("source").alias("s1"), F.min("n_chars").alias("n0"),
                                      F.max("n_chars").alias("n1"), F.min("lang").alias("l0"), F.max("lang").alias("l1"))
    assert spans.count() == 16
    assert spans.filter("s0 <= 's3' and 's3' <= s1").count() <= 9
    assert spans.filter("l0 <= 'fr' and 'fr' <= l1").count() <= 9
    assert spans.filter("n0 <= 1000 and 1000 <= n1").count() <= 9
    write_shards(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
