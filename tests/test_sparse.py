from collections import Counter

from pyspark.sql import functions as F

from quarry.operators import sparse
from quarry.plans import sparse_features as sf

ROWS = [
    # id, numeric x, category code, map
    (1, 2.0, 0, {0: 1.0, 2: 3.0}),
    (2, 0.0, 2, {}),
    (3, None, None, None),
    (4, -1.5, 1, {1: 0.0, 2: 2.0}),
    (5, 4.0, 2, {0: 5.0}),
]
SCHEMA = "id long, x double, code int, m map<int,double>"


def _brute_entries(row):
    _, x, code, m = row
    out = []
    if x:
        out.append((0, x))
    if code is not None:
        out.append((1 + code, 1.0))
    for k, v in sorted((m or {}).items()):
        if v:
            out.append((4 + k, v))
    return out


def test_layout_and_entries_match_brute_force(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    layout = sparse.fit_layout(rows, ["x"], ["code"], ["m"])
    assert [(b.column, b.offset, b.width) for b in layout.blocks] == \
        [("x", 0, 1), ("code", 1, 3), ("m", 4, 3)]
    got = {r.id: [(e["index"], e["value"]) for e in r.entries]
           for r in sparse.assemble(rows, layout).collect()}
    assert got == {r[0]: _brute_entries(r) for r in ROWS}


def test_unseen_codes_are_dropped(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    layout = sparse.fit_layout(rows, ["x"], ["code"], ["m"])
    new = spark.createDataFrame([(9, 1.0, 7, {5: 1.0, 1: 2.0})], SCHEMA)
    got = sparse.assemble(new, layout).first().entries
    assert [(e["index"], e["value"]) for e in got] == [(0, 1.0), (5, 2.0)]


def test_interactions_match_brute_force(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    layout = sparse.fit_layout(rows, ["x"], ["code"], ["m"])
    w = layout.width
    assembled = sparse.assemble(rows, layout)
    index = {r["slot"]: r["index"] for r in sparse.fit_pair_index(assembled, "entries", w).collect()}
    pairs = {}
    seen = Counter()
    for r in ROWS:
        e = _brute_entries(r)
        pairs[r[0]] = [(w + a * w + b, va * vb) for i, (a, va) in enumerate(e)
                       for b, vb in e[i + 1:]]
        seen.update(s for s, _ in pairs[r[0]])
    order = sorted(seen, key=lambda s: (-seen[s], s))
    assert index == {s: w + i for i, s in enumerate(order)}
    got = {r.id: [(e["index"], e["value"]) for e in r.entries]
           for r in sparse.add_interactions(assembled, "id", "entries", w,
                                            sparse.fit_pair_index(assembled, "entries", w))
           .collect()}
    for r in ROWS:
        want = _brute_entries(r) + sorted((index[s], v) for s, v in pairs[r[0]] if v != 0)
        assert got[r[0]] == want


def test_queries_cover_every_row(spark, odd):
    out = sf.sparse_assemble(spark, odd)
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    n_props = spark.read.parquet(f"{odd}/proposals.parquet").count()
    assert counts["proposals"] == n_props
    assert out.filter(F.exists("entries", lambda e: e["index"] >= F.col("width"))).count() == 0
    inter = sf.sparse_interactions(spark, odd)
    assert inter.count() == n_props
    assert inter.filter(F.exists("entries", lambda e: e["index"] >= F.col("width"))).count() == 0
