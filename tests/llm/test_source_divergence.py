import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import source_divergence as sd
from tests.llm.samples import SCHEMA, prose

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def documents():
    rng = random.Random(11)
    rows = []
    for k in range(900):
        lang, source = rng.choice(["en", "en", "de", None]), rng.choice(["hot"] * 4 + ["b", "é", "Z", None])
        own = prose(rng, 20, {"hot": "ka lo", "b": "lo mi"}.get(source, "ne tu ra"))
        rows.append((lang, source, f"{prose(rng, 40, 'ka lo mi')} {own} Émile's ÉCOLE x{k}Y"))
    rows += [("en", "silent", "12 34"), ("en", "silent", None), ("xx", "a", "rare words"), ("xx", "b", None)]
    rows += [("en", "copies", "The Same text, the same Words")] * 300 + [("de", "long", prose(rng, 20000))]
    return [(k, text, lang, source, 0, "a", "b", "c") for k, (lang, source, text) in enumerate(rows)]


def expected(rows, min_docs, top):
    """Every share and difference, computed from whole counts."""
    uses, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        uses[lang, source].update(words)
        in_docs[lang].update(set(words))
    out = set()
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        sources = sorted(s for g, s in uses if g == lang)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(uses[lang, s]) for s in sources}
        q = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s)
            terms = sorted((q[t] - p[s][t], t.encode(), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item, -value, k) for k, (value, _, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("min_docs,top", [(30, 50), (3, 4)])
def test_equals_counting_everything(spark, monkeypatch, min_docs, top):
    monkeypatch.setattr(sd, "TERMS_IN_CHUNK", 40)
    rows = documents()
    got = sd.source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs, top).collect()
    want = expected(rows, min_docs, top)
    assert {r[2] for r in want} == {"pair", "term"}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_skyband_keeps_what_few_others_beat():
    rng = np.random.default_rng(5)
    for n, k in ((1, 1), (700, 3), (900, 20)):
        uses, below, name = (rng.integers(0, 30, n) for _ in range(3))
        order = np.lexsort((name, below, -uses))
        uses, below, name = uses[order], below[order], name[order]
        beaten = [sum(below[j] <= below[i] and name[j] <= name[i] for j in range(i)) for i in range(n)]
        assert list(sd.skyband(below, name, k)) == [i for i in range(n) if beaten[i] < k]


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
