import random

import numpy as np

from quarry.llm import decontamination
from quarry.llm.decontamination import contaminated, window_starts, without_matches
from tests.llm.samples import SCHEMA, frame, prose

ITEMS = "item_id long, text string, doc_id long"


def corpus(spark):
    rng = random.Random(4)
    item = prose(rng, 30)
    words = item.split()
    texts = [prose(rng, 50) + " " + item.upper() + ", " + prose(rng, 9), " ".join(words[3:13]), " ".join(words[3:12]),
             "tiny item", "a TINY-item! here", None, "", "!!", prose(rng, 20) + " " + " ".join(words[:6]),
             " ".join(words[6:]), " ".join(words[:10] + words[4:14])]
    items = spark.createDataFrame([(1, item, 0), (2, "Tiny item", 0), (3, None, 0), (4, "?", 0), (None, item, 0), (1, item, 0)],
                                  ITEMS)
    return frame(spark, texts), items


EXPECTED = [(0, 89, 30, ["1"]), (1, 10, 10, ["1"]), (2, 9, 0, []), (3, 2, 2, ["2"]), (4, 4, 2, ["2"]), (5, 0, 0, []),
            (6, 0, 0, []), (7, 0, 0, []), (8, 26, 0, []), (9, 24, 24, ["1"]), (10, 20, 20, ["1"])]


def test_windows_mark_their_words(spark):
    assert sorted(map(tuple, contaminated(*corpus(spark)).collect())) == EXPECTED


def test_items_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SEARCH_BYTES", 100)
    assert sorted(map(tuple, contaminated(*corpus(spark)).collect())) == EXPECTED


def test_documents_with_matches_go(spark):
    docs, items = corpus(spark)
    kept = without_matches(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [k for k, _, hit, _ in EXPECTED if not hit]


def test_no_items_and_no_documents(spark):
    docs, items = corpus(spark)
    none = spark.createDataFrame([], ITEMS)
    assert contaminated(docs, none).filter("n_hit > 0").count() == 0
    assert contaminated(spark.createDataFrame([], SCHEMA), items).count() == 0


def test_proximity(spark):
    lists = [np.array([3, 50]), np.array([5, 51]), np.array([6, 90])]
    assert window_starts(lists, 0).tolist() == []
    assert window_starts(lists, 1).tolist() == [3, 4]
    docs = frame(spark, ["one two or three four"])
    items = spark.createDataFrame([(7, "one two three four", 0)], ITEMS)
    assert contaminated(docs, items).first()["n_hit"] == 0
    assert contaminated(docs, items, slack=1).first()["items"] == ["7"]


def nearby(words, item, window, slack):
    """Words covered by windows whose terms all stand within ``slack`` of their places, by trying every place."""
    hit = set()
    for first in range(max(1, len(item) - window + 1)):
        piece = item[first:first + window]
        for begin in range(-slack, len(words) + slack):
            if all(term in words[max(0, begin + k - slack):max(0, begin + k + slack + 1)] for k, term in enumerate(piece)):
                hit |= set(range(max(0, begin), min(len(words), begin + len(piece))))
    return len(hit)


def test_equals_trying_every_place(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 25))) for _ in range(120)]
    item = "a b c d a"
    items = spark.createDataFrame([(1, item, 0)], ITEMS)
    for slack in (0, 1, 2):
        found = {r["doc_id"]: r["n_hit"] for r in contaminated(frame(spark, texts), items, 4, slack).collect()}
        assert found == {k: nearby(t.split(), item.split(), 4, slack) for k, t in enumerate(texts)}
