import random

from quarry.llm.language_id import UNDETERMINED, identified, letters_only, sample_dictionaries
from tests.llm.samples import SCHEMA, frame, prose
import pyarrow as pa
from pyspark.sql import functions as F

# Two made-up languages.
SYLLABLES = {"aa": "the ing ough ly er tion", "bb": "eau oux elle que ment oi"}


def texts(lang, seed, n):
    rng = random.Random(seed)
    return [prose(rng, rng.randint(20, 200), SYLLABLES[lang]) for _ in range(n)]


def test_held_out_accuracy(spark):
    learned = sample_dictionaries(frame(spark, texts("aa", 1, 60), "aa").union(frame(spark, texts("bb", 2, 60), "bb")))
    assert len({len(d) for d in learned.values()}) == 1
    held_out = frame(spark, texts("aa", 3, 40), "aa").union(frame(spark, [t.upper() for t in texts("bb", 4, 40)], "bb"))
    found = identified(held_out, learned)
    assert found.columns == [*held_out.columns, "lang_pred", "score", "accepted"]
    assert found.filter("lang = lang_pred and accepted and score between 0 and 1").count() == 80


def test_rare_labels_leave_other_languages_their_samples(spark):
    full = frame(spark, texts("aa", 1, 60), "aa").union(frame(spark, texts("bb", 2, 60), "bb"))
    rare = frame(spark, ["zu kwa ngi lo be thu"], "cc").union(frame(spark, ["123"], "dd"))
    alone, learned = sample_dictionaries(full), sample_dictionaries(full.union(rare))
    assert sorted(learned) == ["aa", "bb", "cc"]
    assert len({len(d) for d in learned.values()}) == 1
    assert all(learned[name].startswith(alone[name]) for name in alone)
    held_out = frame(spark, texts("aa", 3, 40), "aa").union(frame(spark, texts("bb", 4, 40), "bb"))
    assert identified(held_out, learned).filter("lang = lang_pred and accepted").count() == 80


def test_few_texts_that_are_often_repeated_make_a_dictionary(spark):
    few = frame(spark, texts("bb", 9, 5), "bb").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(4000)))).drop("copy")
    learned = sample_dictionaries(few.union(frame(spark, texts("aa", 2, 300), "aa")))
    assert list(learned) == ["bb", "aa"]
    rows = identified(frame(spark, texts("bb", 4, 40), "bb"), learned)
    assert rows.filter("lang_pred = 'bb' and accepted").count() == 40


def test_texts_without_letters_are_undetermined(spark):
    learned = sample_dictionaries(frame(spark, texts("aa", 1, 9), "aa"))
    rows = identified(frame(spark, [None, "", "12 -- 3", "€ 5", "é"]), learned).collect()
    assert [r["lang_pred"] for r in rows] == [UNDETERMINED] * 4 + ["aa"]
    assert [r["accepted"] for r in rows] == [False] * 4 + [True]


def test_nothing_learned(spark):
    docs = frame(spark, ["some text"], lang=None)
    assert sample_dictionaries(docs) == {}
    assert identified(docs, {}).first()["lang_pred"] == UNDETERMINED
    assert identified(spark.createDataFrame([], SCHEMA), {}).count() == 0


def test_letters_only():
    assert list(letters_only(pa.array(["Ab, 1 cÉ!", None, "--x"]))) == [b"ab c\xc3\xa9 ", b"", b"x"]
