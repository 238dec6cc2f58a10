import random

import pytest

import corpus_pipeline
from tests.llm.samples import groups_of_copies, prose, with_edits

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, "some item of a few words")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_and_nulls(spark, data_dir, name, stage):
    texts = groups_of_copies(11)[:12]
    for rows in ([], [(None, None, None, None, None), *((k % 7, t, "en", None, 1) for k, t in enumerate(texts))]):
        out = stage(spark, spark.createDataFrame(rows, SCHEMA), data_dir)
        assert out.columns[:5] == list(corpus_pipeline.COLUMNS)
        assert out.count() <= 3 * len(rows)


def test_stages_drop_what_they_should_and_nothing_else(spark, tmp_path):
    # Made-up documents in two made-up languages, with a near-copy, a benchmark passage and a card number.
    rng = random.Random(5)
    aa, bb = ([prose(rng, 90, syllables) for _ in range(60)] for syllables in ("the ing ough ly er tion", "eau oux elle que ment oi"))
    passage = prose(rng, 12, "the ing ough ly")
    texts = [*aa, *bb, with_edits(rng, aa[3], 1), f"{prose(rng, 90, 'the ing ough ly')} {passage} end", f"{prose(rng, 90, 'eau oux elle que')} 4111 1111 1111 1111", "12 34 --"]
    rows = [(k, t, "bb" if 60 <= k < 120 or k == 122 else "aa", "s", len(t)) for k, t in enumerate(texts)]
    spark.createDataFrame([("i", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.createDataFrame(rows, SCHEMA), set(range(len(texts)))
    gone = {"language": {123}, "near copies": {120}, "benchmark passages": {121}, "personal data": set()}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs, left = stage(spark, docs, str(tmp_path)), left - gone[name]
        assert {r["doc_id"] for r in docs.select("doc_id").collect()} == left, name
    changed = {r["doc_id"] for r in docs.collect() if r["text"] != texts[r["doc_id"]]}
    assert changed == {122}
