import pytest

from quarry.plans import tagging as q
from tests.oracle import assert_matches

QID = ["question_id"]
CASES = [
    (q.html_to_text, q.HTML_TO_TEXT_SQL, QID),
    (q.tokenize, q.TOKENIZE_SQL, ["question_id", "field", "position"]),
    (q.vocabulary, q.VOCABULARY_SQL, ["term"]),
    (q.bag_of_words, q.BAG_OF_WORDS_SQL, ["question_id", "term"]),
    (q.tfidf_log2, q.TFIDF_LOG2_SQL, ["question_id", "term"]),
    (q.tag_coverage, q.TAG_COVERAGE_SQL, ["tag"]),
    (q.tag_count_histogram, q.TAG_COUNT_HISTOGRAM_SQL, ["n_tags"]),
    (q.term_tag_stats, q.TERM_TAG_STATS_SQL, ["term"]),
    (q.term_stats_scaled, q.TERM_STATS_SCALED_SQL, ["term"]),
    (q.tag_by_duplicate_title, q.TAG_BY_DUPLICATE_TITLE_SQL, QID),
    (q.duplicate_titles, q.DUPLICATE_TITLES_SQL, ["title"]),
    (q.word_cooccurrence, q.WORD_COOCCURRENCE_SQL, ["u", "v"]),
    (q.word_tag_association, q.WORD_TAG_ASSOCIATION_SQL, ["term", "tag"]),
    (q.frequency_tagger, q.FREQUENCY_TAGGER_SQL, QID),
    (q.frequency_tagger_f1, q.FREQUENCY_TAGGER_F1_SQL, ["n"]),
    (q.candidate_labels, q.CANDIDATE_LABELS_SQL, ["question_id", "term"]),
    (q.known_tag_filter, q.KNOWN_TAG_FILTER_SQL, QID),
    (q.backfill_predictions, q.BACKFILL_PREDICTIONS_SQL, QID),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql, key, tol=1e-9)
