"""Question tagging jobs: cleaning, tokens, vocabulary, TF-IDF, tag statistics, taggers.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame over
``questions`` (and ``tag_priors`` where named).  SQL constants beside them
state the same results over tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import STOP_WORDS, strip_html
from quarry.operators import tagging as tg
from quarry.operators import text as tx
from quarry.operators.bags import WEIGHTS, bag_weights, question_bags, term_tag_stats as tag_stats
from quarry.operators.metrics import mean_f1
from quarry.operators.ranking import dense_index
from quarry.session import cut_lineage
from quarry.sources.tables import Tables


class Corpus:
    """Questions with their token table, vocabulary and TF-IDF, built lazily once.

    With ``learned`` (question ids) the vocabulary and all frequencies come from
    these questions alone, and every other question reads as untagged.
    """

    def __init__(self, spark: SparkSession, data_dir: str, learned: DataFrame | None = None):
        t = Tables(spark, data_dir)
        self.questions = t.questions.select("question_id", "title", "body", "tags")
        self.learned = learned
        if learned is not None:
            known = learned.select("question_id", F.lit(True).alias("_known"))
            self.questions = (self.questions.join(known, "question_id", "left")
                              .select("question_id", "title", "body", F.when(F.col("_known"), F.col("tags")).alias("tags")))
        self.priors = t.tag_priors
        self._tokens = self._terms = self._bags = self._tfidf = None

    def _from_learned(self, rows: DataFrame) -> DataFrame:
        return rows if self.learned is None else rows.join(self.learned, "question_id", "left_semi")

    @property
    def tokens(self) -> DataFrame:
        if self._tokens is None:
            # Cleaning and tokenising is the costly step and every statistic
            # reads the tokens, so they are materialised once.
            self._tokens = cut_lineage(tx.question_tokens(self.questions))
        return self._tokens

    @property
    def terms(self) -> DataFrame:
        """The vocabulary with each term's number in order of the terms, ``word``, and its idf.

        Written once: it is short beside the tokens, which are then joined to it without a shuffle.
        Terms that no question holds have no idf.
        """
        if self._terms is None:
            vocab = cut_lineage(tx.vocabulary(self._from_learned(self.questions), self._from_learned(self.tokens)))
            numbered = dense_index(vocab.crossJoin(F.broadcast(self.n_questions())), [F.col("term")], "word")
            self._terms = cut_lineage(numbered.select(
                "term", "term_id", "df", "is_tag", F.col("word").cast("int"), "n_questions",
                F.log2(F.col("_N") / F.col("n_questions")).alias("idf")))
        return self._terms

    @property
    def vocab(self) -> DataFrame:
        return self.terms.select("term", "term_id", "df", "is_tag")

    @property
    def bags(self) -> DataFrame:
        """Each question's words, counts and tags as one short row, written once."""
        if self._bags is None:
            self._bags = cut_lineage(question_bags(self.questions, self.tokens, self.terms))
        return self._bags

    @property
    def weights(self) -> DataFrame:
        """``(question_id, term, tfidf_both, tfidf_title, tfidf_body)`` for every vocabulary word of a question.

        All three weights are ``count * log2(N / df)`` with the same df, that of
        questions holding the term anywhere.  Counts and Euclidean norm are those of
        the field, so a term that a field lacks has weight 0 there.
        """
        return self.named(bag_weights(self.bags)).select("question_id", "term", *WEIGHTS)

    def named(self, rows: DataFrame, number: str = "word", out: str = "term") -> DataFrame:
        """``rows`` with the term ``out`` in place of its ``number``."""
        return rows.join(self.terms.select(F.col("word").alias(number), F.col("term").alias(out)), number).drop(number)

    def n_questions(self) -> DataFrame:
        return self._from_learned(self.questions).agg(F.count(F.lit(1)).alias("_N"))

    def counts(self, fields: tuple[str, ...] = ("title", "body")) -> DataFrame:
        return tx.bag_of_words(self.tokens, self.vocab, fields)

    def tfidf(self, fields: tuple[str, ...] = ("title", "body")) -> DataFrame:
        if fields == ("title", "body"):
            if self._tfidf is None:
                # The vocabulary counted the questions that hold each term, but only among the learned ones.
                df = None if self.learned is not None else self.terms.select("term", F.col("n_questions").alias("_df"))
                self._tfidf = tx.tfidf_log2(self.counts(), self.n_questions(), df=df)
            return self._tfidf
        return tx.tfidf_log2(self.counts(fields), self.n_questions())


# SQL fragments: HTML cleaning, tokens and the token table of all questions.
def _clean_sql(col: str) -> str:
    x = f"coalesce({col}, '')"
    for name in ("code", "blockquote"):
        x = f"regexp_replace({x}, '(?is)<{name}\\b[^>]*>.*?</{name}\\s*>', '', 'g')"
    x = f"regexp_replace({x}, '<[A-Za-z/!?][^>]*>', '', 'g')"
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"),
                    ("&nbsp;", " "), ("&amp;", "&")):
        x = f"replace({x}, '{ent}', '{ch}')"
    return f"trim(regexp_replace({x}, '\\s+', ' ', 'g'))"


_STOPS_SQL = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"


def _tokens_sql(text: str) -> str:
    raw = f"regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{N}}_#+.\\-]+')"
    trimmed = f"list_transform({raw}, lambda t: regexp_replace(t, '\\.+$', ''))"
    return (f"list_filter({trimmed}, lambda t: regexp_matches(t, '[a-z]') "
            f"AND NOT list_contains({_STOPS_SQL}, t))")


_TOKENS_SQL = f"""
  SELECT question_id, 'title' AS field, CAST(generate_subscripts(tk, 1) - 1 AS INTEGER) AS position,
         unnest(tk) AS token
  FROM (SELECT question_id, {_tokens_sql('title')} AS tk FROM questions)
  UNION ALL
  SELECT question_id, 'body', CAST(generate_subscripts(tk, 1) - 1 AS INTEGER), unnest(tk)
  FROM (SELECT question_id, {_tokens_sql(_clean_sql('body'))} AS tk FROM questions)"""

_TAGS_SQL = """
  SELECT DISTINCT question_id, unnest(list_filter(string_split_regex(tags, '\\s+'), lambda t: t <> ''))
         AS tag FROM questions WHERE tags IS NOT NULL"""

_VOCAB_SQL = f"""
  WITH tok AS ({_TOKENS_SQL}),
  df AS (SELECT token AS term, count(*) AS df FROM (SELECT DISTINCT question_id, field, token
         FROM tok) GROUP BY 1),
  n AS (SELECT 2 * count(*) AS n FROM questions),
  tg AS (SELECT DISTINCT tag AS term FROM ({_TAGS_SQL})),
  terms AS (SELECT term FROM df, n WHERE df >= 10 AND df <= 0.5 * n UNION SELECT term FROM tg)
  SELECT terms.term, CAST(coalesce(df.df, 0) AS BIGINT) AS df,
         terms.term IN (SELECT term FROM tg) AS is_tag
  FROM terms LEFT JOIN df USING (term)"""

_COUNTS_SQL = f"""
  SELECT question_id, token AS term, count(*) AS count
  FROM ({_TOKENS_SQL}) tok WHERE token IN (SELECT term FROM ({_VOCAB_SQL}))
  GROUP BY 1, 2"""

_TFIDF_SQL = f"""
  WITH c AS ({_COUNTS_SQL}),
  d AS (SELECT term, count(*) AS df FROM c GROUP BY 1),
  n AS (SELECT count(*) AS n FROM questions),
  r AS (SELECT c.question_id, c.term, c.count * log2(n.n / d.df) AS raw FROM c JOIN d USING (term), n)
  SELECT question_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY question_id)) AS weight
  FROM r WHERE raw <> 0"""


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of each question body without code blocks or quotations."""
    q = Tables(spark, data_dir).questions
    return q.select("question_id", strip_html(F.col("body")).alias("text"))


HTML_TO_TEXT_SQL = f"SELECT question_id, {_clean_sql('body')} AS text FROM questions"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of titles and cleaned bodies, stop words removed."""
    return Corpus(spark, data_dir).tokens


TOKENIZE_SQL = _TOKENS_SQL


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in enough but not too many titles and bodies, plus every tag."""
    return Corpus(spark, data_dir).vocab


VOCABULARY_SQL = f"""
WITH v AS ({_VOCAB_SQL})
SELECT term, CAST(row_number() OVER (ORDER BY df DESC, term) - 1 AS INTEGER) AS term_id, df, is_tag
FROM v
"""


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary word counts per question over title and body together."""
    return Corpus(spark, data_dir).counts()


BAG_OF_WORDS_SQL = _COUNTS_SQL


def tfidf_log2(spark: SparkSession, data_dir: str) -> DataFrame:
    """``count * log2(N / df)`` per question and vocabulary word, L2-normalised."""
    return Corpus(spark, data_dir).tfidf()


TFIDF_LOG2_SQL = _TFIDF_SQL


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: uses and literal appearances in raw titles and bodies."""
    return tg.tag_coverage(Tables(spark, data_dir).questions)


TAG_COVERAGE_SQL = f"""
WITH t AS ({_TAGS_SQL})
SELECT tag, count(*) AS uses, count(*) FILTER (WHERE contains(q.title, tag)) AS in_title,
  count(*) FILTER (WHERE contains(q.body, tag)) AS in_body,
  count(*) FILTER (WHERE contains(q.title, tag) OR contains(q.body, tag)) AS in_either
FROM t JOIN questions q USING (question_id) GROUP BY tag
"""


def tag_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of tagged questions by number of tags."""
    return tg.tag_count_histogram(Tables(spark, data_dir).questions)


TAG_COUNT_HISTOGRAM_SQL = f"""
WITH t AS (SELECT question_id, count(*) AS n FROM ({_TAGS_SQL}) GROUP BY 1)
SELECT CAST(n AS INTEGER) AS n_tags, count(*) AS questions,
  count(*) / sum(count(*)) OVER () AS share FROM t GROUP BY n
"""


def term_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vocabulary word: tag uses, field occurrences and tag density over tagged questions."""
    c = Corpus(spark, data_dir)
    return tag_stats(c.bags, c.terms)


TERM_TAG_STATS_SQL = f"""
WITH tok AS ({_TOKENS_SQL}),
v AS ({_VOCAB_SQL}),
t AS ({_TAGS_SQL}),
nt AS (SELECT question_id, count(*) AS nt FROM t GROUP BY 1),
fl AS (SELECT question_id, field, count(*) AS len FROM tok GROUP BY 1, 2),
o AS (SELECT tok.token AS term,
        count(*) FILTER (WHERE tok.field = 'title') AS title_occ,
        count(*) FILTER (WHERE tok.field = 'body') AS body_occ,
        coalesce(sum(nt.nt / fl.len) FILTER (WHERE tok.field = 'title'), 0) AS title_density,
        coalesce(sum(nt.nt / fl.len) FILTER (WHERE tok.field = 'body'), 0) AS body_density
      FROM tok JOIN nt USING (question_id) JOIN fl USING (question_id, field)
      GROUP BY 1),
u AS (SELECT tag AS term, count(*) AS tag_uses FROM t GROUP BY 1)
SELECT v.term, CAST(coalesce(tag_uses, 0) AS BIGINT) AS tag_uses,
  CAST(coalesce(title_occ, 0) AS BIGINT) AS title_occ, CAST(coalesce(body_occ, 0) AS BIGINT) AS body_occ,
  coalesce(title_density, 0.0) AS title_density, coalesce(body_density, 0.0) AS body_density
FROM v LEFT JOIN u USING (term) LEFT JOIN o USING (term)
"""


def term_stats_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-word tag statistics scaled by mean and population variance."""
    return tg.scale_by_variance(term_tag_stats(spark, data_dir), tg.TERM_STAT_COLUMNS)


TERM_STATS_SCALED_SQL = f"""
WITH s AS ({TERM_TAG_STATS_SQL})
SELECT term, """ + ", ".join(
    f"(CAST({c} AS DOUBLE) - avg({c}) OVER ()) / greatest(1.0, var_pop({c}) OVER ()) AS {c}"
    for c in tg.TERM_STAT_COLUMNS) + """
FROM s
"""


def tag_by_duplicate_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untagged questions given the tags of tagged questions with exactly the same title."""
    return tg.tag_by_duplicate_title(Tables(spark, data_dir).questions)


TAG_BY_DUPLICATE_TITLE_SQL = f"""
WITH t AS ({_TAGS_SQL}),
src AS (SELECT title, count(*) AS n_sources FROM questions WHERE tags IS NOT NULL GROUP BY 1),
tt AS (SELECT q.title, list_sort(list(DISTINCT t.tag)) AS tags
       FROM t JOIN questions q USING (question_id) GROUP BY 1)
SELECT q.question_id, tt.tags, src.n_sources
FROM questions q JOIN src USING (title) JOIN tt USING (title) WHERE q.tags IS NULL
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more questions with exactly the same title."""
    return tg.duplicate_titles(Tables(spark, data_dir).questions)


DUPLICATE_TITLES_SQL = f"""
WITH t AS ({_TAGS_SQL}),
g AS (SELECT title, list_sort(list(question_id)) AS question_ids, count(*) AS n
      FROM questions GROUP BY 1 HAVING count(*) >= 2),
tt AS (SELECT q.title, list_sort(list(DISTINCT t.tag)) AS tags
       FROM t JOIN questions q USING (question_id) GROUP BY 1)
SELECT g.title, g.question_ids, g.n, coalesce(tt.tags, []) AS tags
FROM g LEFT JOIN tt USING (title)
"""


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title word, its ten strongest co-occurring title words."""
    return tg.word_cooccurrence(Corpus(spark, data_dir).tokens)


WORD_COOCCURRENCE_SQL = f"""
WITH tok AS ({_TOKENS_SQL}),
c AS (SELECT question_id, token AS w, count(*) AS c FROM tok WHERE field = 'title' GROUP BY 1, 2),
p AS (SELECT a.w AS u, b.w AS v, count(*) AS docs, sum(a.c) AS sum_c1, sum(b.c) AS sum_c2,
        sum(a.c * b.c) AS sum_c1c2
      FROM c a JOIN c b ON a.question_id = b.question_id AND a.w <> b.w GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY u ORDER BY docs DESC, sum_c1 DESC,
        sum_c2 DESC, sum_c1c2 DESC, v) AS INTEGER) AS rank,
        sum(sum_c1) OVER (PARTITION BY u) AS total_c1 FROM p)
SELECT u, v, rank, CAST(docs AS BIGINT) AS docs, CAST(sum_c1 AS BIGINT) AS sum_c1,
  CAST(sum_c2 AS BIGINT) AS sum_c2, CAST(sum_c1c2 AS BIGINT) AS sum_c1c2,
  CAST(total_c1 AS BIGINT) AS total_c1
FROM r WHERE rank <= 10
"""


def word_tag_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the ten tags with the largest summed TF-IDF weight, as shares."""
    c = Corpus(spark, data_dir)
    return tg.word_tag_association(c.questions, c.tfidf())


WORD_TAG_ASSOCIATION_SQL = f"""
WITH w AS ({_TFIDF_SQL}),
tw AS (SELECT w.* FROM w JOIN questions q USING (question_id) WHERE q.tags IS NOT NULL),
tot AS (SELECT term, sum(weight) AS total FROM tw GROUP BY 1),
e AS (SELECT tw.term, t.tag, sum(tw.weight) AS weight FROM tw JOIN ({_TAGS_SQL}) t
      USING (question_id) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY round(weight, 9) DESC, tag) AS rk FROM e)
SELECT r.term, r.tag, r.weight, tot.total,
  r.weight / sum(r.weight) OVER (PARTITION BY r.term) AS score
FROM r JOIN tot USING (term) WHERE rk <= 10
"""


def frequency_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent raw words of each untagged question, known tags favoured."""
    t = Tables(spark, data_dir)
    return tg.frequency_tagger(tg.scoring(t.questions), t.tag_priors)


def _frequency_tagger_sql(where: str) -> str:
    return f"""
WITH q AS (SELECT question_id, list_filter(string_split_regex(coalesce(title, '') || ' ' ||
             coalesce(body, ''), '\\s+'), lambda t: t <> '' AND NOT list_contains({_STOPS_SQL}, t)) AS tk
           FROM questions WHERE {where}),
c AS (SELECT question_id, len(tk) AS nt, unnest(tk) AS token FROM q),
s AS (SELECT c.question_id, c.token, count(*) + CASE WHEN any_value(p.prior) IS NOT NULL
        THEN any_value(c.nt) + 100 + any_value(p.prior) ELSE 0 END AS score
      FROM c LEFT JOIN tag_priors p ON p.tag = c.token GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, token) AS rk FROM s)
SELECT q.question_id, coalesce((SELECT list(token ORDER BY rk) FROM r
                                WHERE r.question_id = q.question_id AND rk <= 5), []) AS tags
FROM q
"""


FREQUENCY_TAGGER_SQL = _frequency_tagger_sql("tags IS NULL")


def frequency_tagger_f1(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Mean F1 of the frequency tagger's top tags on tagged questions."""
    t = Tables(spark, data_dir)
    tagged = tg.training(t.questions)
    pred = tg.frequency_tagger(tagged, t.tag_priors)
    gold = tg.with_tag_list(tagged, "gold").select("question_id", "gold")
    return mean_f1(pred, gold, "question_id", top=top)


FREQUENCY_TAGGER_F1_SQL = f"""
WITH p AS ({_frequency_tagger_sql("tags IS NOT NULL")}),
g AS (SELECT question_id, list_distinct(list_filter(string_split_regex(tags, '\\s+'), lambda t: t <> ''))
        AS gold FROM questions WHERE tags IS NOT NULL),
f AS (SELECT len(list_intersect(p.tags[1:5], g.gold)) AS hit, len(p.tags[1:5]) + len(g.gold) AS d
      FROM g JOIN p USING (question_id))
SELECT avg(CASE WHEN hit > 0 THEN 2.0 * hit / d ELSE 0 END) AS mean_f1, count(*) AS n FROM f
"""


def candidate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary words of each tagged question, labeled by whether they are its tags."""
    c = Corpus(spark, data_dir)
    return tg.candidate_labels(c.questions, c.tokens, c.vocab)


CANDIDATE_LABELS_SQL = f"""
WITH tok AS ({_TOKENS_SQL}),
v AS ({_VOCAB_SQL}),
w AS (SELECT DISTINCT question_id, token AS term FROM tok WHERE token IN (SELECT term FROM v)
        AND question_id IN (SELECT question_id FROM questions WHERE tags IS NOT NULL))
SELECT w.question_id, w.term,
  CASE WHEN EXISTS (SELECT 1 FROM ({_TAGS_SQL}) t WHERE t.question_id = w.question_id
                    AND t.tag = w.term) THEN 1 ELSE 0 END AS label
FROM w
"""


def rank_band_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body words at the low, middle and high end of each question's TF-IDF ranking."""
    return tg.rank_band_sample(Corpus(spark, data_dir).tfidf(("body",)))


def known_tag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tagger predictions restricted to known tags, order kept."""
    t = Tables(spark, data_dir)
    pred = tg.frequency_tagger(tg.scoring(t.questions), t.tag_priors)
    return tg.keep_known(pred, tg.known_tags(t.questions, t.tag_priors))


KNOWN_TAG_FILTER_SQL = f"""
WITH p AS ({FREQUENCY_TAGGER_SQL}),
k AS (SELECT list(tag) AS kl FROM (SELECT tag FROM tag_priors UNION SELECT tag FROM ({_TAGS_SQL})))
SELECT question_id, list_filter(tags, lambda t: list_contains(kl, t)) AS tags FROM p, k
"""


def approx_tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct questions per tag and the top 100 tags by that estimate."""
    return tg.approx_tag_popularity(Tables(spark, data_dir).questions)


def backfill_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate-title tags where available, else the frequency tagger's."""
    t = Tables(spark, data_dir)
    untagged = tg.scoring(t.questions)
    primary = tg.tag_by_duplicate_title(t.questions)
    baseline = tg.frequency_tagger(untagged, t.tag_priors)
    return tg.backfill(primary, baseline, untagged)


BACKFILL_PREDICTIONS_SQL = f"""
WITH p AS ({TAG_BY_DUPLICATE_TITLE_SQL}),
b AS ({FREQUENCY_TAGGER_SQL})
SELECT b.question_id,
  CASE WHEN p.tags IS NOT NULL AND len(p.tags) > 0 THEN p.tags ELSE b.tags END AS tags,
  CASE WHEN p.tags IS NOT NULL AND len(p.tags) > 0 THEN 'primary' ELSE 'baseline' END AS source
FROM b LEFT JOIN p USING (question_id)
"""
