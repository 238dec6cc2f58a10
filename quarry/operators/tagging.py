"""Tag statistics, word-tag association and rule-based taggers over long tables.

Inputs are the question table (``question_id, title, body, tags`` with tags
as a space-separated string) and the long token table of
:func:`quarry.operators.text.question_tokens`.  Per-question work is bounded
by one question's text; per-term work is aggregated with partial
aggregation before any shuffle, and top-k cuts use ``row_number() <= k``
which Spark evaluates as a per-partition group limit before the final sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import STOP_WORDS, raw_tokens, split_tags


def empty_tags() -> Column:
    return F.array().cast("array<string>")


def with_tag_list(questions: DataFrame, out: str = "tag_list") -> DataFrame:
    return questions.withColumn(out, split_tags(F.col("tags")))


def training(questions: DataFrame) -> DataFrame:
    return questions.filter(F.col("tags").isNotNull())


def scoring(questions: DataFrame) -> DataFrame:
    return questions.filter(F.col("tags").isNull())


def question_tags(questions: DataFrame) -> DataFrame:
    """One row per (question_id, tag) of tagged questions, repeats within a question removed."""
    return (training(questions)
            .select("question_id", F.explode(F.array_distinct(split_tags(F.col("tags"))))
                    .alias("tag")))


def known_tags(questions: DataFrame, priors: DataFrame) -> DataFrame:
    """Tags in the prior list or on any tagged question."""
    return (priors.select("tag").union(question_tags(questions).select("tag")).distinct())


def ordered_list(rank: str, value: str) -> Column:
    """Aggregate: values ordered by an integer rank."""
    return F.transform(F.array_sort(F.collect_list(F.struct(F.col(rank), F.col(value)))),
                       lambda s: s[value])


def top_k(rows: DataFrame, group: list[str], order: list[Column], k: int,
          rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def falling(column: str, digits: int = 9) -> Column:
    """Descending order of a sum of doubles, in which sums that only differ by rounding are equal."""
    return F.desc(F.round(column, digits))


def tag_coverage(questions: DataFrame) -> DataFrame:
    """Per tag: uses, and questions whose raw title, body or either contains it literally."""
    q = training(questions).select("question_id", "title", "body",
                                   F.explode(F.array_distinct(split_tags(F.col("tags")))).alias("tag"))
    in_title = F.instr(F.col("title"), F.col("tag")) > 0
    in_body = F.instr(F.col("body"), F.col("tag")) > 0
    return q.groupBy("tag").agg(
        F.count(F.lit(1)).alias("uses"), F.count_if(in_title).alias("in_title"),
        F.count_if(in_body).alias("in_body"), F.count_if(in_title | in_body).alias("in_either"))


def tag_count_histogram(questions: DataFrame) -> DataFrame:
    """Tagged questions by their number of distinct tags, with shares."""
    q = training(questions).select(F.size(F.array_distinct(split_tags(F.col("tags"))))
                                   .cast("int").alias("n_tags"))
    total = q.agg(F.count(F.lit(1)).alias("_all"))
    return (q.groupBy("n_tags").agg(F.count(F.lit(1)).alias("questions"))
            .crossJoin(F.broadcast(total))
            .select("n_tags", "questions", (F.col("questions") / F.col("_all")).alias("share")))


TERM_STAT_COLUMNS = ["tag_uses", "title_occ", "body_occ", "title_density", "body_density"]


def scale_by_variance(stats: DataFrame, columns: list[str], key: str = "term") -> DataFrame:
    """``(x - mean) / max(1, population variance)`` per column over all rows."""
    agg = stats.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns],
                    *[F.var_pop(c).alias(f"_v_{c}") for c in columns])
    joined = stats.crossJoin(F.broadcast(agg))
    return joined.select(key, *[
        ((F.col(c) - F.col(f"_m_{c}")) / F.greatest(F.lit(1.0), F.col(f"_v_{c}")))
        .cast("double").alias(c) for c in columns])


def title_tag_sets(questions: DataFrame) -> DataFrame:
    """Per title of tagged questions: the number of sources and the tag counts among them."""
    tagged = training(questions)
    sources = tagged.groupBy("title").agg(F.count(F.lit(1)).alias("n_sources"))
    tag_freq = (tagged.select("title", F.explode(F.array_distinct(split_tags(F.col("tags"))))
                              .alias("tag"))
                .groupBy("title", "tag").agg(F.count(F.lit(1)).alias("_freq")))
    return sources, tag_freq


def tag_by_duplicate_title(questions: DataFrame) -> DataFrame:
    """Untagged questions receive the sorted distinct tags of same-title tagged questions."""
    sources, tag_freq = title_tag_sets(questions)
    tags = tag_freq.groupBy("title").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    untagged = scoring(questions).select("question_id", "title")
    return (untagged.join(sources, "title").join(tags, "title")
            .select("question_id", "tags", "n_sources"))


def duplicate_title_tags(questions: DataFrame, k: int = 5) -> DataFrame:
    """Untagged questions with same-title tagged questions: their k most frequent tags, sorted."""
    _, tag_freq = title_tag_sets(questions)
    best = top_k(tag_freq, ["title"], [F.desc("_freq"), F.asc("tag")], k)
    tags = best.groupBy("title").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    untagged = scoring(questions).select("question_id", "title")
    return untagged.join(tags, "title").select("question_id", "tags")


def duplicate_titles(questions: DataFrame) -> DataFrame:
    """Titles held by two or more questions, with sorted ids and the sorted union of tags."""
    groups = (questions.groupBy("title")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.array_sort(F.collect_list("question_id")).alias("question_ids"))
              .filter(F.col("n") >= 2))
    tag_sets = (questions.select("title", F.explode(split_tags(F.col("tags"))).alias("tag"))
                .distinct().groupBy("title").agg(F.array_sort(F.collect_list("tag")).alias("tags")))
    return (groups.join(tag_sets, "title", "left")
            .select("title", "question_ids", "n",
                    F.coalesce(F.col("tags"), empty_tags()).alias("tags")))


def word_cooccurrence(tokens: DataFrame, field: str = "title", k: int = 10) -> DataFrame:
    """Top ``k`` co-occurring words of every word within one field of each question.

    Pairs are formed per question (a self-join on question_id of the
    question's distinct words), so the pair count of a question is bounded
    by its own field length squared.
    """
    counts = (tokens.filter(F.col("field") == field)
              .groupBy("question_id", F.col("token").alias("w")).agg(F.count(F.lit(1)).alias("c")))
    a = counts.select("question_id", F.col("w").alias("u"), F.col("c").alias("c1"))
    b = counts.select("question_id", F.col("w").alias("v"), F.col("c").alias("c2"))
    pairs = a.join(b, "question_id").filter(F.col("u") != F.col("v"))
    agg = pairs.groupBy("u", "v").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("c1").alias("sum_c1"), F.sum("c2").alias("sum_c2"),
        F.sum(F.col("c1") * F.col("c2")).alias("sum_c1c2"))
    totals = agg.groupBy("u").agg(F.sum("sum_c1").alias("total_c1"))
    best = top_k(agg, ["u"], [F.desc("docs"), F.desc("sum_c1"), F.desc("sum_c2"),
                              F.desc("sum_c1c2"), F.asc("v")], k)
    return best.join(totals, "u").select(
        "u", "v", F.col("rank").cast("int"), *[F.col(c).cast("long") for c in
                                              ("docs", "sum_c1", "sum_c2", "sum_c1c2", "total_c1")])


def word_tag_association(questions: DataFrame, weights: DataFrame, k: int = 10) -> DataFrame:
    """Per word, the ``k`` tags with the largest summed TF-IDF weight over tagged questions.

    ``total`` is the word's weight summed over all tagged questions, summed in the
    same pass under the missing tag; ``score`` rescales the kept weights to sum to 1.
    Weights are compared rounded, since tags of the same questions have equal
    sums but for the order of addition.
    """
    every = training(questions).select("question_id", F.lit(None).cast("string").alias("tag")).distinct()
    edges = (weights.join(question_tags(questions).union(every), "question_id")
             .groupBy("term", "tag").agg(F.sum("weight").alias("weight")))
    is_tag = F.col("tag").isNotNull()
    best = top_k(edges, ["term"], [is_tag.asc(), falling("weight"), F.asc("tag")], k + 1)
    kept = Window.partitionBy("term")
    return (best.select("term", "tag", "weight", F.max(F.when(~is_tag, F.col("weight"))).over(kept).alias("total"),
                        (F.col("weight") / F.sum(F.when(is_tag, F.col("weight"))).over(kept)).alias("score"))
            .filter(is_tag))


def frequency_tagger(questions: DataFrame, priors: DataFrame, k: int = 5,
                     stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Top ``k`` raw tokens by count, boosted by ``n_tokens + 100 + prior`` for known tags."""
    toks = questions.select(
        "question_id",
        raw_tokens(F.concat_ws(" ", F.col("title"), F.col("body")), stop_words).alias("_t"))
    toks = toks.select("question_id", F.size("_t").alias("_nt"), F.explode("_t").alias("token"))
    counts = toks.groupBy("question_id", "token").agg(F.count(F.lit(1)).alias("_c"),
                                                      F.first("_nt").alias("_nt"))
    p = priors.select(F.col("tag").alias("token"), "prior")
    scored = counts.join(p, "token", "left").withColumn(
        "_score", F.col("_c") + F.when(F.col("prior").isNotNull(),
                                       F.col("_nt") + 100 + F.col("prior")).otherwise(0))
    best = top_k(scored, ["question_id"], [F.desc("_score"), F.asc("token")], k)
    tagged = best.groupBy("question_id").agg(ordered_list("rank", "token").alias("tags"))
    return (questions.select("question_id").join(tagged, "question_id", "left")
            .select("question_id", F.coalesce(F.col("tags"), empty_tags()).alias("tags")))


def keep_known(predictions: DataFrame, known: DataFrame, col: str = "tags") -> DataFrame:
    """Predicted tags that are known, order kept; an emptied list stays as an empty list."""
    exploded = predictions.select("question_id", F.posexplode(col).alias("_pos", "tag"))
    kept = (exploded.join(known.select("tag"), "tag", "left_semi")
            .groupBy("question_id").agg(ordered_list("_pos", "tag").alias("_kept")))
    return (predictions.select("question_id").join(kept, "question_id", "left")
            .select("question_id", F.coalesce(F.col("_kept"), empty_tags()).alias(col)))


def candidate_labels(questions: DataFrame, tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """Distinct vocabulary words of every tagged question, labeled 1 when the word is a tag."""
    words = (tokens.select("question_id", F.col("token").alias("term")).distinct()
             .join(vocab.select("term"), "term", "left_semi"))
    tags = question_tags(questions).select("question_id", F.col("tag").alias("term"),
                                           F.lit(1).alias("_hit"))
    return (words.join(training(questions).select("question_id"), "question_id", "left_semi")
            .join(tags, ["question_id", "term"], "left")
            .select("question_id", "term", F.coalesce(F.col("_hit"), F.lit(0)).alias("label")))


def rank_band_sample(weights: DataFrame, low: int = 3, high: int = 3, min_terms: int = 10
                     ) -> DataFrame:
    """Lowest, middle and highest ranked terms of each document by ascending weight."""
    w = Window.partitionBy("question_id")
    ranked = weights.withColumn(
        "rank", (F.row_number().over(w.orderBy(F.asc(F.round("weight", 9)), F.asc("term"))) - 1).cast("int")
    ).withColumn("_n", F.count(F.lit(1)).over(w))
    r, n = F.col("rank"), F.col("_n")
    mid = F.floor(n / 2)
    keep = ((n <= min_terms) | (r < low) | (r >= n - high)
            | ((r >= mid - 1) & (r <= mid + 1)))
    return ranked.filter(keep).select("question_id", "term", "rank", "weight")


def approx_tag_popularity(questions: DataFrame, rsd: float = 0.01, top: int = 100) -> DataFrame:
    """HyperLogLog++ estimate of distinct questions per tag, and the top tags by estimate.

    The sketch per tag has a fixed size, so a tag carried by a third of all
    questions costs no more memory than a rare one.
    """
    est = question_tags(questions).groupBy("tag").agg(
        F.approx_count_distinct("question_id", rsd).alias("approx_questions"))
    best = (est.orderBy(F.desc("approx_questions"), F.asc("tag")).limit(top)
            .select("tag", F.lit(True).alias("is_top")))
    return (est.join(F.broadcast(best), "tag", "left")
            .select("tag", F.col("approx_questions").cast("long"),
                    F.coalesce(F.col("is_top"), F.lit(False)).alias("is_top")))


def backfill(primary: DataFrame, baseline: DataFrame, ids: DataFrame) -> DataFrame:
    """The primary list when present and non-empty, else the baseline's."""
    p = primary.select("question_id", F.col("tags").alias("_p"))
    b = baseline.select("question_id", F.col("tags").alias("_b"))
    j = ids.select("question_id").join(p, "question_id", "left").join(b, "question_id", "left")
    use_p = F.col("_p").isNotNull() & (F.size(F.col("_p")) > 0)
    return j.select("question_id",
                    F.when(use_p, F.col("_p")).otherwise(F.coalesce(F.col("_b"), empty_tags()))
                    .alias("tags"),
                    F.when(use_p, "primary").otherwise("baseline").alias("source"))
