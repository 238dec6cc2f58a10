"""Questions as bags of numbered words, one row each.

A bag holds a question's vocabulary words as arrays of numbers and counts, the
norms of its TF-IDF weights and the numbers of its tags.  Whatever concerns one
question is worked out from its row alone; only sums for each word, and the
short rows themselves, are ever shuffled.  Words are numbered in their own
order, so the smaller of two numbers is the smaller word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import split_tags
from quarry.operators.tagging import falling, top_k, training

FIELDS = ("both", "title", "body")
WEIGHTS = [f"tfidf_{field}" for field in FIELDS]


def question_bags(questions: DataFrame, tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """``(question_id, word, idf, title, body, norm_*, title_length, body_length, tags, copies)`` per question.

    ``terms`` holds ``(term, word, idf)``; the first four columns after the id are
    arrays over the words with an idf, and the lengths count all tokens.  ``tags`` is
    NULL without any tagged row; ``copies`` counts the tagged rows of the id.
    """
    # A token travels as one number in its question's list; the sign tells the field.
    numbers = tokens.join(terms.select(F.col("term").alias("token"), "word"), "token", "left").select(
        "question_id", (F.coalesce(F.col("word") + 1, F.lit(1 << 30)) * F.when(F.col("field") == "title", 1).otherwise(-1)).alias("_n"))
    lists = numbers.groupBy("question_id").agg(F.collect_list("_n").alias("_n"))
    counts = (lists.select("question_id", F.explode("_n").alias("_n"))
              .groupBy("question_id", (F.abs("_n") - 1).alias("word"))
              .agg(F.count_if(F.col("_n") > 0).cast("int").alias("title"), F.count_if(F.col("_n") < 0).cast("int").alias("body"))
              .join(terms.select("word", "idf"), "word", "left").withColumn("both", F.col("title") + F.col("body")))
    word = F.when(F.col("idf").isNotNull(), F.struct("word", "idf", "title", "body"))
    squares = {field: F.sum(F.col(field) * F.col("idf") * F.col(field) * F.col("idf")) for field in FIELDS}
    bags = counts.groupBy("question_id").agg(
        F.sort_array(F.collect_list(word)).alias("_words"), *(F.sqrt(total).alias(f"norm_{field}") for field, total in squares.items()),
        F.sum("title").alias("title_length"), F.sum("body").alias("body_length"))
    tags = (training(questions)
            .select("question_id", F.posexplode_outer(F.array_distinct(split_tags(F.col("tags")))).alias("_at", "term"))
            .join(terms.select("term", "word"), "term", "left").groupBy("question_id")
            .agg(F.collect_list("word").alias("tags"), F.count_if(F.coalesce("_at", F.lit(0)) == 0).alias("copies")))
    return bags.join(tags, "question_id", "full").select(
        "question_id", *(F.col(f"_words.{name}").alias(name) for name in ("word", "idf", "title", "body")),
        *(f"norm_{field}" for field in FIELDS), "title_length", "body_length", "tags", "copies")


def bag_weights(bags: DataFrame, *others: str) -> DataFrame:
    """``(question_id, word, tfidf_both, tfidf_title, tfidf_body)`` and the columns ``others`` for each word of each bag."""
    words = bags.select("question_id", *others, *(f"norm_{field}" for field in FIELDS),
                        F.inline(F.arrays_zip("word", "idf", "title", "body")))
    counts = {"both": F.col("title") + F.col("body"), "title": F.col("title"), "body": F.col("body")}
    return words.select("question_id", "word", *others, *(
        F.coalesce(F.try_divide(counts[field] * F.col("idf"), F.col(f"norm_{field}")), F.lit(0.0)).alias(f"tfidf_{field}")
        for field in FIELDS))


def term_tag_stats(bags: DataFrame, terms: DataFrame) -> DataFrame:
    """Per vocabulary term over tagged questions: tag uses, field occurrences, tag density.

    Density sums ``n_tags / tokens in that field`` over the term's
    occurrences, a measure of how tag-heavy the fields it appears in are.
    """
    tagged = bags.filter(F.col("tags").isNotNull())
    words = tagged.select("copies", *(F.try_divide(F.size("tags"), F.col("copies") * F.col(f"{field}_length")).alias(f"_{field}")
                                      for field in ("title", "body")), F.inline(F.arrays_zip("word", "title", "body")))
    occ = words.groupBy("word").agg(
        *(F.sum(F.col(field) * F.col("copies")).alias(f"{field}_occ") for field in ("title", "body")),
        *(F.sum(F.col(field) * F.col(f"_{field}")).alias(f"{field}_density") for field in ("title", "body")))
    uses = tagged.select(F.explode("tags").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("tag_uses"))
    return terms.select("term", "word").join(uses, "word", "left").join(occ, "word", "left").select(
        "term", *(F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in ("tag_uses", "title_occ", "body_occ")),
        *(F.coalesce(F.col(name), F.lit(0.0)).alias(name) for name in ("title_density", "body_density")))


def associated_tags(bags: DataFrame, column: str, k: int = 10, half: Column | None = None) -> DataFrame:
    """Per word, the ``k`` tags with the largest summed weight over tagged questions: ``(part, word, tag, weight, score)``.

    ``score`` rescales the kept weights to sum to 1.  Part ``all`` covers all of them.  With ``half``, a
    number 0 or 1 for each question, parts ``0`` and ``1`` cover one half each, from the same sums.
    """
    tagged = bags.filter(F.col("tags").isNotNull() & F.col("question_id").isNotNull())
    chosen = {"all": F.lit(True)} if half is None else {"0": half == 0, "1": half == 1}
    sums = (bag_weights(tagged, "tags").filter(F.col(column) > 0).withColumn("tag", F.explode("tags")).groupBy("word", "tag")
            .agg(*(F.sum(F.when(where, F.col(column))).alias(f"_{part}") for part, where in chosen.items())))
    parts = {part: F.col(f"_{part}") for part in chosen}
    if half is not None:
        parts["all"] = F.coalesce("_0", F.lit(0.0)) + F.coalesce("_1", F.lit(0.0))
    each = F.array(*(F.struct(F.lit(part).alias("part"), weight.alias("weight")) for part, weight in parts.items()))
    edges = sums.select("word", "tag", F.inline(each)).filter(F.col("weight").isNotNull())
    best = top_k(edges, ["part", "word"], [falling("weight"), F.asc("tag")], k).drop("rank")
    return best.withColumn("score", F.col("weight") / F.sum("weight").over(Window.partitionBy("part", "word")))


def tagged_totals(bags: DataFrame, column: str) -> DataFrame:
    """``(word, total)``: each word's summed weight over tagged questions."""
    tagged = bags.filter(F.col("tags").isNotNull() & F.col("question_id").isNotNull())
    return bag_weights(tagged).filter(F.col(column) > 0).groupBy("word").agg(F.sum(column).alias("total"))


def edge_lists(associated: DataFrame) -> DataFrame:
    """``(word, edges)``: each word's tags with their scores and places, best first."""
    placed = top_k(associated, ["word"], [falling("score"), F.asc("tag")], 1 << 30, "place")
    return placed.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("place", "tag", "score"))).alias("edges"))


def led_candidates(bags: DataFrame, edges: DataFrame, expand: bool = True, title_words: int = 3, title_tags: int = 5,
                   body_words: int = 10, body_tags: int = 3) -> DataFrame:
    """A question's words and the tags that its strongest words lead to: ``(question_id, word, tfidf_*, assoc_score)``.

    The top ``title_words`` title words bring their ``title_tags`` best tags, the top
    ``body_words`` body words their ``body_tags`` best ones; ties go to the smaller
    word.  Without ``expand`` only words are candidates.  ``assoc_score`` sums
    ``weight(w) * score(w -> candidate)`` over all words ``w`` of the question.
    Bags must be partitioned by question, so that nothing longer is shuffled.
    """
    def strong(column: str, k: int) -> Column:
        order = Window.partitionBy("question_id").orderBy(F.desc(F.col(column) > 0), falling(column), F.asc("word"))
        return (F.col(column) > 0) & (F.row_number().over(order) <= k)

    words = bag_weights(bags)
    if expand:
        words = words.withColumns({"_title": strong("tfidf_title", title_words), "_body": strong("tfidf_body", body_words)})
    else:
        words = words.withColumns({"_title": F.lit(False), "_body": F.lit(False)})

    def led(edge: Column) -> Column:
        picked = (F.col("_title") & (edge["place"] <= title_tags)) | (F.col("_body") & (edge["place"] <= body_tags))
        return F.struct(edge["tag"].alias("word"), *(F.lit(0.0).alias(name) for name in WEIGHTS),
                        (F.col("tfidf_both") * edge["score"]).alias("assoc_score"), picked.alias("_picked"))

    own = F.array(F.struct("word", *WEIGHTS, F.lit(0.0).alias("assoc_score"), F.lit(True).alias("_picked")))
    every = F.when(F.col("edges").isNull(), own).otherwise(F.concat(own, F.transform("edges", led)))
    return (words.join(edges, "word", "left").select("question_id", F.inline(every))
            .groupBy("question_id", "word")
            .agg(*(F.max(name).alias(name) for name in WEIGHTS), F.sum("assoc_score").alias("assoc_score"), F.max("_picked").alias("_picked"))
            .filter("_picked").drop("_picked"))
