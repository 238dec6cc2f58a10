"""Vocabulary, bags of words and TF-IDF kept as long tables.

Text stays in ``(document, term, value)`` rows until a model needs vectors:
long tables join and aggregate with ordinary shuffles, and the document
frequency of every term is a single grouped count.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from quarry.functions.text import STOP_WORDS, essay_tokens, split_tags, strip_html, word_tokens
from quarry.operators.ranking import dense_index
from quarry.session import cut_lineage


def question_tokens(questions: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS,
                    fields: tuple[str, ...] = ("title", "body")) -> DataFrame:
    """One row per (question_id, field, position, token).

    Titles are tokenised as they are; bodies are cleaned of HTML first.
    """
    exprs = {"title": word_tokens(F.col("title"), stop_words),
             "body": word_tokens(strip_html(F.col("body")), stop_words)}
    parts = []
    for field in fields:
        parts.append(questions.select(
            "question_id", F.lit(field).alias("field"),
            F.posexplode(exprs[field]).alias("position", "token")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("position", F.col("position").cast("int"))


def vocabulary(questions: DataFrame, tokens: DataFrame, min_df: int = 10,
               max_share: float = 0.5) -> DataFrame:
    """Terms in at least ``min_df`` field documents and at most ``max_share`` of them.

    A title and a body are separate documents (``N = 2 x questions``).  Every
    tag of any question is added with its token df (0 if never a token).
    ``term_id`` ranks terms by df descending, then term; ``n_questions`` counts the
    questions that hold the term.
    """
    n_docs = questions.agg((2 * F.count(F.lit(1))).alias("_N"))
    # One list per question and field is all that is sent to a question; the rest is counted there.
    lists = tokens.groupBy("question_id").agg(
        *(F.collect_set(F.when(F.col("field") == field, F.col("token"))).alias(field) for field in ("title", "body")))
    held = (lists.select("question_id", F.explode(F.concat("title", "body")).alias("term"))
            .groupBy("question_id", "term").agg(F.count(F.lit(1)).alias("fields")))
    df = held.groupBy("term").agg(F.sum("fields").alias("df"), F.count(F.lit(1)).alias("n_questions"))
    tags = (questions.select(F.explode(split_tags(F.col("tags"))).alias("term"))
            .distinct().withColumn("is_tag", F.lit(True)))
    vocab = (df.join(tags, "term", "full").crossJoin(F.broadcast(n_docs))
             .filter(F.col("is_tag") | ((F.col("df") >= min_df) & (F.col("df") <= max_share * F.col("_N"))))
             .select("term", F.coalesce(F.col("df"), F.lit(0)).cast("long").alias("df"),
                     F.coalesce(F.col("is_tag"), F.lit(False)).alias("is_tag"), "n_questions"))
    ranked = dense_index(vocab, [F.desc("df"), F.asc("term")], "term_id")
    return ranked.select("term", F.col("term_id").cast("int"), "df", "is_tag", "n_questions")


def bag_of_words(tokens: DataFrame, vocab: DataFrame,
                 fields: tuple[str, ...] = ("title", "body")) -> DataFrame:
    """Occurrences of vocabulary terms per question over the chosen fields.

    Tokens are shuffled once, by question, and counted in sorted order, so that
    weights of a question's terms need neither another shuffle nor another sort.
    """
    t = tokens.filter(F.col("field").isin(*fields)).select(
        "question_id", F.col("token").alias("term"))
    same = Window.partitionBy("question_id", "term").orderBy("term")
    every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (t.join(vocab.select("term"), "term", "left_semi").repartition("question_id")
            .select("question_id", "term", F.count(F.lit(1)).over(every).alias("count"),
                    F.row_number().over(same).alias("_nth"))
            .filter("_nth = 1").drop("_nth"))


def tfidf_log2(counts: DataFrame, n_docs: DataFrame, doc: str = "question_id", df: DataFrame | None = None) -> DataFrame:
    """``count * log2(N / df)`` divided by the document's Euclidean norm.

    ``n_docs`` is a one-row table with column ``_N``; df counts the documents
    holding the term, and is taken from ``df`` ``(term, _df)`` where that is known.
    Zero weights (terms in every document) are dropped.
    The norm is a window over one document's terms.
    """
    if df is None:
        df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    raw = (counts.join(df, "term").crossJoin(F.broadcast(n_docs))
           .withColumn("_raw", F.col("count") * F.log2(F.col("_N") / F.col("_df")))
           .filter(F.col("_raw") != 0))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(doc)))
    return raw.select(doc, "term", (F.col("_raw") / norm).alias("weight"))


def split_repeated(docs: DataFrame, doc: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``doc`` no other row has, and all other rows.

    Only short hashes of the ids are shuffled.  Those that repeat are written, so
    that the joins know how few they are and texts can stay where they are read.
    Ids that only share a hash count as repeated, which callers must allow for.
    """
    key = F.xxhash64(doc)
    repeated = cut_lineage(docs.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
                           .filter("_n > 1").select("_key"))
    return tuple(docs.join(repeated, key == F.col("_key"), how) for how in ("left_anti", "left_semi"))


def term_counts(docs: DataFrame, doc: str, text: str) -> DataFrame:
    """``(doc, term, _tf)``: occurrences of each term in all texts of a document."""
    return (docs.select(doc, F.explode(essay_tokens(F.col(text))).alias("term"))
            .groupBy(doc, "term").agg(F.count(F.lit(1)).alias("_tf")))


def smooth_terms(docs: DataFrame, doc: str, text: str, min_df: int = 2, max_df_share: float = 0.95,
                 max_features: int = 5000, parts: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Retained terms with their ``idf = ln((1 + N) / (1 + df)) + 1``.

    Terms need ``df >= min_df`` and ``df / N <= max_df_share``; of those the
    ``max_features`` with the highest total count (ties by term) are kept,
    so the table is bounded by ``max_features`` rows.  ``parts`` are ``docs`` as
    :func:`split_repeated` gives them, if the caller has them.
    """
    n_docs = docs.agg(F.count(F.lit(1)).alias("_N"))
    single, repeated = parts or split_repeated(docs.select(doc, text), doc)
    # A single text's distinct terms count for df and all its tokens for the total, so only sums are shuffled.
    lists = single.select(essay_tokens(F.col(text)).alias("_all")).select(
        F.stack(F.lit(2), F.array_distinct("_all"), F.lit(1), F.lit(0), F.col("_all"), F.lit(0), F.lit(1))
        .alias("_terms", "_df", "_tot"))
    counts = lists.select(F.explode("_terms").alias("term"), "_df", "_tot").union(
        term_counts(repeated, doc, text).select("term", F.lit(1), "_tf"))
    stats = counts.groupBy("term").agg(F.sum("_df").alias("_df"), F.sum("_tot").alias("_tot"))
    keep = (stats.crossJoin(F.broadcast(n_docs))
            .filter((F.col("_df") >= min_df) & (F.col("_df") <= max_df_share * F.col("_N")))
            .orderBy(F.desc("_tot"), F.asc("term")).limit(max_features))
    return keep.select("term", "_df", "_N",
                       (F.log((1 + F.col("_N")) / (1 + F.col("_df"))) + 1).alias("idf"))


def smooth_vectors(docs: DataFrame, tokens: str, terms: list[Row], out: str) -> DataFrame:
    """Add ``out``: each row's smoothed TF-IDF as a sparse vector with one slot for each of ``terms``."""
    counts = CountVectorizerModel.from_vocabulary([t.term for t in terms], inputCol=tokens, outputCol="_tf").transform(docs)
    weighted = ElementwiseProduct(scalingVec=DenseVector([t.idf for t in terms]), inputCol="_tf", outputCol="_w").transform(counts)
    return Normalizer(p=2.0, inputCol="_w", outputCol=out).transform(weighted).drop("_tf", "_w")


def smooth_tfidf(docs: DataFrame, doc: str, text: str, min_df: int = 2,
                 max_df_share: float = 0.95, max_features: int = 5000) -> DataFrame:
    """Smoothed TF-IDF: ``tf (ln((1 + N) / (1 + df)) + 1)``, L2-normalised per document.

    The retained term list of :func:`smooth_terms` is bounded by
    ``max_features`` and sent to every task, which weighs each text where it is
    read.  Only texts that share their id are shuffled, to be counted together.
    """
    single, repeated = parts = split_repeated(docs.select(doc, text), doc)
    keep = cut_lineage(smooth_terms(docs, doc, text, min_df, max_df_share, max_features, parts)
                       .select("term", "idf", (F.row_number().over(Window.orderBy("term")) - 1).alias("_slot")))
    terms = keep.orderBy("_slot").collect()
    if not terms:
        return docs.select(doc, F.lit("").alias("term"), F.lit(0.0).alias("weight")).limit(0)
    tokens = single.select(doc, essay_tokens(F.col(text)).alias("_tokens"))
    vectors = smooth_vectors(tokens, "_tokens", terms, "_v").select(doc, F.unwrap_udt("_v").alias("_v"))
    weights = (vectors.select(doc, F.inline(F.arrays_zip(F.col("_v.indices").alias("_slot"), F.col("_v.values").alias("weight"))))
               .join(F.broadcast(keep), "_slot").select(doc, "term", "weight"))
    raw = (term_counts(repeated, doc, text).join(F.broadcast(keep), "term")
           .withColumn("_raw", F.col("_tf") * F.col("idf")))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(doc)))
    return (weights.union(raw.select(doc, "term", (F.col("_raw") / norm).alias("weight")))
            .filter(F.col("weight") > 0))


def tfidf_summary(docs: DataFrame, weights: DataFrame, doc: str) -> DataFrame:
    """Per document: retained terms and the sum of their weights (0 and 0 if none)."""
    agg = weights.groupBy(doc).agg(F.count(F.lit(1)).alias("n_terms"),
                                   F.sum("weight").alias("weight_sum"))
    out = docs.select(doc).join(agg, doc, "left")
    return out.select(doc, F.coalesce(F.col("n_terms"), F.lit(0)).cast("long").alias("n_terms"),
                      F.coalesce(F.col("weight_sum"), F.lit(0.0)).alias("weight_sum"))
