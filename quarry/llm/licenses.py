"""Licences that a text is, or that its lines name, found by the digest of their canonical form.

The canonical form has lower case, no punctuation, no copyright statements and one
spelling for equivalent words.  A document's digest and those of its lines are
looked up among the digests of known licence texts and notices; nothing is
compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.license_texts import KNOWN_TEXTS
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

# Spellings that count as the same.
EQUIVALENT = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "merchantibility": "merchantability",
    "per cent": "percent",
    "copyright holder": "copyright owner",
    "https": "http",
    "v2": "version 2",
    "v3": "version 3",
}
# A copyright statement at the start of a line, up to the line's end or the licence's first words.  Lines on which a
# licence itself goes on with "copyright notice", "copyright holders" and so on are none.
COPYRIGHT_STATEMENT = (
    r"(?im)^[\s*#/;-]*(?:copyright\b(?!\s+(?:notice|holder|owner|law|licen[cs]e|statement|interest|treaty|act|right|and|or|in|to|on|for"
    r"|is)[a-z]*\b)|\(c\)|©|all rights reserved)[^\n]*?(?=$|\b(?:permission (?:is|to)|redistribution and|licensed under)\b)")


def canonical(text: Column) -> Column:
    """Words of ``text`` in one spelling, without copyright statements."""
    words = F.regexp_replace(F.regexp_replace(text, COPYRIGHT_STATEMENT, " "), r"[^\p{L}\p{N}]+", " ")
    words = F.concat(F.lit(" "), F.trim(F.lower(words)), F.lit(" "))
    for variant, spelling in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {spelling} "))
    return F.trim(words)


def known_digests(spark: SparkSession, texts: Sequence[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """``(digest, license)`` of the known texts, one row for each digest."""
    rows = spark.createDataFrame(list(texts), "license string, text string")
    return (rows.groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest"))
            .agg(F.min("license").alias("license")))


def licensed(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest, license, notices)`` for every row of ``docs``.

    ``license`` is the licence that the entire text is, ``notices`` are those
    that single lines state, sorted.  Repeated rows each have their own result.  Null texts have a null digest; neither they nor
    texts without letters and digits match anything.
    """
    text = F.col(text_col)
    whole = canonical(text)
    # The known digests are few, whatever the documents hold; other lines are left behind at once.
    few = F.lit([r["digest"] for r in known.select("digest").collect()])
    lines = F.transform(F.split(text, "\n"), lambda line: F.sha2(canonical(line), 256))
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                                   F.when(whole != "", F.sha2(whole, 256)).alias("digest"),
                                   F.array_intersect(lines, few).alias("lines")))
    lines = rows.select("id", "text_key", F.explode("lines").alias("digest"))
    notices = (lines.join(F.broadcast(known), "digest").groupBy("id", "text_key")
               .agg(F.sort_array(F.collect_set("license")).alias("notices")))
    notices = notices.select(F.col("id").alias("n_id"), F.col("text_key").alias("n_key"), "notices")
    same = F.col("id").eqNullSafe(F.col("n_id")) & (F.col("text_key") == F.col("n_key"))
    return (rows.drop("lines").join(known, "digest", "left").join(notices, same, "left")
            .select(F.col("id").alias(id_col), "digest", "license",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence of every document, and the licences that its lines name."""
    return licensed(read_table(spark, data_dir, "documents"), known_digests(spark))
