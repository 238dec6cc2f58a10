"""Prepares ``documents`` for training: languages, near-copies, benchmark passages, personal data, source mix.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
one before has kept, and is written and read again before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, jaccard_join, language_id, pseudonyms, source_mix
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language can't be told; the others keep their columns."""
    learned = language_id.sample_dictionaries(docs)
    return language_id.identified(docs, learned).filter("accepted").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles overlap by 0.8 or more."""
    return jaccard_join.first_of_group(docs).select(*COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    return decontamination.without_matches(docs, read_table(spark, data_dir, "benchmark")).select(*COLUMNS)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts pseudonyms for personal data and counts the characters anew."""
    changed = pseudonyms.pseudonymised(docs, pseudonyms.pseudonym_key(spark))
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or drops documents so that every source supplies its share of words; ``copy`` counts from 1."""
    return source_mix.repeated(docs).select(*COLUMNS, "copy")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed training documents."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
