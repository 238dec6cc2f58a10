"""How the words of each source differ from those of the other sources in its language.

Smoothed word shares are whole billionths, so all sums are exact.  For each pair
of sources the differences are summed over all frequent words.  For each source
the words that it overuses most are listed.  A word can only be among the first
``k`` of those if fewer than ``k`` others beat it in every respect: more uses in
the source, fewer in the language, and an earlier place in the alphabet.  Each
partition keeps the words for which that may hold (its skyband), and only those
of all partitions together are ranked by their exact difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.groups import runs, together
from quarry.llm.words import Texts, sliced
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

MIN_DOCS = 30
TOP_TERMS = 50
SMOOTHING = 5
# Terms of a language that one task compares across all its sources, and cells it holds at once.
TERMS_IN_CHUNK = 1024
CELLS = 1 << 21
SKYBAND_STEP = 256

# Words of ASCII letters and of anything beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, uses, docs)`` of ``docs`` (``lang``, ``source``, ``text``, none of them null)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in sliced(batch.column(2)):
                words = Texts(data, offsets, LETTERS)
                if not len(words.starts):
                    continue
                lang, source = (batch.column(k).slice(first, words.n).dictionary_encode() for k in (0, 1))
                n_sources = len(source.dictionary)
                n_groups = len(lang.dictionary) * n_sources
                group = lang.indices.to_numpy().astype(np.int64) * n_sources + source.indices.to_numpy()
                _, at, term = np.unique(words.hashes, return_index=True, return_inverse=True)
                owner = words.owners
                keys, uses = np.unique(term * n_groups + group[owner], return_counts=True)
                held = np.unique(term * words.n + owner)
                _, in_docs = np.unique(held // words.n * n_groups + group[held % words.n], return_counts=True)
                raw = data.tobytes()
                spelled = np.array([raw[a:b].lower() for a, b in zip(words.starts[at], words.ends[at])], object)
                yield pa.record_batch([
                    lang.dictionary.take(pa.array(keys % n_groups // n_sources)), source.dictionary.take(pa.array(keys % n_sources)),
                    pa.array(spelled[keys // n_groups], pa.binary()).cast(pa.string()), pa.array(uses), pa.array(in_docs)],
                    ["lang", "source", "term", "uses", "docs"])

    return (docs.select("lang", "source", "text")
            .mapInArrow(count, "lang string, source string, term string, uses long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))


def share(uses: str, total: str, terms: str = "terms") -> Column:
    """Smoothed share of ``uses`` in ``total``, in whole billionths and at least 1."""
    return 1 + F.expr(f"(1000000000BD * ({uses} + {SMOOTHING})) div ({total} + {SMOOTHING} * {terms})")


def skyband(below: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """Positions of rows that fewer than ``k`` earlier rows equal or undercut in both columns.

    Rows that are left out needn't be counted: whatever beats one of them
    ``k`` times beats all that it would beat.
    """
    kept = np.empty(0, np.int64)
    for start in range(0, len(below), SKYBAND_STEP):
        rows = np.arange(start, min(start + SKYBAND_STEP, len(below)))
        others = np.r_[kept, rows]
        beaten = ((below[others] <= below[rows, None]) & (name[others] <= name[rows, None])
                  & (others < rows[:, None])).sum(axis=1)
        kept = np.r_[kept, rows[beaten < k]]
    return kept


def leading_terms(terms: DataFrame, k: int) -> DataFrame:
    """Rows of ``terms`` that can be among the ``k`` most overused of their source."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in runs(batches, ["lang", "source"]):
            name = pc.rank(rows["term"].combine_chunks(), "ascending", tiebreaker="dense").to_numpy()
            chosen = skyband(rows["lang_uses"].to_numpy(), name, k)
            yield from rows.take(pa.array(chosen)).combine_chunks().to_batches()

    # A group's rows of one partition follow one another, most used first.
    ordered = (terms.select("lang", "source", "term", "uses", "lang_uses")
               .sortWithinPartitions("lang", "source", F.desc("uses"), "lang_uses", "term"))
    return ordered.mapInArrow(keep, ordered.schema)


def overused_terms(terms: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """``(lang, source, item, value, rank)``: each source's ``k`` terms whose share exceeds the language's most."""
    value = share("uses", "total") - share("lang_uses", "lang_total")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (leading_terms(terms, k).join(groups, ["lang", "source"])
            .select("lang", "source", F.col("term").alias("item"), value.alias("value")).filter("value > 0")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value, rank)``: summed differences in share for every two sources of a language.

    The terms of a language are dealt into chunks.  A task holds one chunk's
    shares in all sources and passes on one sum for each pair.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang, _), rows in runs(batches, ["lang", "chunk"]):
            base = rows.filter(pc.is_null(rows["term"]))
            names = base["source"].combine_chunks()
            used = rows.filter(pc.is_valid(rows["term"]))
            column = pc.index_in(used["source"].combine_chunks(), names).to_numpy()
            _, row = np.unique(used["term"].to_numpy(), return_inverse=True)
            order = np.argsort(row, kind="stable")
            row, column, value = row[order], column[order], used["share"].to_numpy()[order]
            n_terms, n = int(row[-1]) + 1 if len(row) else 0, len(names)
            total, step = np.zeros((n, n), np.int64), max(1, CELLS // n)
            for low in range(0, n_terms, step):
                a, b = np.searchsorted(row, [low, low + step])
                shares = np.tile(base["share"].to_numpy(), (min(step, n_terms - low), 1))
                shares[row[a:b] - low, column[a:b]] = value[a:b]
                for k in range(n):
                    total[k] += np.abs(shares - shares[:, k:k + 1]).sum(axis=0)
            for k in range(n):
                others = np.flatnonzero(np.arange(n) != k)
                yield pa.record_batch([pa.array([lang] * (n - 1), pa.string()), pa.array([names[k].as_py()] * (n - 1), pa.string()),
                                       names.take(pa.array(others)), pa.array(total[k][others])], ["lang", "source", "item", "value"])

    chunks = F.greatest(F.ceil(F.col("terms") / TERMS_IN_CHUNK), F.lit(1)).cast("int")
    absent = groups.filter("terms > 0").select(
        "lang", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"), F.lit(None).cast("long").alias("term"), "source",
        share("0", "total").alias("share"))
    alone = groups.filter("terms = 0").select("lang", F.lit(0).alias("chunk"), F.lit(None).cast("long").alias("term"), "source",
                                              F.lit(0).cast("long").alias("share"))
    present = terms.join(groups, ["lang", "source"]).select(
        "lang", F.pmod("term_key", chunks).cast("int").alias("chunk"), F.col("term_key").alias("term"), "source",
        share("uses", "total").alias("share"))
    sums = (together(absent.unionByName(alone).unionByName(present), "lang", "chunk")
            .mapInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    far = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return sums.withColumn("rank", F.row_number().over(far))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language in ``docs``.

    ``pair`` rows give the distance to each other source of the language,
    ``term`` rows the ``top`` terms that the source overuses most.  Terms need
    ``min_docs`` documents of the language.  Null texts, languages and sources
    count as empty strings, repeated rows as documents of their own.  A
    source without terms still has its distances, and those of a language without
    frequent terms are 0.  An empty table gives no rows.
    """
    known = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = cut_lineage(term_counts(known))
    frequent = (counts.groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs"))
                .filter(F.col("docs") >= min_docs).drop("docs"))
    terms = cut_lineage(counts.drop("docs").join(frequent, ["lang", "term"])
                        .withColumn("term_key", F.xxhash64("term")))
    totals = terms.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    langs = frequent.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_uses").alias("lang_total"))
    zero = {"total": 0, "terms": 0, "lang_total": 0}
    groups = cut_lineage(known.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                         .join(langs, "lang", "left").fillna(zero))
    parts = [("pair", source_distances(terms, groups)), ("term", overused_terms(terms, groups, top))]
    pair, term = (rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank") for name, rows in parts)
    return pair.unionByName(term)


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ in their words."""
    return source_divergence(read_table(spark, data_dir, "documents"))
