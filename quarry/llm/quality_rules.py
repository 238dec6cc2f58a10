"""Quality rules whose cutoffs are chosen under a limit on false rejections.

Every rule rejects a document when one measured ratio lies beyond a cutoff.
Labelled documents serve as holdout: within each stratum (a language) the
cutoffs are tightened in a fixed order, rule by rule, from the loosest to the
strictest.  A step passes when an exact binomial test shows that all rules
together, with the cutoffs reached so far, reject at most ``risk`` of the good
documents.  As long as steps pass, no correction is due within a stratum; the
level is only divided by the number of strata (Bonferroni).

A step that fails ends its rule.  The next rules go on at a small share of the
level, divided by the number of places where a failure can occur, so that the
limit holds for whatever is chosen.  A stratum with too few labels to prove
anything keeps all its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import SPACED, Texts, mix, sliced
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

WINDOW = 5
RISK = 0.02
LEVEL = 0.05
# Share of the level that is set aside for going on after a failed step.
SET_ASIDE = 0.001

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Cutoffs of each rule, loosest first.  A rule rejects values above its cutoff.
CUTOFFS = {
    "symbols_per_word": [3.0, 2.5, 2.0, 1.5, 1.2, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    "chars_per_word": [30.0, 25.0, 20.0, 17.0, 15.0, 14.0, 13.0, 12.0, 11.0, 10.0],
    "words_per_char": [1.0, 0.8, 0.6, 0.5, 0.45, 0.4, 0.35, 0.3],
    "repeated_lines_per_word": [0.5, 0.3, 0.2, 0.15, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01],
    "repeated_words": [0.2, 0.18, 0.16, 0.14, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02],
}


def per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often ``mask`` is true in each text."""
    return np.diff(np.r_[0, np.cumsum(mask)][offsets])


def measure(texts: pa.Array) -> Iterator[np.ndarray]:
    """``COUNTS`` of each text, as rows, one array for each slice."""
    for _, data, offsets in sliced(texts):
        t = Texts(data, offsets, SPACED, fold_case=False)
        starts_char = (data & 0xC0) != 0x80
        out = [t.counts, per_text(SPACED[data] & starts_char, offsets), per_text(_SYMBOL[data], offsets)]

        breaks = np.flatnonzero(data == 10)
        starts = np.union1d(offsets[:-1], breaks + 1)
        starts = starts[starts < len(data)]
        ends = np.r_[starts[1:], len(data)][:len(starts)]
        ends = ends - (data[ends - 1] == 10) if len(ends) else ends
        words = np.searchsorted(t.starts, ends) > np.searchsorted(t.starts, starts)
        starts, ends = starts[words], ends[words]
        owners = np.searchsorted(offsets, starts, "right") - 1
        lines = mix(t.span_hashes(starts, ends) + owners.astype(np.uint64))
        _, first = np.unique(lines, return_index=True)
        out.append(np.bincount(owners, minlength=t.n) - np.bincount(owners[first], minlength=t.n))

        first, grams = t.windows(WINDOW)
        owners = t.owners
        order = np.argsort(key := mix(grams + owners[first].astype(np.uint64)), kind="stable")
        key = key[order]
        same = key[1:] == key[:-1]
        repeated = first[order[np.r_[same, False] | np.r_[False, same]]] if len(key) else first
        cover = np.zeros(len(owners) + WINDOW + 1, np.int64)
        cover[repeated] += 1
        cover[repeated + WINDOW] -= 1
        out.append(np.bincount(owners[np.cumsum(cover)[:len(owners)] > 0], minlength=t.n))
        yield np.stack(out, axis=1).astype(np.int64)


def measured(docs: DataFrame, stratum: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, stratum)`` and ``COUNTS`` for every row; a null text counts as empty."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.concatenate([np.empty((0, len(COUNTS)), np.int64), *measure(batch.column(2))])
            yield pa.record_batch([batch.column(0), batch.column(1), *map(pa.array, counts.T)],
                                  ["id", "stratum", *COUNTS])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, F.coalesce(F.col(stratum).cast("string"), F.lit("")), text_col)
            .mapInArrow(rows, f"id {kind}, stratum string, " + ", ".join(f"{c} long" for c in COUNTS)))


def rule_values() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "chars_per_word": F.col("word_chars") / words,
        "words_per_char": F.col("n_words") / chars,
        "repeated_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_words": F.col("n_repeat_words") / words,
    }


def surely_within(rejected: int, total: int, risk: float, level: float) -> bool:
    """Whether ``rejected`` of ``total`` proves a true rate of at most ``risk``: P(Bin(total, risk) <= rejected) <= level."""
    if not total or rejected > risk * total:
        return False
    terms = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
             + k * math.log(risk) + (total - k) * math.log1p(-risk) for k in range(rejected + 1)]
    top = max(terms)
    return top + math.log(sum(math.exp(x - top) for x in terms)) <= math.log(level)


def tightest_cutoffs(counts: np.ndarray, first: np.ndarray, risk: float, level: float) -> list[float | None]:
    """A cutoff per rule, or None, for one stratum.

    ``counts`` good documents each are rejected by rule ``k`` from its cutoff number ``first[:, k]`` on.
    """
    total, rejected = int(counts.sum()), np.zeros(len(counts), bool)
    steps = sum(map(len, CUTOFFS.values()))
    level *= 1 - SET_ASIDE
    chosen: list[float | None] = []
    for rule, cuts in enumerate(CUTOFFS.values()):
        best, reached = None, rejected
        for k, cut in enumerate(cuts):
            beyond = rejected | (first[:, rule] <= k)
            if not surely_within(int(counts[beyond].sum()), total, risk, level):
                level *= SET_ASIDE / steps
                break
            best, reached = cut, beyond
        rejected = reached
        chosen.append(best)
    return chosen


def risk_controlled_cutoffs(holdout: DataFrame, risk: float = RISK, level: float = LEVEL) -> DataFrame:
    """``stratum``, ``n_good`` and a cutoff per rule from measured ``holdout`` rows, all of them good.

    The limit ``risk`` holds for all rules of a stratum together.  A null
    cutoff means that the rule may reject nothing there.
    """
    # Documents that the same cutoffs reject are one row; their number doesn't grow with the holdout.
    first = [sum((value <= cut).cast("int") for cut in CUTOFFS[rule]).alias(rule) for rule, value in rule_values().items()]
    alike = holdout.select("stratum", *first).groupBy("stratum", *CUTOFFS).agg(F.count(F.lit(1)).alias("n_good"))
    n_strata = max(1, holdout.select("stratum").distinct().count())

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        chosen = tightest_cutoffs(frame["n_good"].to_numpy(), frame[list(CUTOFFS)].to_numpy(), risk, level / n_strata)
        return pd.DataFrame({"stratum": frame["stratum"].iloc[:1], "n_good": frame["n_good"].sum(),
                             **{rule: pd.Series([cut], frame.index[:1], "float64") for rule, cut in zip(CUTOFFS, chosen)}})

    return alike.groupBy("stratum").applyInPandas(
        choose, "stratum string, n_good long, " + ", ".join(f"{r} double" for r in CUTOFFS))


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK,
           level: float = LEVEL, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    ``labels`` has ``id_col`` and ``quality``; 1 marks a good document.
    ``base_failed``: under ten words, or over a fifth of the words stand in
    repeated five-word windows.  ``kept`` is false for those and for documents
    beyond a cutoff of their stratum.  ``rejected_by`` lists such rules.  A
    document labelled both ways or without a quality isn't used as holdout.
    """
    rows = cut_lineage(measured(docs, stratum, id_col, text_col).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))
    good = (labels.select(F.col(id_col).alias("id"), "quality").filter("id is not null and quality is not null")
            .groupBy("id").agg(F.min("quality").alias("quality")).filter("quality = 1"))
    cutoffs = risk_controlled_cutoffs(rows.filter("not base_failed").join(good, "id", "left_semi"), risk, level)
    limits = cutoffs.select("stratum", *(F.col(r).alias(f"most_{r}") for r in CUTOFFS))
    beyond = F.array_compact(F.array(*(F.when(value > F.col(f"most_{rule}"), F.lit(rule))
                                       for rule, value in rule_values().items())))
    return (rows.join(limits, "stratum", "left").withColumn("rejected_by", beyond)
            .select(F.col("id").alias(id_col), *COUNTS, "base_failed",
                    (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"),
                    "stratum", "rejected_by"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document, with cutoffs fitted per language on the labelled ones."""
    return judged(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
