"""Evaluation: weighted errors, ROC AUC and mean F1, all as aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import sum_before


def weighted_mae(rows: DataFrame, actual: str, predicted: str, weight: str | None = None,
                 by: list[str] | None = None, out: str = "wmae") -> DataFrame:
    """``sum(w |actual - predicted|) / sum(w)``; weight 1 per row when none is given."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    err = F.abs(F.col(actual) - F.col(predicted))
    aggs = [(F.sum(w * err) / F.sum(w)).alias(out), F.count(F.lit(1)).alias("n_rows")]
    return rows.groupBy(*(by or [])).agg(*aggs)


def roc_auc(scored: DataFrame, score: str | Column, label: str,
            by: list[str] | None = None, out: str = "auc") -> DataFrame:
    """Area under the ROC curve per group, ties counting one half.

    Rows are first reduced to one row per (group, score) with positive and
    negative counts.  Without groups the running count of negatives is
    distributed; otherwise an ordered window runs over each group's scores.
    Groups without both classes are left out.  Also returns ``n`` rows.
    """
    by = by or []
    s = F.col(score) if isinstance(score, str) else score
    counts = (scored.filter(F.col(label).isNotNull())
              .groupBy(*by, s.alias("_s"))
              .agg(F.sum(F.col(label).cast("long")).alias("_pos"),
                   F.sum((1 - F.col(label)).cast("long")).alias("_neg")))
    if by:
        w = Window.partitionBy(*by).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    else:
        counts = sum_before(counts, [F.col("_s")], "_neg", "_below")
    agg = counts.groupBy(*by).agg(
        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_u"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_q"))
    return (agg.filter((F.col("_p") > 0) & (F.col("_q") > 0))
            .select(*by, (F.col("_u") / (F.col("_p") * F.col("_q"))).alias(out),
                    (F.col("_p") + F.col("_q")).cast("long").alias("n")))


def f1_column(predicted: Column, gold: Column) -> Column:
    """``2 |P and G| / (|P| + |G|)``; 0 without overlap or without any tags."""
    hit = F.size(F.array_intersect(predicted, gold))
    denom = F.size(predicted) + F.size(gold)
    return F.when(hit > 0, 2.0 * hit / denom).otherwise(F.lit(0.0))


def mean_f1(predictions: DataFrame, gold: DataFrame, key: str, pred_col: str = "tags",
            gold_col: str = "gold", top: int = 5) -> DataFrame:
    """Mean F1 of the first ``top`` predicted tags against the gold tags.

    One row per gold key is scored; a key without a prediction scores 0.
    """
    p = predictions.select(key, F.slice(F.col(pred_col), 1, top).alias("_p"))
    joined = gold.select(key, F.array_distinct(F.col(gold_col)).alias("_g")).join(p, key, "left")
    f1 = f1_column(F.coalesce(F.col("_p"), F.array().cast("array<string>")), F.col("_g"))
    return joined.agg(F.avg(f1).alias("mean_f1"), F.count(F.lit(1)).alias("n"))


def regression_errors(rows: DataFrame, actual: str, predicted: str, weight: str,
                      by: str) -> DataFrame:
    """Weighted MAE, MAE and MSE overall (``by`` NULL) and per ``by`` value, in one rollup."""
    w = F.col(weight).cast("double")
    err = F.col(actual) - F.col(predicted)
    return rows.rollup(by).agg(
        (F.sum(w * F.abs(err)) / F.sum(w)).alias("wmae"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.count(F.lit(1)).alias("n_rows"))
