"""Feature-subset stacking: past-only scores of many feature subsets feed one boosted model.

Seven feature blocks give 33 distinct subsets (the 7 prefixes of the block
order, the 7 single blocks and the 21 pairs).  Each subset's score of a
proposal comes from a ridge linear-probability model trained only on labeled
proposals of earlier quarters, so no score sees its own quarter's labels.

Fitting 33 subsets for every quarter would be hundreds of separate model
fits; instead every quarter's normal equations ``X'X`` and ``X'y`` over all
feature columns are summed in one distributed pass (partial sums per
partition with numpy, then a grouped sum in Spark).  Any subset's model for
any quarter is a small solve over a slice of the cumulative sums of earlier
quarters.  The sums have ``quarters x features^2`` entries, fixed by the
design and not by the number of rows; the fitted coefficients join back to
the rows on the quarter as a broadcast table of the same bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import models
from quarry.plans.propensity_models import (_period_order, block_columns, boosted_estimator,
                                            feature_blocks, is_train, period_column)
from quarry.plans.propensity import labeled_proposals
from quarry.session import cut_lineage

STACK_BLOCKS = ["history", "activity", "rollup", "lengths", "price", "ordinal", "flags"]


def block_subsets(blocks: list[str]) -> list[tuple[str, ...]]:
    """Prefixes, singles and pairs of ``blocks``, each once, in that order."""
    out: list[tuple[str, ...]] = []
    for s in ([tuple(blocks[:i]) for i in range(1, len(blocks) + 1)]
              + [(b,) for b in blocks] + list(combinations(blocks, 2))):
        if s not in out:
            out.append(s)
    return out


def _partial_moments(features: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[str, list[np.ndarray]] = {}
        for pdf in batches:
            for period, g in pdf.groupby("period"):
                x = np.column_stack([np.ones(len(g)), g[features].to_numpy(dtype=float)])
                y = g["label"].to_numpy(dtype=float)
                part = [x.T @ x, x.T @ y]
                if period in acc:
                    acc[period][0] += part[0]
                    acc[period][1] += part[1]
                else:
                    acc[period] = part
        for period, (gram, xy) in acc.items():
            yield pd.DataFrame({"period": [period], "m": [np.concatenate(
                [gram.ravel(), xy]).tolist()]})
    return run


def period_moments(table: DataFrame, features: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """``{period: (X'X, X'y)}`` over labeled rows, with an intercept column first."""
    d = len(features) + 1
    labeled = table.filter(F.col("label").isNotNull()).select(
        "period", F.col("label").cast("double").alias("label"), *features)
    partial = labeled.mapInPandas(_partial_moments(features),
                                  "period string, m array<double>")
    summed = (partial.select("period", F.posexplode("m").alias("pos", "v"))
              .groupBy("period", "pos").agg(F.sum("v").alias("v")))
    out: dict[str, np.ndarray] = {}
    for r in summed.collect():
        out.setdefault(r.period, np.zeros(d * d + d))[r.pos] = r.v
    return {p: (m[:d * d].reshape(d, d), m[d * d:]) for p, m in out.items()}


def ridge_from_moments(gram: np.ndarray, xy: np.ndarray, cols: list[int], reg: float
                       ) -> tuple[float, np.ndarray] | None:
    """Intercept and coefficients of a ridge fit on standardised ``cols``; None without data.

    ``gram`` and ``xy`` carry an intercept column at 0; ``cols`` index the
    features (from 1).  Constant columns get coefficient 0.
    """
    n = gram[0, 0]
    pos = xy[0]
    if n <= 0 or pos <= 0:
        return None
    mu = gram[0, 1:] / n
    cov = gram[1:, 1:] / n - np.outer(mu, mu)
    ybar = pos / n
    cxy = xy[1:] / n - mu * ybar
    idx = [c - 1 for c in cols]
    sd = np.sqrt(np.clip(np.diag(cov)[idx], 0.0, None))
    live = sd > 1e-12
    coef = np.zeros(len(mu))
    if live.any():
        keep = [i for i, ok in zip(idx, live) if ok]
        s = sd[live]
        a = cov[np.ix_(keep, keep)] / np.outer(s, s) + reg * np.eye(len(keep))
        wz = np.linalg.solve(a, cxy[keep] / s)
        coef[keep] = wz / s
    return float(ybar - mu @ coef), coef


def past_only_subset_scores(table: DataFrame, features: list[str],
                            subsets: list[list[int]], reg: float = 1.0) -> DataFrame:
    """``(proposal_id, period, scores)``: per subset, the past-only ridge score clipped to [0, 1].

    A subset scores -1 in a period whose earlier labeled rows are empty or
    hold no positive label.
    """
    spark = table.sparkSession
    table = table.withColumn("period", period_column())
    moments = period_moments(table, features)
    periods = sorted((r.period for r in table.select("period").distinct().collect()),
                     key=_period_order)
    d = len(features) + 1
    rows = []
    for period in periods:
        earlier = [q for q in moments if _period_order(q) < _period_order(period)]
        gram = sum((moments[q][0] for q in earlier), np.zeros((d, d)))
        xy = sum((moments[q][1] for q in earlier), np.zeros(d))
        intercepts, coefs = [], []
        for cols in subsets:
            fit = ridge_from_moments(gram, xy, cols, reg)
            if fit is None:
                intercepts.append(None)
                coefs.append([0.0] * len(features))
            else:
                intercepts.append(fit[0])
                coefs.append(fit[1].tolist())
        rows.append((period, intercepts, coefs))
    schema = T.StructType([T.StructField("period", T.StringType()),
                           T.StructField("intercepts", T.ArrayType(T.DoubleType())),
                           T.StructField("coefs", T.ArrayType(T.ArrayType(T.DoubleType())))])
    fitted = spark.createDataFrame(rows, schema)
    x = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features])
    joined = table.select("proposal_id", "period", x.alias("_x")).join(
        F.broadcast(fitted), "period")

    def score(s):
        b = F.element_at("intercepts", s + 1)
        dot = F.aggregate(F.zip_with(F.element_at("coefs", s + 1), F.col("_x"),
                                     lambda c, v: c * v), F.lit(0.0), lambda acc, t: acc + t)
        return F.when(b.isNull(), F.lit(-1.0)).otherwise(
            F.least(F.lit(1.0), F.greatest(F.lit(0.0), b + dot)))

    scores = F.transform(F.sequence(F.lit(0), F.lit(len(subsets) - 1)), score)
    return joined.select("proposal_id", "period", scores.alias("scores"))


def feature_subset_stacking(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """Final boosted score of every proposal from the 33 past-only subset scores.

    Returns ``proposal_id``, its quarter, the subset scores in subset order
    and the final ``score``, trained on labeled proposals posted before 2014.
    """
    blocks = feature_blocks(spark, data_dir)
    cols = block_columns(blocks)
    base = labeled_proposals(spark, data_dir, [])
    table = base
    for name in STACK_BLOCKS:
        table = table.join(blocks[name], "proposal_id", "left")
    features = [c for n in STACK_BLOCKS for c in cols[n]]
    table = cut_lineage(table.withColumns(
        {f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features}))
    position = {f: i + 1 for i, f in enumerate(features)}
    subsets = [[position[c] for b in s for c in cols[b]] for s in block_subsets(STACK_BLOCKS)]
    stacked = past_only_subset_scores(table, features, subsets)
    rows = cut_lineage(table.select("proposal_id", "date_posted", "label")
                       .join(stacked, "proposal_id"))
    wide = rows.withColumn("features", array_to_vector("scores"))
    train = wide.filter(is_train()).withColumn("label", F.col("label").cast("double"))
    model = boosted_estimator(rounds).fit(train)
    pred = model.transform(wide)
    return pred.select("proposal_id", "period", "scores",
                       models.positive_probability(pred).alias("score"))
