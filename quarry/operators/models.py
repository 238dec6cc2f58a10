"""Model fitting around MLlib, plus per-group least squares from grouped moments.

Per-group regressions never loop over groups on the driver: each group's
weighted normal equations ``X'WX`` and ``X'Wy`` are sums, so one grouped
aggregate (combined map-side, whatever the group sizes) reduces every group
to a single row, and a vectorised solve over those rows yields all
coefficient vectors at once.  Scoring is a join of the coefficient table and
a dot product in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ranking import dense_index
from quarry.session import cut_lineage


def assemble(rows: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Dense feature vector of the named numeric columns (NULL read as 0)."""
    filled = rows.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0))
                               for f in features})
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep") \
        .transform(filled)


def positive_probability(predictions: DataFrame, col: str = "probability") -> Column:
    """Probability of class 1 from an MLlib classifier's probability vector."""
    return vector_to_array(F.col(col))[1]


def grouped_wls(train: DataFrame, group: list[str], features: list[str], label: str,
                weight: str | None = None, ridge: float = 1e-6,
                prefix: str = "_b") -> DataFrame:
    """Weighted least squares per group with an intercept; one coefficient row per group.

    ``ridge`` adds ``ridge * trace / p`` to the diagonal (not the intercept)
    so that small or collinear groups still get a stable solution.
    """
    xs = [F.lit(1.0)] + [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    y = F.col(label).cast("double")
    p = len(xs)
    aggs = []
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(w * xs[i] * xs[j]).alias(f"_a{i}_{j}"))
        aggs.append(F.sum(w * xs[i] * y).alias(f"_c{i}"))
    moments = train.groupBy(*group).agg(*aggs)
    schema = T.StructType([f for f in moments.schema.fields if f.name in group]
                          + [T.StructField(f"{prefix}{i}", T.DoubleType()) for i in range(p)])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            n = len(pdf)
            a = np.zeros((n, p, p))
            for i in range(p):
                for j in range(i, p):
                    a[:, i, j] = a[:, j, i] = pdf[f"_a{i}_{j}"].to_numpy(dtype=float)
            c = np.stack([pdf[f"_c{i}"].to_numpy(dtype=float) for i in range(p)], axis=1)
            reg = ridge * np.trace(a, axis1=1, axis2=2) / p
            eye = np.eye(p)
            eye[0, 0] = 0.0
            sol = np.linalg.solve(a + reg[:, None, None] * eye + 1e-12 * np.eye(p), c[..., None])
            out = pdf[list(group)].copy()
            for i in range(p):
                out[f"{prefix}{i}"] = sol[:, i, 0]
            yield out

    return moments.mapInPandas(solve, schema)


def apply_wls(rows: DataFrame, coefs: DataFrame, group: list[str], features: list[str],
              out: str, prefix: str = "_b", how: str = "left") -> DataFrame:
    """Score rows with their group's coefficients; rows of groups without a model get NULL."""
    xs = [F.lit(1.0)] + [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]
    joined = rows.join(coefs, group, how)
    pred = sum(F.col(f"{prefix}{i}") * x for i, x in enumerate(xs))
    return joined.withColumn(out, pred).drop(*[f"{prefix}{i}" for i in range(len(xs))])


def rank_one_factors(rows: DataFrame, left: str, right: str, value: str, weight: str,
                     rounds: int = 8) -> tuple[DataFrame, DataFrame]:
    """``(left, u)`` and ``(right, v)`` whose products come nearest ``value`` in weighted squares.

    Rows are summed per pair first.  Each round solves one side exactly while
    the other is held, so the error never grows.
    """
    w = F.col(weight)
    pairs = cut_lineage(rows.groupBy(left, right).agg(F.sum(w).alias("_w"), F.sum(w * F.col(value)).alias("_wy")))

    def solved(given: DataFrame, known: str, wanted: str, factor: str, out: str) -> DataFrame:
        size = F.sum(F.col("_w") * F.col(factor) * F.col(factor))
        fit = F.coalesce(F.try_divide(F.sum(F.col("_wy") * F.col(factor)), size), F.lit(0.0))
        return cut_lineage(pairs.join(given, known).groupBy(wanted).agg(fit.alias(out)))

    # Unequal first values, since equal ones would hide factors that cancel out.
    u = pairs.select(left).distinct().withColumn("u", 0.5 + F.pmod(F.xxhash64(left), F.lit(1000)) / 1000)
    for _ in range(rounds):
        v = solved(u, left, right, "u", "v")
        u = solved(v, right, left, "v", "u")
    return u, v


def low_rank_scores(ratings: DataFrame, left: str, right: str, rating: str, out: str = "score", rank: int = 16,
                    rounds: int = 10, ridge: float = 1e-3, rows_in_block: int = 200_000) -> DataFrame:
    """``ratings`` with ``out``: the product of two vectors of length ``rank``, one of ``left`` and one of ``right``.

    The vectors are fitted to all ratings by alternating least squares.  Both keys
    get dense numbers first, since the solver takes integers only.  In every round a
    vector is sent to each block of the other side that needs it, so each side's number
    of blocks follows its own keys: many questions don't split a short vocabulary.
    """
    numbered = ratings
    for key in (left, right):
        index = cut_lineage(dense_index(ratings.select(key).distinct(), [F.col(key)], f"_n_{key}"))
        numbered = numbered.join(index, key)
    numbered = cut_lineage(numbered.withColumns({f"_n_{key}": F.col(f"_n_{key}").cast("int") for key in (left, right)}))
    last = numbered.agg(F.max(f"_n_{left}"), F.max(f"_n_{right}")).first()
    if last[0] is None:
        return ratings.withColumn(out, F.lit(0.0))
    left_blocks, right_blocks = (10 + n // rows_in_block for n in last)
    model = ALS(userCol=f"_n_{left}", itemCol=f"_n_{right}", ratingCol=rating, rank=rank, maxIter=rounds, regParam=ridge,
                numUserBlocks=left_blocks, numItemBlocks=right_blocks, seed=7).fit(numbered)
    users = model.userFactors.select(F.col("id").alias(f"_n_{left}"), F.col("features").alias("_left_factors"))
    items = model.itemFactors.select(F.col("id").alias(f"_n_{right}"), F.col("features").alias("_right_factors"))
    product = F.aggregate(F.zip_with("_left_factors", "_right_factors", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, b: a + b)
    return (numbered.join(users, f"_n_{left}").join(items, f"_n_{right}").withColumn(out, product)
            .select(*ratings.columns, out))
