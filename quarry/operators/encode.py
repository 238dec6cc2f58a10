"""Categorical and numeric encodings.

Fitted encodings (first-appearance codes, frequency codes, target means,
z-score bins) aggregate once, keep the statistics in a small table and join
it back; a NULL value is matched with null-safe equality so it can carry its
own code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import dense_index, exact_median


def _null_safe_join(rows: DataFrame, column: str, table: DataFrame,
                    how: str = "left") -> DataFrame:
    t = table.withColumnRenamed(column, "_ek")
    return rows.join(t, rows[column].eqNullSafe(t["_ek"]), how).drop("_ek")


def category_index(rows: DataFrame, column: str, order: list[str],
                   out: str = "code") -> DataFrame:
    """Codes 0, 1, 2, ... in order of first appearance along ``order``.

    NULL is one value like any other.  The first appearance of every value is
    found with one aggregate; only the distinct values are ranked.
    """
    first = rows.groupBy(column).agg(F.min(F.struct(*order)).alias("_first"))
    coded = dense_index(first, [F.col("_first"), F.col(column)], "_code")
    coded = coded.select(column, F.col("_code").cast("int").alias(out))
    return _null_safe_join(rows, column, coded)


def frequency_index(rows: DataFrame, column: str, atleast: int = 100,
                    atmost: int = 1000, out: str = "code") -> DataFrame:
    """Values held by more than ``atleast`` rows get 1..k by falling count.

    Ties go to the smaller value; at most ``atmost`` values are coded and
    everything else, NULL included, is 0.  The coded table has at most
    ``atmost`` rows, which bounds its broadcast.
    """
    counts = (rows.filter(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > atleast)
              .orderBy(F.desc("_n"), F.asc(column)).limit(atmost))
    coded = counts.select(
        column,
        F.row_number().over(Window.orderBy(F.desc("_n"), F.asc(column)))
        .cast("int").alias(out))
    return (rows.join(F.broadcast(coded), column, "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0))))


def target_mean_encode(rows: DataFrame, column: str, label: str,
                       atleast: int = 10, out: str = "value") -> DataFrame:
    """Mean label of the row's category over the whole table.

    Values held by fewer than ``atleast`` rows share one pooled category;
    NULL is a category of its own.  Missing labels count as 0.  The row's own
    label is part of its mean (the fit table can be computed on other data
    and passed through :func:`apply_target_means` to avoid that).
    """
    return apply_target_means(rows, column, fit_target_means(rows, column, label, atleast),
                              atleast, out)


def fit_target_means(rows: DataFrame, column: str, label: str,
                     atleast: int = 10) -> DataFrame:
    y = F.coalesce(F.col(label), F.lit(0)).cast("double")
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias("_n"),
                                    F.sum(y).alias("_s"))


def apply_target_means(rows: DataFrame, column: str, fit: DataFrame,
                       atleast: int = 10, out: str = "value") -> DataFrame:
    rare = F.col(column).isNotNull() & (F.col("_n") < atleast)
    pooled = (fit.filter(rare)
              .agg(F.sum("_n").alias("_pn"), F.sum("_s").alias("_ps")))
    joined = _null_safe_join(rows, column, fit).crossJoin(F.broadcast(pooled))
    value = F.when(F.col("_n").isNull(), F.lit(None)).when(
        rare, F.try_divide(F.col("_ps"), F.col("_pn").cast("double"))).otherwise(
        F.col("_s") / F.col("_n"))
    return joined.withColumn(out, value.cast("double")).drop("_n", "_s", "_pn", "_ps")


def zscore_bins(rows: DataFrame, columns: list[str], dim: int = 40,
                step: float = 0.2, suffix: str = "_bin") -> DataFrame:
    """``floor(clamp((x - mean) / (sd * step) + dim div 2, 0, dim + 1))``; NULL is 0.

    Mean and sample standard deviation come from one global aggregate whose
    single row is broadcast.
    """
    stats = rows.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns],
                     *[F.stddev_samp(c).alias(f"_s_{c}") for c in columns])
    joined = rows.crossJoin(F.broadcast(stats))
    for c in columns:
        z = F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.col(f"_s_{c}") * step) + dim // 2
        b = F.floor(F.least(F.lit(dim + 1), F.greatest(F.lit(0), z)))
        joined = joined.withColumn(f"{c}{suffix}",
                                   F.coalesce(b, F.lit(0)).cast("int"))
    return joined.drop(*[f"_m_{c}" for c in columns], *[f"_s_{c}" for c in columns])


def median_bins(rows: DataFrame, columns: list[str], suffix: str = "_bin",
                stats: DataFrame | None = None) -> DataFrame:
    """``floor(clamp(2 (x - median) / sd + 10, 1, 21))``; NULL is 0.

    ``stats`` may hold fitted ``_med_<c>`` and ``_sd_<c>`` columns in one row;
    by default the exact median and sample sd of the whole table are used.
    """
    if stats is None:
        stats = rows.agg(*[F.stddev_samp(c).alias(f"_sd_{c}") for c in columns])
        for c in columns:
            stats = stats.crossJoin(exact_median(rows, c, f"_med_{c}"))
    joined = rows.crossJoin(F.broadcast(stats))
    for c in columns:
        z = F.try_divide(2 * (F.col(c) - F.col(f"_med_{c}")), F.col(f"_sd_{c}")) + 10
        b = F.floor(F.least(F.lit(21), F.greatest(F.lit(1), z)))
        joined = joined.withColumn(
            f"{c}{suffix}",
            F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.coalesce(b, F.lit(0))).cast("int"))
    return joined.drop(*[f"_med_{c}" for c in columns], *[f"_sd_{c}" for c in columns])


def lookup_code(column: Column, mapping: dict[str, int], default: int = -1) -> Column:
    """Exact, case-sensitive dictionary lookup with a default for misses and NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), column),
                      F.lit(default)).cast("int")


def ordinal_map(rows: DataFrame, columns: dict[str, tuple[str, dict[str, int]]]) -> DataFrame:
    """``{out: (source, mapping)}`` ordinal codes; other values and NULL give -1."""
    return rows.withColumns({out: lookup_code(F.col(src), mapping)
                             for out, (src, mapping) in columns.items()})


def store_index(rows: DataFrame, column: str = "store_id", out: str = "store_index") -> DataFrame:
    """0-based dense rank of ``column`` ascending, as a small table."""
    distinct = rows.select(column).distinct()
    return dense_index(distinct, [F.col(column)], out).withColumn(out, F.col(out).cast("long"))
