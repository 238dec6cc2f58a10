"""Global ranks, running sums and medians without a single-partition window.

A window without ``partitionBy`` moves every row into one task.  Here rows are
range-partitioned on the sort key and written once with their partition and
their place in it; the counts or sums of all earlier partitions (a table with
one row per partition) are then added.  Since range boundaries come from a
sample that differs between evaluations, both steps must read the written rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                       .withColumn("_rp", F.spark_partition_id())
                       .withColumn("_rm", F.monotonically_increasing_id()))


def _before(column: str) -> Column:
    earlier = Window.orderBy("_rp").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(earlier), F.lit(0))


def global_row_number(df: DataFrame, order: list[Column], out: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is deterministic.
    """
    ranged = _ranged(df, order, partitions)
    counts = ranged.groupBy("_rp").agg(F.count(F.lit(1)).alias("_rc"), F.min("_rm").alias("_r0"))
    offsets = counts.select("_rp", "_r0", _before("_rc").alias("_ro"))
    return (ranged.join(F.broadcast(offsets), "_rp")
            .withColumn(out, F.col("_rm") - F.col("_r0") + F.col("_ro"))
            .drop("_rp", "_rm", "_r0", "_ro"))


def sum_before(df: DataFrame, order: list[Column], value: str, out: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``out``: sum of ``value`` over all rows before this one in the total ``order``."""
    ranged = _ranged(df, order, partitions)
    offsets = ranged.groupBy("_rp").agg(F.sum(value).alias("_rs")).select("_rp", _before("_rs").alias("_ro"))
    earlier = Window.partitionBy("_rp").orderBy("_rm").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), "_rp")
            .withColumn(out, F.coalesce(F.sum(value).over(earlier), F.lit(0)) + F.col("_ro"))
            .drop("_rp", "_rm", "_ro"))


def exact_median(df: DataFrame, column: str, out: str) -> DataFrame:
    """One row with the exact median of ``column``'s known values; NULL without any."""
    counts = (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    placed = sum_before(counts, [F.col("_v")], "_n", "_before")
    total = counts.agg(F.sum("_n").alias("_total"))
    middle = [F.floor((F.col("_total") - k) / 2) for k in (1, 0)]
    inside = [(F.col("_before") <= m) & (m < F.col("_before") + F.col("_n")) for m in middle]
    return placed.crossJoin(F.broadcast(total)).agg(
        ((F.max(F.when(inside[0], F.col("_v"))) + F.max(F.when(inside[1], F.col("_v")))) / 2).alias(out))


def dense_index(values: DataFrame, order: list[Column], out: str = "index",
                partitions: int | None = None) -> DataFrame:
    """0-based index of each (already distinct) row of ``values`` in ``order``."""
    return global_row_number(values, order, out, partitions)
