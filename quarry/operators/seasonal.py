"""Seasonal kernel profiles: kernel-weighted means of a target by phase of a cycle.

Each profile is ``sum(w * y) / sum(w)`` per (group, phase).  Rows are first
reduced to one row per (group, time) with the summed target and row count,
so the phase expansion works on a table whose size per group is bounded by
the number of distinct times, never by the number of raw rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


GROUPS_AT_ONCE = 1024


def _folded(rows: DataFrame, group: list[str], t: Column, y: str, cycle: int) -> DataFrame:
    """Sum y and count rows by folded time: ``t`` itself within the first cycle, the nearest cycle beside it else.

    Outside the first cycle the kernel distance depends on ``t mod cycle`` only,
    so this keeps at most ``3 * cycle`` rows per group.
    """
    phase = F.pmod(t, F.lit(cycle))
    tf = F.when(t < 0, phase - cycle).when(t < cycle, t).otherwise(cycle + phase)
    return rows.groupBy(*group, tf.cast("int").alias("_t")).agg(
        F.sum(y).cast("double").alias("_sy"), F.count(F.lit(1)).alias("_n"))


def exponential_profiles(rows: DataFrame, group: list[str], t: Column, y: str, cycle: int = 365,
                         base: float = 0.8, c: float = 0.0, out: str = "profile") -> DataFrame:
    """One row per group with the array of its ``exponential_profile`` over the phases.

    A group's folded times meet in one row and are multiplied by the kernel
    there, so no row for each time and phase is shuffled.
    """
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, phases = np.arange(-cycle, 2 * cycle), np.arange(cycle)
        kernel = float(base) ** (np.abs(times[:, None] - phases) % cycle + c)
        for whole in batches:
            for start in range(0, whole.num_rows, GROUPS_AT_ONCE):
                batch = whole.slice(start, GROUPS_AT_ONCE)
                cells = batch.column(len(group))
                owner = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy(zero_copy_only=False))
                time, total, count = cells.flatten().flatten()
                known = time.is_valid().to_numpy(zero_copy_only=False)
                place = owner[known], time.drop_null().to_numpy() + cycle
                sums, counts = np.zeros((2, len(cells), len(times)))
                sums[place] = total.fill_null(0.0).to_numpy()[known]
                counts[place] = count.to_numpy()[known]
                valued = np.zeros(len(cells), bool)
                valued[owner[known & total.is_valid().to_numpy(zero_copy_only=False)]] = True
                with np.errstate(all="ignore"):
                    means = (sums @ kernel / (counts @ kernel)).ravel()
                values = pa.array(means, mask=np.repeat(~valued, cycle))
                bounds = pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cycle)
                yield pa.record_batch([*batch.columns[:len(group)], pa.ListArray.from_arrays(bounds, values)],
                                      [*group, out])

    cells = _folded(rows, group, t, y, cycle).groupBy(*group).agg(
        F.collect_list(F.struct("_t", "_sy", "_n")).alias("_cells"))
    schema = T.StructType([*(cells.schema[g] for g in group), T.StructField(out, T.ArrayType(T.DoubleType()))])
    return cells.mapInArrow(profiles, schema)


def exponential_profile(rows: DataFrame, group: list[str], t: Column, y: str,
                        cycle: int = 365, base: float = 0.8, c: float = 0.0,
                        out: str = "value") -> DataFrame:
    """Profile with ``w = base ^ ((|t - p| mod cycle) + c)`` for every phase ``p < cycle``.

    The distance is not circular: within the first cycle it is ``|t - p|``,
    later it is ``(t - p) mod cycle``.
    """
    return exponential_profiles(rows, group, t, y, cycle, base, c, "_profile").select(
        *group, F.posexplode("_profile").alias("phase", out))


def triangular_profile(rows: DataFrame, group: list[str], t: Column, y: str,
                       cycle: int = 365, window: int = 7, a: float = 1.0, b: float = 2.0,
                       max_t: int | Column | None = None, out: str = "value") -> DataFrame:
    """Spread each row over offsets ``d`` in ``[-window, window]`` with triangular weights.

    The row feeds phase ``(t - d) mod cycle`` with ``w = a + (b - a)(1 - |d| / window)``
    when ``0 <= t - d <= max_t`` (by default the largest ``t`` of the rows).
    Phases that receive nothing have no row.
    """
    base = rows.groupBy(*group, t.alias("_t")).agg(F.sum(y).alias("_sy"),
                                                  F.count(F.lit(1)).alias("_n"))
    if max_t is None:
        bound = rows.agg(F.max(t).alias("_maxt"))
        base = base.crossJoin(F.broadcast(bound))
    else:
        base = base.withColumn("_maxt", max_t if isinstance(max_t, Column) else F.lit(max_t))
    spread = base.withColumn("_d", F.explode(F.sequence(F.lit(-window), F.lit(window))))
    shifted = F.col("_t") - F.col("_d")
    spread = spread.filter((shifted >= 0) & (shifted <= F.col("_maxt")))
    w = a + (b - a) * (1 - F.abs(F.col("_d")) / window)
    return (spread.groupBy(*group, F.pmod(shifted, F.lit(cycle)).cast("int").alias("phase"))
            .agg((F.sum(w * F.col("_sy")) / F.sum(w * F.col("_n"))).alias(out)))
