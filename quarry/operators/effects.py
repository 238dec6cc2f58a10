"""Slopes of features beside separate effects of every unit and every day, fitted for each group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slopes_beside_effects(rows: DataFrame, group: str, unit: str, day: str, value: str, features: list[str]) -> DataFrame:
    """``(group, feature, effect, std_error, n_rows)`` with ``feature`` counting from 1.

    Least squares explains ``value`` by a constant for each unit, one for each
    day and a slope for each feature.  Rows less their unit's mean need no
    constants for units; their products are summed in the tasks that hold the
    units, so what is left of a group is one matrix over days and features
    from each task.  A unit has at most one row a day.  Slopes that the data leave open are null.
    """
    days = np.array(sorted(r[0] for r in rows.select(F.unix_date(day)).distinct().collect()))
    width, columns = len(days), len(features) + 1
    entry = F.struct(F.unix_date(day).alias("day"), F.array(*(F.col(c).cast("double") for c in [*features, value])).alias("values"))
    units = (rows.groupBy(group, unit).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
             .select(F.col(group).alias("group"), F.col("entries.day").alias("days"), F.flatten("entries.values").alias("values"))
             .sortWithinPartitions("group"))

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            for name, held, values in batch.itertuples(index=False):
                if name != current:
                    if current is not None:
                        yield packed(current, total, squares, n_rows, n_units)
                    current, total, squares = name, np.zeros((width + columns, width + columns)), np.zeros(columns)
                    n_rows = n_units = 0
                block = np.zeros((len(held), width + columns))
                block[np.arange(len(held)), np.searchsorted(days, held)] = 1
                block[:, width:] = np.reshape(values, (-1, columns))
                squares += (block[:, width:] ** 2).sum(axis=0)
                block -= block.mean(axis=0)
                total += block.T @ block
                n_rows, n_units = n_rows + len(held), n_units + 1
        if current is not None:
            yield packed(current, total, squares, n_rows, n_units)

    def packed(name, total: np.ndarray, squares: np.ndarray, n_rows: int, n_units: int) -> pd.DataFrame:
        return pd.DataFrame({"group": [name], "total": [total.tobytes()], "squares": [squares.tobytes()],
                             "n_rows": [n_rows], "n_units": [n_units]})

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(t) for t in parts["total"]).reshape(width + columns, -1)
        squares = sum(np.frombuffer(s) for s in parts["squares"])
        n_rows = int(parts["n_rows"].sum())
        sizes, turns = np.linalg.eigh(total[:width, :width])
        live = sizes > 1e-9 * max(sizes[-1], 1)
        by_day = turns[:, live].T @ total[:width, width:]
        rest = total[width:, width:] - by_day.T @ (by_day / sizes[live, None])
        moving = np.flatnonzero(np.diag(rest)[:-1] > 1e-10 * squares[:-1])
        scale = np.sqrt(np.diag(rest)[moving])
        shared = rest[moving, -1] / scale
        sizes, turns = np.linalg.eigh(rest[np.ix_(moving, moving)] / np.outer(scale, scale))
        known = sizes > 1e-8
        inverse = turns[:, known] / sizes[known] @ turns[:, known].T
        error = max(rest[-1, -1] - shared @ inverse @ shared, 0.0)
        free = n_rows - int(parts["n_units"].sum()) - int(live.sum()) - int(known.sum())
        open_ = (np.abs(turns[:, ~known]) > 1e-6).any(axis=1)
        effect, std_error = np.full((2, columns - 1), np.nan)
        effect[moving] = np.where(open_, np.nan, inverse @ shared / scale)
        if free > 0:
            std_error[moving] = np.where(open_, np.nan, np.sqrt(error / free * np.diag(inverse)) / scale)
        return pd.DataFrame({"group": parts["group"].iloc[0], "feature": np.arange(1, columns), "effect": effect,
                             "std_error": std_error, "n_rows": n_rows})

    kind = rows.schema[group].dataType.simpleString()
    sums = units.mapInPandas(products, f"group {kind}, total binary, squares binary, n_rows long, n_units long")
    return sums.groupBy("group").applyInPandas(
        solve, f"group {kind}, feature int, effect double, std_error double, n_rows long").withColumnRenamed("group", group)
