"""Rows of one key at a time, and connected components, for operators that link documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Each key with its rows, from batches in which a key's rows follow one another.

    Only one key's rows are held at a time.
    """
    held: list[pa.RecordBatch] = []
    current: tuple | None = None
    for batch in batches:
        values = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        while start < len(values):
            end = start + 1
            while end < len(values) and values[end] == values[start]:
                end += 1
            if values[start] != current and held:
                yield current, pa.Table.from_batches(held)
                held = []
            current = values[start]
            held.append(batch.slice(start, end - start))
            start = end
    if held:
        yield current, pa.Table.from_batches(held)


def together(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle ``df`` so that the rows of a key follow one another in one partition."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``edges`` (``a``, ``b``).

    ``root`` is the smallest node that can be reached.  Every pass takes the
    smallest root among a node's neighbours and then the root's own root, so
    the number of passes grows with the logarithm of a chain's length.  Each
    pass is written to the shared checkpoint folder.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    roots = cut_lineage(both.groupBy(F.col("a").alias("node"))
                        .agg(F.least(F.min("a"), F.min("b")).alias("root")))
    while True:
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        moved = roots.join(near, "node").select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("up"))
        above = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        moved = cut_lineage(moved.join(above, "up").select(
            "node", F.least("up", "top").alias("root"), (F.col("old") != F.least("up", "top")).alias("changed")))
        if moved.filter("changed").isEmpty():
            return moved.select("node", "root")
        roots = moved.select("node", "root")
