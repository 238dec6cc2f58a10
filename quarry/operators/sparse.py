"""Sparse feature layout: one ``array<struct<index, value>>`` per row with fitted offsets.

A layout lists feature blocks in order.  A numeric column takes one slot, a
categorical column (non-negative integer codes) takes ``max code + 1`` slots
and sets ``offset + code`` to 1, and a map column (``map<int, double>``)
takes ``max key + 1`` slots and fills ``offset + key``.  Widths are fitted
once with a single aggregate, so applying the layout to new rows keeps the
same slots; codes or keys beyond the fitted width are dropped.  Zero values
are not stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import dense_index

ENTRY = "struct<index:int,value:double>"


@dataclass(frozen=True)
class Block:
    column: str
    kind: str  # "numeric", "categorical" or "map"
    offset: int
    width: int


@dataclass(frozen=True)
class Layout:
    blocks: tuple[Block, ...]

    @property
    def width(self) -> int:
        return sum(b.width for b in self.blocks)


def fit_layout(rows: DataFrame, numeric: list[str] = (), categorical: list[str] = (),
               maps: list[str] = ()) -> Layout:
    """Offsets of the numeric, then categorical, then map columns, in the order given."""
    widths = {c: 1 for c in numeric}
    aggs = [F.coalesce(F.max(c) + 1, F.lit(0)).alias(c) for c in categorical]
    aggs += [F.coalesce(F.max(F.array_max(F.map_keys(c))) + 1, F.lit(0)).alias(c) for c in maps]
    if aggs:
        # One row holding one width per column.
        widths.update({k: int(v) for k, v in rows.agg(*aggs).first().asDict().items()})
    blocks, offset = [], 0
    for kind, cols in (("numeric", numeric), ("categorical", categorical), ("map", maps)):
        for c in cols:
            blocks.append(Block(c, kind, offset, max(0, widths[c])))
            offset += blocks[-1].width
    return Layout(tuple(blocks))


def _entry(index: Column, value: Column) -> Column:
    return F.struct(index.cast("int").alias("index"), value.cast("double").alias("value"))


def _block_entries(b: Block) -> Column:
    if b.kind == "numeric":
        return F.array(_entry(F.lit(b.offset), F.coalesce(F.col(b.column).cast("double"),
                                                          F.lit(0.0))))
    if b.kind == "categorical":
        code = F.col(b.column)
        ok = code.isNotNull() & (code >= 0) & (code < b.width)
        return F.when(ok, F.array(_entry(F.lit(b.offset) + code, F.lit(1.0)))).otherwise(
            F.array().cast(f"array<{ENTRY}>"))
    kept = F.filter(F.coalesce(F.map_entries(b.column), F.array().cast(
        "array<struct<key:int,value:double>>")),
        lambda e: (e["key"] >= 0) & (e["key"] < b.width) & e["value"].isNotNull())
    return F.transform(kept, lambda e: _entry(F.lit(b.offset) + e["key"], e["value"]))


def assemble(rows: DataFrame, layout: Layout, out: str = "entries") -> DataFrame:
    """Add ``out``: the row's non-zero entries in slot order."""
    parts = [_block_entries(b) for b in layout.blocks]
    entries = F.concat(*parts) if parts else F.array().cast(f"array<{ENTRY}>")
    return rows.withColumn(out, F.filter(entries, lambda e: e["value"] != 0))


def pair_products(entries: Column, width: int) -> Column:
    """Products of every pair ``i < j`` of a row's entries, at slot ``width + a * width + b``.

    ``a`` and ``b`` are the slots of the two entries; each pair appears once.
    The number of pairs is bounded by the row's own entries, which the layout
    bounds by its number of columns.
    """
    n = F.size(entries)
    idx = F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))

    def with_later(i):
        later = F.slice(entries, i + 2, n)
        first = F.element_at(entries, i + 1)
        return F.transform(later, lambda e: F.struct(
            (F.lit(width).cast("long") + first["index"].cast("long") * width + e["index"])
            .alias("slot"), (first["value"] * e["value"]).alias("value")))

    return F.flatten(F.transform(idx, with_later))


def fit_pair_index(rows: DataFrame, entries: str, width: int, min_count: int = 1) -> DataFrame:
    """``(slot, index)``: pair slots seen in at least ``min_count`` rows, compacted.

    Indices continue after the layout, ``width + 0, width + 1, ...`` by falling
    count, ties by slot.  Only distinct slots are ranked, never rows.
    """
    seen = (rows.select(F.explode(pair_products(F.col(entries), width)).alias("p"))
            .groupBy(F.col("p.slot").alias("slot")).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= min_count))
    ranked = dense_index(seen, [F.desc("_n"), F.asc("slot")])
    return ranked.select("slot", (F.lit(width) + F.col("index")).cast("int").alias("index"))


def add_interactions(rows: DataFrame, key: str, entries: str, width: int,
                     pair_index: DataFrame, out: str = "entries") -> DataFrame:
    """Append each row's pair products, placed at their compacted index.

    Pairs are exploded per row (bounded by the row's entries), joined to the
    fitted index on the slot and gathered back per row key; pairs missing from
    the index are dropped.
    """
    pairs = (rows.select(key, F.explode(pair_products(F.col(entries), width)).alias("p"))
             .select(key, F.col("p.slot").alias("slot"), F.col("p.value").alias("value"))
             .filter(F.col("value") != 0)
             .join(pair_index, "slot")
             .groupBy(key)
             .agg(F.array_sort(F.collect_list(_entry(F.col("index"), F.col("value"))))
                  .alias("_pairs")))
    joined = rows.join(pairs, key, "left")
    extra = F.coalesce(F.col("_pairs"), F.array().cast(f"array<{ENTRY}>"))
    return joined.withColumn(out, F.concat(F.col(entries), extra)).drop("_pairs")
