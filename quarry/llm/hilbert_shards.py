"""Shards of documents that lie close together in several metadata columns at once.

Every column is cut into steps that hold about as many rows each.  The steps are
a document's coordinates on a grid, and a Hilbert curve visits the grid's cells so
that neighbours on the curve are neighbours in every column.  Documents are
sorted by their place on the curve and cut into runs of nearly equal size.  Each
shard then spans a small range of every column, and a filter on any of them
skips most files by their minimum and maximum.

A cell may hold any share of the rows: cuts run through cells, and documents of one
cell are ordered by a hash of their text and by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import sum_before
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

SHARDS = 16
BITS = 5
DIMENSIONS = ("lang", "source", "n_chars")
# Texts are compared by so many first letters when a column is cut into steps.
KEY_LETTERS = 64


def curve_table(n: int) -> list[int]:
    """``table[state * 2**n + corner]`` is ``next state * 2**n + digit`` on the ``n``-dimensional curve.

    ``corner`` has a bit for each dimension and ``digit`` is the place at which
    the curve visits that corner of a cube.  A state is the corner at which the
    curve enters the cube and the direction in which it leaves it.
    """
    size = 1 << n

    def turned(x: int, by: int) -> int:
        by %= n
        return (x << by | x >> (n - by)) & (size - 1)

    def gray(x: int) -> int:
        return x ^ x >> 1

    def ones(x: int) -> int:
        return (x ^ (x + 1)).bit_length() - 1

    place = {gray(k): k for k in range(size)}
    table = []
    for entry in range(size):
        for direction in range(n):
            for corner in range(size):
                digit = place[turned(corner ^ entry, n - direction - 1)]
                inner = gray((digit - 1) // 2 * 2) if digit else 0
                step = ones(digit if digit % 2 else digit - 1) if digit else 0
                after = (entry ^ turned(inner, direction + 1)) * n + (direction + step + 1) % n
                table.append(after * size + digit)
    return table


def curve_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell with these coordinates, each of ``bits`` bits."""
    n = len(coordinates)
    size = 1 << n
    corners = F.array(*(sum((F.shiftright(c.cast("int"), bit).bitwiseAND(F.lit(1)) * (1 << k)
                             for k, c in enumerate(coordinates)), F.lit(0)) for bit in reversed(range(bits))))
    table = F.lit(curve_table(n))
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("at"))
    return F.aggregate(
        corners, start,
        lambda done, corner: F.struct(
            (done["index"] * size + F.pmod(done["at"], F.lit(size))).alias("index"),
            F.get(table, (F.floor(done["at"] / size) * size + corner).cast("int")).alias("at")),
        lambda done: done["index"] * size + F.pmod(done["at"], F.lit(size)))


def cuts_reached(cuts: list[Column], value: Column) -> Column:
    """How many of the sorted ``cuts`` aren't above ``value``; none for null."""
    return F.size(F.filter(F.array(*cuts), lambda cut: cut <= value)) if cuts else F.lit(0)


def coordinates(docs: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS) -> list[Column]:
    """Expressions that give each row of ``docs`` its step of ``2**bits`` in every dimension.

    A value's step follows from the share of rows with smaller values, so a
    frequent value takes the room of several steps.  Null comes before all
    values.  At most ``2**bits`` values of a dimension are fetched, all in one pass.
    """
    textual = {c: docs.schema[c].dataType.simpleString() == "string" for c in dimensions}
    keys = {c: F.left(c, F.lit(KEY_LETTERS)) if textual[c] else F.col(c).cast("double") for c in dimensions}
    values = [F.struct(F.lit(k).alias("dimension"), (keys[c] if textual[c] else F.lit(None).cast("string")).alias("text"),
                       (F.lit(None).cast("double") if textual[c] else keys[c]).alias("number"))
              for k, c in enumerate(dimensions)]
    counts = (docs.select(F.explode(F.array(*values)).alias("value")).groupBy("value")
              .agg(F.count(F.lit(1)).alias("n")).select("value.*", "n"))
    placed = sum_before(counts, [F.col("dimension"), F.col("text"), F.col("number")], "n", "before")
    rows = docs.agg(F.count(F.lit(1)).alias("rows"))
    smaller = F.col("before") - F.col("dimension") * F.col("rows")
    steps = (placed.crossJoin(F.broadcast(rows))
             .groupBy("dimension", F.floor(smaller * (1 << bits) / F.col("rows")).cast("int").alias("step"))
             .agg(F.min("text").alias("text"), F.min("number").alias("number")).orderBy("dimension", "step").collect())
    out = []
    for k, c in enumerate(dimensions):
        cuts = [(r["step"], r["text"] if textual[c] else r["number"]) for r in steps if r["dimension"] == k]
        cuts = [(step, value) for step, value in cuts if value is not None]
        reached = cuts_reached([F.lit(v) for _, v in cuts], keys[c])
        out.append(F.get(F.lit([0] + [step for step, _ in cuts]), reached))
    return out


def runs_of_equal_size(rows: DataFrame, order: list[str], shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: runs of the sorted rows whose ``size`` sums are nearly equal.

    A shard's sum differs from the mean by less than the largest row.  ``slot``
    counts a shard's rows from 0.  Sums run within parts of the sorted table,
    so no task holds more than its part.
    """
    ranged = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_place", F.monotonically_increasing_id()))
    parts = ranged.groupBy("_part").agg(F.sum("size").alias("_size"), F.count(F.lit(1)).alias("_rows"),
                                        F.min("_place").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"), F.sum("_size").over(Window.partitionBy()).alias("_all"))
    upto = F.sum("size").over(Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("_before") + F.col("_upto") - F.col("size") / 2
    placed = (ranged.withColumn("_upto", upto).join(F.broadcast(offsets), "_part")
              .withColumn("shard", F.least(F.floor(middle * shards / F.col("_all")), F.lit(shards - 1)).cast("int"))
              .withColumn("_row", F.col("_place") + F.col("_shift")))
    starts = placed.groupBy("shard").agg(F.min("_row").alias("_start"))
    return (placed.join(F.broadcast(starts), "shard").withColumn("slot", F.col("_row") - F.col("_start"))
            .select(*rows.columns, "shard", "slot"))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def text_mark(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def shard_plan(docs: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, shards: int = SHARDS, bits: int = BITS,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, curve, shard, slot)`` for every row of ``docs``.

    Null texts have size 1, nulls in a dimension come first.  Repeated rows are
    placed one after the other, each with its own slot.  An empty table has no shards.
    """
    curve = curve_index(coordinates(docs, dimensions, bits), bits)
    rows = docs.select(F.col(id_col).alias("id"), text_size(F.col(text_col)).alias("size"),
                       text_mark(F.col(text_col)).alias("text_crc32"), curve.alias("curve"))
    return runs_of_equal_size(rows, ["curve", "text_crc32", "id"], shards)


def write_shards(docs: DataFrame, path: str, dimensions: tuple[str, ...] = DIMENSIONS, shards: int = SHARDS,
                 bits: int = BITS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as Parquet under ``path``, one folder ``shard=k`` for each shard, sorted along the curve.

    The folder must not exist yet.  Whole rows move once: shards are told by the
    first key of each.  Rows that repeat both text and id stay in one shard.  A
    column named ``shard`` is replaced.
    """
    steps = coordinates(docs, dimensions, bits)
    key = [curve_index(steps, bits), text_mark(F.col(text_col)), F.col(id_col)]
    names = ["_curve", "_mark", "_id"]
    rows = docs.select(text_size(F.col(text_col)).alias("size"), *(k.alias(n) for k, n in zip(key, names)))
    firsts = (runs_of_equal_size(rows, names, shards).filter("slot = 0").select("shard", *names).orderBy("shard").collect())
    kinds = {n: rows.schema[n].dataType for n in names}
    starts = [F.struct(*(F.lit(r[n]).cast(kinds[n]).alias(n) for n in names)) for r in firsts]
    own = F.struct(*(F.col(n) for n in names))
    reached = F.greatest(cuts_reached(starts, own), F.lit(1))
    shard = F.get(F.lit([r["shard"] for r in firsts] or [0]), reached - 1)
    (docs.withColumns(dict(zip(names, key))).withColumn("shard", shard)
     .repartitionByRange("shard", *names).sortWithinPartitions("shard", *names).drop(*names)
     .write.mode("errorifexists").partitionBy("shard").parquet(path))


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, sorted by language, source and length together."""
    return shard_plan(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
