"""Mixing sources to target weights by entropy balancing.

Every source is to supply a given number of words, and documents of about the
length that the whole corpus has, so that a source of snippets doesn't shorten
the mix.  A document may be taken up to ``most`` times.  Among all mixes that keep
the constraints, the one closest in relative entropy to taking each document
once tilts the odds of every copy by an exponential of the constraints' multipliers.
Newton steps on the convex dual find the multipliers of all sources side by
side, from one sum for each source and octave of length.  Rates become whole
copies: fractional copies are handed out evenly along the documents' order by size,
the longest documents first, and shorter ones make up for what whole copies of
long ones miss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.pseudonyms import bound
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# How much of the way each source's mean octave of length moves to the corpus's.
LENGTH_PULL = 0.5
# Price of the length multiplier: it stays finite where a source has no documents of the length asked for.
RIDGE = 0.01
NEWTON_STEPS = 40
# Changes to an octave's share of extra copies that are tried, in both directions.
SHIFTS = (0.0, *(sign / (1 << k) for k in range(11) for sign in (1, -1)))
# Equally long documents of a source are ranked in parts of about so many.
RANKED_ROWS = 1000


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)``: weighted shares of all words, at most ``most`` times a source's own.

    ``weights`` repeat along the sources in code point order, null last.  What a
    source can't take is shared by weight among the others: each takes the
    smaller of its limit and ``level * weight``, with one level for all.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(named) - 1) % len(weights)
    limited = totals.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), place + 1).alias("weight"),
                            (F.col("source_size") * most).alias("limit"))
    ratio = F.col("limit") / F.col("weight")
    every = Window.orderBy(ratio, F.col("source").isNull(), "source")
    before = every.rowsBetween(Window.unboundedPreceding, -1)
    after = every.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    total = F.sum("source_size").over(all_rows)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = limited.withColumn("level", level).withColumn("reached", F.when(F.col("level") <= ratio, F.col("level")))
    return levels.withColumn("level", F.max("reached").over(all_rows)).select(
        "source", "source_size",
        F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit").cast("double")))
        .alias("target"))


def octave(size: Column) -> Column:
    """Sizes of one octave are less than twice as long as one another."""
    return F.length(F.bin(size))


def balanced_rates(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES, pull: float = LENGTH_PULL) -> DataFrame:
    """``targets`` for each octave of each source, with the ``rate`` at which its documents are taken.

    With ``x`` the octave less the source's mean, rates are ``most / (1 + exp(-level - tilt * x))``.
    Sources at their limit have rate ``most``, those without a target rate 0.
    """
    cells = sizes.groupBy("source", octave(F.col("size")).alias("octave")).agg(F.sum("size").cast("double").alias("words"))
    whole = Window.partitionBy()
    sources = cells.groupBy(F.col("source").alias("rated")).agg(
        F.sum("words").alias("all"), F.sum(F.col("words") * F.col("octave")).alias("moment"),
        F.sort_array(F.collect_list(F.struct("octave", "words"))).alias("octaves"))
    own = F.col("moment") / F.greatest("all", F.lit(1))
    away = F.sum("moment").over(whole) / F.greatest(F.sum("all").over(whole), F.lit(1)) - own
    sources = sources.select("rated", (away * pull).alias("lean"), F.transform("octaves", lambda o: F.struct(
        o["octave"].alias("octave"), (o["octave"] - own).alias("x"),
        (o["words"] / F.greatest("all", F.lit(1))).alias("part"))).alias("octaves"))
    rows = targets.join(sources, F.col("source").eqNullSafe(F.col("rated"))).withColumn(
        "share", F.col("target") / (F.greatest("source_size", F.lit(1)) * most))

    def chance(at: Column, x: Column) -> Column:
        return 1 / (1 + F.exp(-at["level"] - at["tilt"] * x))

    def sums(at: Column) -> Column:
        """Gradient and Hessian of the dual, without the constants."""
        def add(total: Column, o: Column) -> Column:
            bend = o["part"] * o["p"] * (1 - o["p"])
            terms = {"g": o["part"] * o["p"], "gx": o["part"] * o["p"] * o["x"], "h": bend, "hx": bend * o["x"],
                     "hxx": bend * o["x"] * o["x"]}
            return F.struct(*((total[name] + term).alias(name) for name, term in terms.items()))

        found = F.transform("octaves", lambda o: F.struct(o["part"], o["x"], chance(at, o["x"]).alias("p")))
        return F.aggregate(found, F.struct(*(F.lit(0.0).alias(name) for name in ("g", "gx", "h", "hx", "hxx"))), add)

    def step(at: Column, total: Column) -> Column:
        g, gx = total["g"] - F.col("share"), total["gx"] - F.col("share") * F.col("lean") + RIDGE * at["tilt"]
        h, hx, hxx = total["h"], total["hx"], total["hxx"] + RIDGE
        size = h * hxx - hx * hx
        moves = F.struct(((hxx * g - hx * gx) / size).alias("level"), ((h * gx - hx * g) / size).alias("tilt"))
        return bound(moves, lambda m: bound(F.greatest(F.abs(m["level"]), F.abs(m["tilt"]), F.lit(1.0)), lambda most_moved: F.struct(
            (at["level"] - m["level"] / most_moved).alias("level"), (at["tilt"] - m["tilt"] / most_moved).alias("tilt"))))

    inside = (F.col("share") > 0) & (F.col("share") < 1)
    start = F.struct(F.log(F.col("share") / (1 - F.col("share"))).alias("level"), F.lit(0.0).alias("tilt"))
    solved = F.when(inside, F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start,
                                        lambda at, _: bound(sums(at), lambda total: step(at, total))))
    return (rows.withColumn("at", solved).select("source", "source_size", "target", "share", "at", F.explode("octaves").alias("o"))
            .select("source", "source_size", "target", F.col("o.octave").alias("octave"), F.round(F.when(
                inside, most * chance(F.col("at"), F.col("o.x"))).when(F.col("share") > 0, most).otherwise(0.0), 9).alias("rate")))


def copies_per_size(sizes: DataFrame, rates: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``(source, size, n, whole, extra)`` with the target columns: ``extra`` of ``n`` documents get a copy more.

    The sizes of a source fall into octaves, each up to twice as long as the one
    before.  From the longest octave down, each shifts its share of extra copies
    as little as brings the words taken so far nearest to those wanted so far, so
    that short documents make up for what whole copies of long ones miss.
    """
    cells = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    rates = rates.withColumnRenamed("source", "rated")
    held = F.col("source").eqNullSafe(F.col("rated")) & (octave(F.col("size")) == F.col("octave"))
    cells = cells.join(rates, held).select(
        "source", "size", "n", "source_size", "target", F.floor("rate").alias("whole"),
        (F.col("rate") - F.floor("rate")).alias("part"), "octave")
    upto = F.sum("n").over(Window.partitionBy("source", "octave").orderBy("size"))
    cells = cut_lineage(cells.withColumn("upto", upto))

    def extra(shift: Column) -> Column:
        share = F.least(F.greatest(F.col("part") + shift, F.lit(0.0)), F.lit(1.0))
        more = F.floor(F.col("upto") * share + 0.5) - F.floor((F.col("upto") - F.col("n")) * share + 0.5)
        return F.when(F.col("whole") < most, more).otherwise(0)

    words = F.col("size") * F.col("n")
    taken = [F.struct(F.sum(words * F.col("whole") + F.col("size") * extra(F.lit(s))).alias("taken"), F.lit(s).alias("shift"))
             for s in SHIFTS]
    octaves = cells.groupBy("source", "octave").agg(
        F.sum(words * (F.col("whole") + F.col("part"))).alias("wanted"), F.array(*taken).alias("choices"))

    def choose(done: Column, cell: Column) -> Column:
        owed = done["owed"] + cell["wanted"]
        best = F.array_min(F.transform(cell["choices"], lambda c: F.struct(
            F.abs(owed - c["taken"]).alias("off"), F.abs(c["shift"]).alias("by"), c["shift"].alias("shift"),
            (owed - c["taken"]).alias("owed"))))
        return F.struct(best["owed"].alias("owed"), F.concat(done["chosen"], F.array(F.struct(
            cell["octave"].alias("octave"), best["shift"].alias("shift")))).alias("chosen"))

    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<struct<octave: int, shift: double>>").alias("chosen"))
    chosen = (octaves.groupBy(F.col("source").alias("chosen_for"))
              .agg(F.sort_array(F.collect_list(F.struct("octave", "wanted", "choices")), asc=False).alias("octaves"))
              .select("chosen_for", F.inline(F.aggregate("octaves", start, choose)["chosen"]))
              .withColumnRenamed("octave", "chosen_octave"))
    same = F.col("source").eqNullSafe(F.col("chosen_for")) & (F.col("octave") == F.col("chosen_octave"))
    return cells.join(chosen, same).select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), "n", "whole",
        extra(F.col("shift")).alias("extra"), "source_size", "target")


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank``: the place from 1 among the ``n`` rows of the same source and size, by hash.

    A large group is cut into parts by ranges of its hashes.  Ranks within a
    part are added to the number of rows in earlier parts, so no task holds a whole group.
    """
    parts = F.ceil(F.col("n") / RANKED_ROWS)
    rows = rows.withColumn("_part", F.floor(F.pmod("mark", F.lit(1 << 30)) * parts / (1 << 30)))
    earlier = Window.partitionBy("_s", "_z").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.filter(F.col("n") > RANKED_ROWS)
              .groupBy(F.col("source").alias("_s"), F.col("size").alias("_z"), F.col("_part").alias("_p"))
              .agg(F.count(F.lit(1)).alias("_in_part"))
              .select("_s", "_z", "_p", F.coalesce(F.sum("_in_part").over(earlier), F.lit(0)).alias("_before")))
    same = F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z")) & (F.col("_part") == F.col("_p"))
    place = F.row_number().over(Window.partitionBy("source", "size", "_part").orderBy("mark", "doc_id"))
    return (rows.withColumn("_place", place).join(before, same, "left")
            .withColumn("rank", F.col("_place") + F.coalesce("_before", F.lit(0)))
            .drop("_part", "_place", "_s", "_z", "_p", "_before"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size``, ``mark``) with ``source_size``, ``target`` and ``copies``.

    ``mark`` is a hash that tells documents apart.  No document gets more than
    ``most`` copies.  A source without words has target 0.  Equal rows can't be
    told apart; as a group they get the same number of copies in every run.
    """
    sizes = cut_lineage(docs.select("source", "size"))
    rates = balanced_rates(sizes, source_targets(sizes, weights, most), most)
    cells = copies_per_size(sizes, rates, most)
    rows = docs.join(cells, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    more = F.col("rank") <= F.col("extra")
    return (ranked(rows).withColumn("copies", (F.col("whole") + more.cast("long")).cast("long"))
            .drop("_source", "_size", "n", "whole", "extra", "rank"))


def repeated(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Every document of ``docs`` as often as the mix takes it, with ``copy`` counting from 1."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "text").alias("mark"), F.struct("*").alias("row"))
    taken = mixed(sized, weights, most).filter("copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return taken.select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c != "copy"), copies)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes every document, with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.xxhash64("doc_id", "text").alias("mark")))
    return mixed(sized).select("doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
                               (F.col("size") * F.col("copies")).alias("taken"), "copies")
