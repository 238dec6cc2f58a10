"""How far proposals to be scored differ from those that models learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import sum_before
from quarry.session import cut_lineage
from quarry.sources.tables import Tables

TRAINED_FROM, SCORED_FROM = "2010-01-01", "2014-01-01"
TRAINING = "training"


def value_counts(rows: DataFrame, columns: list[str], period: str) -> DataFrame:
    """``(period, column_name, is_number, text, number, n)``: how often each value occurs; NaN counts as NULL.

    Columns are stacked before the count, so each pass counts all of them and
    a frequent value is one row a task.
    """
    def cell(name: str) -> Column:
        number = rows.schema[name].dataType.simpleString() == "double"
        value = F.col(name)
        return F.struct(F.lit(name).alias("column_name"), F.lit(number).alias("is_number"),
                        (F.lit(None).cast("string") if number else value).alias("text"),
                        (F.when(~F.isnan(value), value + F.lit(0.0)) if number else F.lit(None).cast("double")).alias("number"))

    return (rows.select(F.col(period).alias("period"), F.inline(F.array(*map(cell, columns))))
            .groupBy("period", "column_name", "is_number", "text", "number").agg(F.count(F.lit(1)).alias("n")))


def distribution_distance(month: DataFrame, training: DataFrame) -> DataFrame:
    """``(period, column_name, drift)``: greatest difference of the shares up to any number.

    ``month`` and ``training`` hold counts of numbers.  Between two of a month's values
    only the training share moves, so it is enough to look at and just before each.
    """
    values = (month.select("column_name", "number", F.lit(0).alias("n")).union(training.select("column_name", "number", "n"))
              .groupBy("column_name", "number").agg(F.sum("n").alias("n")))
    upto = cut_lineage(sum_before(values, [F.col("column_name"), F.col("number")], "n", "before"))
    ends = upto.groupBy("column_name").agg(F.min("before").alias("start"), F.sum("n").alias("total"))
    known = upto.join(ends, "column_name").select(
        "column_name", "number", F.try_divide(F.col("before") - F.col("start"), F.col("total")).alias("under"),
        F.try_divide(F.col("before") - F.col("start") + F.col("n"), F.col("total")).alias("upto"))
    own = cut_lineage(sum_before(month, [F.col("period"), F.col("column_name"), F.col("number")], "n", "before"))
    spans = own.groupBy("period", "column_name").agg(F.min("before").alias("start"), F.sum("n").alias("total"))
    under = (F.col("before") - F.col("start")) / F.col("total")
    far = F.greatest(F.abs(under - F.col("under")), F.abs(under + F.col("n") / F.col("total") - F.col("upto")))
    return (own.join(spans, ["period", "column_name"]).join(known, ["column_name", "number"])
            .groupBy("period", "column_name").agg(F.max(far).alias("drift")))


def share_distance(month: DataFrame, training: DataFrame) -> DataFrame:
    """``(period, column_name, drift, unseen_share)``: half the summed differences of each text's share."""
    seen = training.select("column_name", "text", F.col("n").alias("seen"))
    trained = training.groupBy("column_name").agg(F.sum("n").alias("trained"))
    total = month.groupBy("period", "column_name").agg(F.sum("n").alias("total"))
    share, before = F.col("n") / F.col("total"), F.coalesce("seen", F.lit(0)) / F.col("trained")
    # Values that the month lacks add their whole training share.
    return (month.join(total, ["period", "column_name"]).join(seen, ["column_name", "text"], "left").join(trained, "column_name", "left")
            .groupBy("period", "column_name").agg(
                ((F.sum(F.abs(share - before)) + 1 - F.sum(before)) / 2).alias("drift"),
                F.sum(F.when(F.col("seen").isNull(), share).otherwise(0.0)).alias("unseen_share")))


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month of proposals to be scored and each column: nulls, unseen values and drift against training."""
    t = Tables(spark, data_dir)
    labeled = t.proposals.join(t.proposal_outcomes.select("proposal_id"), "proposal_id", "left_semi")
    training = labeled.filter(F.col("date_posted").between(F.to_date(F.lit(TRAINED_FROM)), F.date_sub(F.to_date(F.lit(SCORED_FROM)), 1)))
    scored = t.proposals.filter(F.col("date_posted") >= F.to_date(F.lit(SCORED_FROM)))
    columns = [c for c in t.proposals.columns if c not in ("proposal_id", "date_posted")]
    periods = (scored.withColumn("_period", F.date_format("date_posted", "yyyy-MM"))
               .unionByName(training.withColumn("_period", F.lit(TRAINING))))
    counts = cut_lineage(value_counts(periods, columns, "_period"))
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    nulls = counts.groupBy("period", "column_name").agg(
        F.sum("n").alias("n"), (F.sum(F.when(known, 0).otherwise(F.col("n"))) / F.sum("n")).alias("null_share"))
    trained = nulls.filter(F.col("period") == TRAINING).select("column_name", F.col("null_share").alias("train_null_share"))
    sides = [(counts.filter(known & is_kind & (F.col("period") != TRAINING)), counts.filter(known & is_kind & (F.col("period") == TRAINING)))
             for is_kind in (F.col("is_number"), ~F.col("is_number"))]
    far = share_distance(*sides[1]).unionByName(distribution_distance(*sides[0]), allowMissingColumns=True)
    return (nulls.filter(F.col("period") != TRAINING).join(trained, "column_name", "left").join(far, ["period", "column_name"], "left")
            .select(F.col("period").alias("month"), "column_name", "n", "null_share", "train_null_share", "unseen_share", "drift"))
