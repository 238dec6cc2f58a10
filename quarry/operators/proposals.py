"""Proposal tables: labels, child rollups, text lengths, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import global_row_number

# The ten school, teacher and eligibility flags of a proposal, stored as t/f.
PROPOSAL_FLAGS = [
    "school_charter", "school_magnet", "school_year_round", "school_nlns",
    "school_kipp", "school_charter_ready_promise", "teacher_teach_for_america",
    "teacher_ny_teaching_fellow", "eligible_double_your_impact_match",
    "eligible_almost_home_match",
]

# The eight t/f outcome flags and the three numeric outcomes.
OUTCOME_FLAGS = [
    "is_exciting", "at_least_1_teacher_referred_donor", "fully_funded",
    "at_least_1_green_donation", "great_chat",
    "three_or_more_non_teacher_referred_donors",
    "one_non_teacher_referred_donor_giving_100_plus",
    "donation_from_thoughtful_donor",
]
OUTCOME_NUMBERS = ["great_messages_proportion", "teacher_referred_count",
                   "non_teacher_referred_count"]

ESSAY_FIELDS = ["title", "short_description", "need_statement", "essay"]

# Ordinal levels of poverty and grade, lowest code first.
POVERTY_LEVELS = {"highest poverty": 1, "high poverty": 2,
                  "moderate poverty": 3, "low poverty": 4}
GRADE_LEVELS = {"Grades PreK-2": 1, "Grades 3-5": 2, "Grades 6-8": 3,
                "Grades 9-12": 4}


def flag_to_bool(column: str):
    """'t' is true, 'f' false, anything else NULL."""
    c = F.col(column)
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def with_label(proposals: DataFrame, outcomes: DataFrame, out: str = "label") -> DataFrame:
    """Add ``label``: 1 for is_exciting 't', 0 for 'f', NULL without an outcome row."""
    lab = outcomes.select(
        "proposal_id",
        F.when(F.col("is_exciting") == "t", 1).when(F.col("is_exciting") == "f", 0)
        .cast("int").alias(out))
    return proposals.join(lab, "proposal_id", "left")


def label_join(proposals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outcomes of each proposal: flags as 1/0, numbers truncated, NULL as 0.

    Proposals without an outcome row keep NULL in every outcome column.
    """
    o = outcomes.select(
        "proposal_id", F.lit(True).alias("_matched"),
        *[F.when(F.col(c) == "t", 1).otherwise(0).cast("int").alias(c) for c in OUTCOME_FLAGS],
        *[F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in OUTCOME_NUMBERS])
    joined = proposals.select("proposal_id", "date_posted").join(o, "proposal_id", "left")
    return joined.drop("_matched")


def child_rollup(proposals: DataFrame, resources: DataFrame) -> DataFrame:
    """Per proposal: items, distinct vendors and types (NULL is one value), quantities, prices.

    Aggregated map-side per proposal, with the few distinct values as sets so that
    no item is shuffled by itself, then left-joined to the proposals so
    that proposals without items, or with only NULL values, get 0.
    """
    def distinct_with_null(c: str):
        return F.size(F.collect_set(F.col(c))) + F.max(F.col(c).isNull().cast("int"))

    agg = resources.groupBy("proposal_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        distinct_with_null("vendor_id").alias("n_vendors"),
        distinct_with_null("project_resource_type").alias("n_types"),
        F.sum("item_quantity").alias("qty_sum"),
        F.max("item_quantity").alias("qty_max"),
        F.avg("item_unit_price").alias("price_mean"),
        F.max("item_unit_price").alias("price_max"))
    out = proposals.select("proposal_id").join(agg, "proposal_id", "left")
    return out.select(
        "proposal_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_items", "n_vendors", "n_types")],
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c)
          for c in ("qty_sum", "qty_max", "price_mean", "price_max")])


def text_lengths(proposals: DataFrame, essays: DataFrame) -> DataFrame:
    """UTF-8 byte length of the four essay texts; NULL or missing is 0."""
    # Measured before the join, so that no text is shuffled.
    lengths = essays.select("proposal_id", *[F.octet_length(c).alias(f"{c}_len") for c in ESSAY_FIELDS])
    joined = proposals.select("proposal_id").join(lengths, "proposal_id", "left")
    return joined.select("proposal_id", *[
        F.coalesce(F.col(f"{c}_len"), F.lit(0)).cast("long").alias(f"{c}_len") for c in ESSAY_FIELDS])


def posting_date_parts(proposals: DataFrame, date: str = "date_posted") -> DataFrame:
    """Month, day, ``season = month div 4`` and ``season + 4 (year mod 100)``."""
    d = F.col(date)
    season = F.floor(F.month(d) / 4).cast("int")
    return proposals.select(
        "proposal_id",
        F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        season.alias("season"),
        (season + 4 * F.pmod(F.year(d), F.lit(100))).cast("int").alias("abs_season"))


def date_split(labeled: DataFrame, cut: str = "2014-01-01", since: str | None = None,
               date: str = "date_posted", label: str = "label") -> DataFrame:
    """'train' (before the cut and labeled), 'score' (from the cut) or 'none'."""
    rows = labeled
    if since is not None:
        rows = rows.filter(F.col(date) >= F.to_date(F.lit(since)))
    cut_d = F.to_date(F.lit(cut))
    split = (F.when(F.col(date) >= cut_d, "score")
             .when(F.col(label).isNotNull(), "train").otherwise("none"))
    return rows.select("proposal_id", date, split.alias("split"))


def fold_assignment(labeled: DataFrame, k: int = 14, date: str = "date_posted",
                    key: str = "proposal_id", label: str = "label") -> DataFrame:
    """Contiguous folds of labeled rows in (date, key) order.

    The first ``N mod k`` folds hold ``N div k + 1`` rows, the rest ``N div k``.
    Positions come from a distributed global rank.
    """
    rows = labeled.filter(F.col(label).isNotNull()).select(key, date)
    ranked = global_row_number(rows, [F.col(date), F.col(key)], "_pos")
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") - q * k
    big = r * (q + 1)
    fold = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (q + 1))).otherwise(
        r + F.floor((F.col("_pos") - big) / q))
    return (ranked.crossJoin(F.broadcast(total))
            .select(key, fold.cast("int").alias("fold")))
