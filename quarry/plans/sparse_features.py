"""Sparse design rows: proposals and revenue panel rows laid out as sparse entries.

The layout is fitted on the rows it is applied to (offsets from one
aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import calendar as cal
from quarry.operators import encode
from quarry.operators import proposals as prop
from quarry.operators import sparse
from quarry.plans.forecast import panel
from quarry.sources.tables import Tables

PROPOSAL_NUMERIC = ["log_price_excluding", "log_price_including", "log_students_reached"]
PROPOSAL_CATEGORICAL = ["state_code", "poverty_code", "grade_code", "resource_code",
                        "focus_area_code"]


def proposal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per proposal: log prices, category codes and a map of its true flags."""
    p = Tables(spark, data_dir).proposals
    rows = p.select(
        "proposal_id", "date_posted", "school_state", "resource_type", "primary_focus_area",
        F.log1p(F.greatest(F.lit(0.0), "total_price_excluding_optional_support"))
        .alias("log_price_excluding"),
        F.log1p(F.greatest(F.lit(0.0), "total_price_including_optional_support"))
        .alias("log_price_including"),
        F.log1p(F.greatest(F.lit(0.0), "students_reached")).alias("log_students_reached"),
        (encode.lookup_code(F.col("poverty_level"), prop.POVERTY_LEVELS) + 1).alias("poverty_code"),
        (encode.lookup_code(F.col("grade_level"), prop.GRADE_LEVELS) + 1).alias("grade_code"),
        F.map_from_entries(F.transform(
            F.filter(F.array(*[F.struct(F.lit(i).alias("key"),
                                        F.coalesce(prop.flag_to_bool(c), F.lit(False)).alias("on"))
                               for i, c in enumerate(prop.PROPOSAL_FLAGS)]), lambda e: e["on"]),
            lambda e: F.struct(e["key"].alias("key"), F.lit(1.0).alias("value")))).alias("flags"))
    rows = encode.category_index(rows, "school_state", ["date_posted", "proposal_id"], "state_code")
    rows = encode.category_index(rows, "resource_type", ["date_posted", "proposal_id"],
                                 "resource_code")
    rows = encode.category_index(rows, "primary_focus_area", ["date_posted", "proposal_id"],
                                 "focus_area_code")
    return rows.select("proposal_id", *PROPOSAL_NUMERIC, *PROPOSAL_CATEGORICAL, "flags")


def assemble_proposals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, sparse.Layout]:
    rows = proposal_rows(spark, data_dir)
    layout = sparse.fit_layout(rows, PROPOSAL_NUMERIC, PROPOSAL_CATEGORICAL, ["flags"])
    return sparse.assemble(rows, layout).select("proposal_id", "entries"), layout


def assemble_panel(spark: SparkSession, data_dir: str) -> tuple[DataFrame, sparse.Layout]:
    """Panel rows: holiday flag, store index, department, week of year and month."""
    p = panel(spark, data_dir)
    rows = (p.join(encode.store_index(p), "store_id")
            .select("store_id", "dept_id", "week_date",
                    F.col("is_holiday").cast("double").alias("holiday"),
                    F.col("store_index").cast("int").alias("store_code"),
                    (F.col("dept_id") - 1).alias("dept_code"),
                    cal.week_of_year("week_date").alias("week_code"),
                    cal.month0("week_date").alias("month_code")))
    layout = sparse.fit_layout(rows, ["holiday"],
                               ["store_code", "dept_code", "week_code", "month_code"])
    key = F.concat_ws("_", F.col("store_id").cast("string"), F.col("dept_id").cast("string"),
                      F.date_format("week_date", "yyyy-MM-dd"))
    return sparse.assemble(rows, layout).select(key.alias("row_key"), "entries"), layout


def sparse_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse entries of every proposal and every revenue panel row, with the layout width."""
    props, p_layout = assemble_proposals(spark, data_dir)
    weekly, w_layout = assemble_panel(spark, data_dir)
    return (props.select(F.lit("proposals").alias("source"),
                         F.col("proposal_id").alias("row_key"), "entries",
                         F.lit(p_layout.width).alias("width"))
            .unionByName(weekly.select(F.lit("dept_weekly_revenue").alias("source"), "row_key",
                                       "entries", F.lit(w_layout.width).alias("width"))))


def sparse_interactions(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    """Proposal entries plus the product of every pair of them, at compacted slots."""
    props, layout = assemble_proposals(spark, data_dir)
    index = sparse.fit_pair_index(props, "entries", layout.width, min_count)
    n_pairs = index.count()
    out = sparse.add_interactions(props, "proposal_id", "entries", layout.width, index)
    return out.select("proposal_id", "entries",
                      F.lit(layout.width + n_pairs).alias("width"))
