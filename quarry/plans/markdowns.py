"""What markdowns do to revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import revenue
from quarry.operators.effects import slopes_beside_effects
from quarry.plans import forecast


def markdown_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each department sells per dollar of each markdown, apart from store and week differences.

    Missing markdowns are the store's median, or 0 where the store has none.
    """
    conditions = forecast.group_median_impute(spark, data_dir).select(
        "store_id", "week_date", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in revenue.MARKDOWNS))
    rows = forecast.panel(spark, data_dir).select(*revenue.PANEL_KEY, "weekly_amount").join(conditions, ["store_id", "week_date"])
    return slopes_beside_effects(rows, "dept_id", "store_id", "week_date", "weekly_amount", revenue.MARKDOWNS).select(
        F.col("dept_id").cast("int").alias("dept_id"), F.col("feature").alias("markdown"), "effect", "std_error", "n_rows")
