"""Access to the raw tables of the three workloads.

Tables are stored as Parquet, one dataset per table name, under a data
folder passed in by the caller.  Reading through Parquet keeps column pruning
and predicate pushdown available to every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVENUE_TABLES = ("dept_weekly_revenue", "store_conditions",
                  "revenue_forecast_requests", "holiday_calendar")
PROPOSAL_TABLES = ("proposals", "proposal_outcomes", "proposal_essays",
                   "proposal_resources")
QUESTION_TABLES = ("questions", "tag_priors")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """A pattern that only the table's path matches, for streams.

    A stream reads a table that is a single file only through a pattern; a
    folder of files works either way.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).proposals`` reads one table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
