"""Current weekly revenue table maintained from a stream of reports.

``foreachBatch`` upserts each micro-batch into the target table, which is
partitioned by week and keeps the latest report per (store, dept, week).  The
stream itself holds no state, so late restatements are never dropped and the
checkpoint doesn't grow with the keys.  A restart resumes after the last
committed batch; replaying a batch writes the same rows again, which the
upsert absorbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.ingest import REVENUE_SCHEMA, upsert_latest


def read_report_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                       max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REVENUE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_revenue_upserts(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Process everything available now into ``target`` and stop."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, target)

    query = (stream.writeStream
             .foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
