"""Per-tag usage table maintained from a stream of questions.

Redelivered questions are dropped by streaming deduplication on
``question_id`` (the state store remembers every id seen, so a copy is
ignored however late it arrives); the per-tag count and first/last times are
a streaming aggregate over the deduplicated rows.  Each micro-batch emits
the tags it changed with their new totals, and ``foreachBatch`` replaces
those tags' rows in the target table, bucketed by a hash of the tag so only
touched buckets are rewritten.  Offsets and state live in the checkpoint, so
a restart neither loses nor double-counts a question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_tags
from quarry.sources.ingest import QUESTION_SCHEMA, path_exists

BUCKETS = 64


def tag_usage(questions: DataFrame) -> DataFrame:
    """Streaming aggregate: distinct questions and first/last creation time per tag."""
    unique = questions.select("question_id", "tags", "created_at").dropDuplicates(["question_id"])
    per_tag = unique.select("question_id", "created_at",
                            F.explode(F.array_distinct(split_tags(F.col("tags")))).alias("tag"))
    return per_tag.groupBy("tag").agg(F.count(F.lit(1)).alias("n_questions"),
                                      F.min("created_at").alias("first_seen"),
                                      F.max("created_at").alias("last_seen"))


def upsert_tags(batch: DataFrame, target: str) -> None:
    """Replace the rows of the batch's tags; other buckets are left untouched."""
    spark = batch.sparkSession
    rows = batch.withColumn("bucket", F.pmod(F.xxhash64("tag"), F.lit(BUCKETS)).cast("int"))
    if path_exists(spark, target):
        existing = spark.read.parquet(target)
        touched = existing.join(rows.select("bucket").distinct(), "bucket", "left_semi")
        kept = touched.join(rows.select("tag"), "tag", "left_anti")
        rows = kept.unionByName(rows.select(*kept.columns))
    merged = rows.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(target))


def read_question_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                         max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(QUESTION_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_tag_usage(stream: DataFrame, target: str, checkpoint: str) -> None:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_tags(batch, target)

    query = (tag_usage(stream).writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_tag_usage(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("tag", "n_questions", "first_seen", "last_seen")
