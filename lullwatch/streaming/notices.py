"""Streaming jobs over arriving notices: latest activity and the inactive set.

Notices arrive as Parquet files in a landing folder. A streaming
aggregation keeps each author's running maximum of ``created`` in Spark's
checkpointed state store (one entry per author, however many notices),
with no watermark: late rows are never discarded, and since a maximum only
grows, a late row can only raise an author's latest activity. Each micro-
batch stores the maxima it changed, so its cost depends on the batch and not on
the table. A micro-batch replayed after a failure stores the same again.
Progress (files read, state) lives in the checkpoint folder, so a stopped job
resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lullwatch import settings
from lullwatch.functions.columns import inactivity_cutoff, inactivity_months
from lullwatch.operators import activity, inactivity
from lullwatch.plans.incremental import LATEST_SCHEMA, REPORT_SCHEMA
from lullwatch.sources import schemas
from lullwatch.sources.changes import ChangeLog
from lullwatch.sources.sinks import fresh_dir, is_folder
from lullwatch.sources.tables import load


def file_stream(spark: SparkSession, source_dir: str, schema, pattern: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir``, read in order with ``schema``.

    ``pattern`` selects files by name; if it names a folder there, all files
    arriving in that folder are read.
    """
    if "*" not in pattern and is_folder(spark, f"{source_dir}/{pattern}"):
        source_dir, pattern = f"{source_dir}/{pattern}", "*.parquet"
    stream = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(source_dir)


def running_latest(notices: DataFrame) -> DataFrame:
    """Streaming per-author maximum of ``created`` (emitted for changed authors)."""
    return notices.groupBy("profile_id").agg(F.max("created").alias("latest_activity"))


def start_latest_activity(notices: DataFrame, log: ChangeLog, checkpoint_dir: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep ``log`` (profile_id, latest_activity) current from a notice stream."""
    return (running_latest(notices).writeStream.outputMode("update")
            .foreachBatch(lambda changed, batch: log.write(batch, changed))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def start_inactive_set(notices: DataFrame, local_ids: DataFrame, log: ChangeLog,
                       cutoff: Column, checkpoint_dir: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep ``inactive`` current in ``log``, which has a row for every local account from the start."""
    def write(changed: DataFrame, batch: int) -> None:
        local = changed.withColumnRenamed("profile_id", "id").join(local_ids, "id", "left_semi")
        log.write(batch, local.withColumn("inactive", inactivity.is_inactive(cutoff)))

    return (running_latest(notices).writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def latest_activity_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           pattern: str = "notices.parquet") -> DataFrame:
    """Run the latest-activity stream over the notice files of ``tables_dir`` until caught up.

    ``work_dir`` holds the keyed result table and the checkpoint; reusing it
    resumes the stream instead of starting over.
    """
    work_dir = work_dir or fresh_dir(spark, "latest_activity_stream")
    log = ChangeLog(spark, f"{work_dir}/table", "profile_id", LATEST_SCHEMA)
    start_latest_activity(file_stream(spark, tables_dir, schemas.NOTICES, pattern),
                          log, f"{work_dir}/checkpoint").awaitTermination()
    return log.read()


def inactivity_report_stream(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                             months=settings.MONTHS, work_dir: str | None = None,
                             pattern: str = "notices.parquet") -> DataFrame:
    """Run the inactive-set stream over the notice files of ``tables_dir`` until caught up."""
    work_dir = work_dir or fresh_dir(spark, "inactivity_report_stream")
    local = activity.local_profiles(load(spark, tables_dir, "profiles", ["id"]),
                                    load(spark, tables_dir, "accounts", ["id"]))
    log = ChangeLog(spark, f"{work_dir}/table", "id", T.StructType([*REPORT_SCHEMA, T.StructField("inactive", T.BooleanType())]))
    if log.is_empty():
        # Before any notice, all are inactive. The stream numbers its batches from 0.
        log.write(-1, local.select("id", F.lit(None).cast("timestamp_ntz").alias("latest_activity"), F.lit(True).alias("inactive")))
    cutoff = inactivity_cutoff(inactivity_months(months), as_of)
    start_inactive_set(file_stream(spark, tables_dir, schemas.NOTICES, pattern),
                       local, log, cutoff, f"{work_dir}/checkpoint").awaitTermination()
    return log.read().where("inactive").drop("inactive")
