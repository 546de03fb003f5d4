"""Streaming jobs over arriving reminder requests: live statuses and the outbox.

Requests are de-duplicated by ``request_id`` in Spark's checkpointed
state, without a watermark, so a request delivered again at any later time
emits nothing new. Each micro-batch is resolved against the static account
tables and written to its own folder named by the micro-batch id; a
micro-batch replayed after a failure replaces its own result, so every
request appears in the output exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lullwatch import settings
from lullwatch.operators import reminders
from lullwatch.sources import schemas
from lullwatch.sources.sinks import fresh_dir
from lullwatch.sources.tables import assert_unique_columns, load
from lullwatch.sources.versions import finished, publish
from lullwatch.plans.reminders import templates_for_join
from lullwatch.streaming.notices import file_stream


def new_requests(requests: DataFrame) -> DataFrame:
    """Requests not seen before in this stream's lifetime."""
    return requests.dropDuplicates(["request_id"])


def start_batches(stream: DataFrame, out_dir: str, checkpoint_dir: str, transform,
                  trigger: dict | None = None) -> StreamingQuery:
    """Write ``transform(micro_batch)`` to ``out_dir/batch=<id>`` for each micro-batch."""
    def store_batch(batch: DataFrame, batch_id: int) -> None:
        # The lookups run a few actions on the micro-batch; compute it once.
        batch.persist()
        try:
            publish(batch.sparkSession, f"{out_dir}/batch={batch_id}", {"rows": transform(batch)})
        finally:
            batch.unpersist()

    return (stream.writeStream.outputMode("append")
            .foreachBatch(store_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All finished micro-batch folders under ``out_dir`` (empty if none yet)."""
    batches = finished(spark, f"{out_dir}/batch=*")
    return spark.read.parquet(*(f"{batch}/rows" for batch in batches)) if batches else spark.createDataFrame([], schema)


def request_status_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          pattern: str = "reminder_requests.parquet") -> DataFrame:
    """Statuses of arriving requests, one row per request_id, until caught up."""
    work_dir = work_dir or fresh_dir(spark, "request_status_stream")
    accounts = load(spark, tables_dir, "accounts", ["id", "nickname", "email", "language"])

    def judge(batch: DataFrame) -> DataFrame:
        return reminders.request_status(batch, accounts).select("request_id", "recipient_id", "status")

    stream = new_requests(file_stream(spark, tables_dir, schemas.REMINDER_REQUESTS, pattern))
    start_batches(stream, f"{work_dir}/out", f"{work_dir}/checkpoint", judge).awaitTermination()
    return read_batches(spark, f"{work_dir}/out", "request_id bigint, recipient_id bigint, status string")


def reminder_outbox_stream(spark: SparkSession, tables_dir: str, base_url: str = settings.BASE_URL,
                           domain: str = settings.DOMAIN,
                           default_language: str = settings.DEFAULT_LANGUAGE,
                           work_dir: str | None = None,
                           pattern: str = "reminder_requests.parquet") -> DataFrame:
    """Composed messages for arriving requests, exactly once per request, until caught up."""
    work_dir = work_dir or fresh_dir(spark, "reminder_outbox_stream")
    accounts = load(spark, tables_dir, "accounts", ["id", "nickname", "email", "language"])
    assert_unique_columns(accounts, ["id", "nickname"], "accounts")
    profiles = load(spark, tables_dir, "profiles", ["id", "display_name"])
    templates = templates_for_join(spark, tables_dir, default_language)

    def compose(batch: DataFrame) -> DataFrame:
        return reminders.reminder_outbox(batch, accounts, profiles, templates, base_url, domain,
                                         default_language)

    stream = new_requests(file_stream(spark, tables_dir, schemas.REMINDER_REQUESTS, pattern))
    start_batches(stream, f"{work_dir}/out", f"{work_dir}/checkpoint", compose).awaitTermination()
    return read_batches(
        spark, f"{work_dir}/out",
        "request_id bigint, sender_id bigint, recipient_id bigint, email string, language string, "
        "subject string, body string, headers map<string,string>")
