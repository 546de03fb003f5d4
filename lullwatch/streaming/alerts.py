"""Alerts for accounts that fall silent, while notices arrive as a stream.

Each micro-batch adds its notices to the active spans of their authors and
stores the authors it changed. The end of a span is an alert that comes due on
its own day; a notice that arrives before moves it. What an author's spans are doesn't
depend on the order in which notices arrive, and adding one twice changes
nothing, so a micro-batch that is repeated after a stop does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lullwatch import settings
from lullwatch.operators import activity
from lullwatch.operators.alerts import SPANS, activity_spans, alerts, merge_spans
from lullwatch.sources import schemas
from lullwatch.sources.changes import ChangeLog
from lullwatch.sources.sinks import fresh_dir
from lullwatch.sources.tables import load
from lullwatch.sources.versions import finished, publish
from lullwatch.streaming.notices import file_stream


def start_activity_spans(notices: DataFrame, log: ChangeLog, months: int, checkpoint_dir: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep ``log``, a table of ``SPANS``, current from a notice stream."""
    def add(batch: DataFrame, number: int) -> None:
        new = activity_spans(batch, months)
        known = log.read(before=number).join(new.select("id").distinct(), "id", "left_semi") \
            .select("id", F.explode("spans").alias("span")).select("id", "span.*")
        log.write(number, merge_spans(new.unionByName(known)))

    return (notices.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True})).start())


def inactivity_alert_stream(spark: SparkSession, tables_dir: str, last_day=settings.AS_OF, months: int = settings.MONTHS,
                            work_dir: str | None = None, pattern: str = "notices.parquet",
                            files_per_batch: int | None = None) -> DataFrame:
    """Catch up with the notice files of ``tables_dir`` and publish the alerts of local accounts due by ``last_day``.

    Columns: ``id``, ``alert_on`` and ``latest_activity``. ``work_dir`` holds the
    spans, the stream's progress and the published alerts; reusing it resumes the
    stream. Another ``months`` needs another ``work_dir``.
    """
    work_dir = work_dir or fresh_dir(spark, "inactivity_alert_stream")
    log = ChangeLog(spark, f"{work_dir}/spans", "id", T.StructType.fromDDL(SPANS))
    start_activity_spans(file_stream(spark, tables_dir, schemas.NOTICES, pattern, files_per_batch), log, months,
                         f"{work_dir}/checkpoint").awaitTermination()
    local = activity.local_profiles(load(spark, tables_dir, "profiles", ["id"]), load(spark, tables_dir, "accounts", ["id"]))
    publish(spark, f"{work_dir}/alerts", {"alerts": alerts(log.read(), last_day).join(local, "id", "left_semi")})
    return published_alerts(spark, work_dir)


def published_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alerts last published in ``work_dir``."""
    return spark.read.schema("id long, alert_on date, latest_activity timestamp_ntz") \
        .parquet(f"{finished(spark, f'{work_dir}/alerts')[0]}/alerts")
