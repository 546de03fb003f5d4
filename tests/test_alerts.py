"""Alerts don't depend on how notices arrive, nor on stops."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lullwatch.operators.alerts import first_inactive_day
from lullwatch.sources import changes
from lullwatch.streaming import alerts


def test_first_inactive_day_is_the_first(spark):
    for months in (1, 3, 12):
        days = spark.range(1500).select(F.date_add(F.lit("2019-01-01"), F.col("id").cast("int")).cast("timestamp_ntz").alias("t")) \
            .select("t", first_inactive_day(F.col("t"), months).alias("day"))
        silent = lambda day: F.add_months(day, -months).cast("timestamp_ntz") > F.col("t")
        assert days.where(~silent(F.col("day")) | silent(F.date_sub("day", 1))).count() == 0


def test_arrival_in_any_order_and_with_a_stop_gives_the_same_alerts(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(changes, "BASE_AFTER", 3)
    tables = f"{data_dir}/odd"
    expected = alerts.inactivity_alert_stream(spark, tables).collect()
    for name in ("profiles", "accounts"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    notices = spark.read.parquet(f"{tables}/notices.parquet").withColumn("part", F.pmod(F.xxhash64("notice_id", "created"), F.lit(6)))
    for part in (4, 1, 5, 0, 2, 3):  # later notices come with earlier ones; the stream is stopped twice
        notices.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/notices.parquet")
        if part in (1, 2, 3):
            found = alerts.inactivity_alert_stream(spark, scratch, work_dir=f"{scratch}/work", files_per_batch=1)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(map(tuple, expected))


def test_newest_change_of_a_key_counts(spark, scratch, monkeypatch):
    monkeypatch.setattr(changes, "BASE_AFTER", 2)
    log = changes.ChangeLog(spark, f"{scratch}/log", "id", T.StructType.fromDDL("id long, value string"))
    assert log.read().count() == 0
    for batch in range(6):
        rows = spark.createDataFrame([(0, f"v{batch}"), (batch, f"v{batch}")][:1 + (batch > 0)], log.schema)
        log.write(batch, rows)
        log.write(batch, rows)  # repeated after a stop
    assert dict(map(tuple, log.read().collect())) == {0: "v5", 1: "v1", 2: "v2", 3: "v3", 4: "v4", 5: "v5"}
    assert dict(map(tuple, log.read(before=5).collect()))[0] == "v4"
