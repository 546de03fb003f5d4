"""On which days an account was active, as far as was known then, and when it fell silent.

A notice makes its author active from the day after it was stored until the
inactivity period after it was written has passed. An author's active days are
the union of these spans. Where the union ends, the account becomes inactive.
That day is known as soon as the last notice is, so nothing more has to arrive
for the alert to come due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS = "id long, spans array<struct<start: date, end: date, latest: timestamp_ntz>>"


def first_inactive_day(latest: Column, months: int) -> Column:
    """First day whose midnight minus ``months`` calendar months lies after ``latest``.

    The next day plus ``months`` is that day, unless the month is too short for it.
    """
    after = F.date_add(F.to_date(latest), 1)
    day = F.add_months(after, months)
    return F.when(F.add_months(day, -months) < after, F.date_add(day, 1)).otherwise(day)


def activity_spans(notices: DataFrame, months: int) -> DataFrame:
    """``(id, start, end, latest)``: active from ``start`` to before ``end``, by author and day of storage.

    A span without a day is kept if it starts where another may end, as its notice is the latest one then.
    """
    return notices.where(F.col("created").isNotNull()) \
        .groupBy(F.col("profile_id").alias("id"), F.date_add(F.to_date("modified"), 1).alias("start")) \
        .agg(F.max("created").alias("latest")) \
        .withColumn("end", first_inactive_day(F.col("latest"), months)).where("start <= end")


def merge_spans(spans: DataFrame) -> DataFrame:
    """``(id, spans)``: each author's spans, joined where they touch, in order of time."""
    in_time = Window.partitionBy("id").orderBy("start", "end")
    earlier = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") > earlier).cast("int"), F.lit(1))
    return spans.withColumn("apart", apart).withColumn("n", F.sum("apart").over(in_time.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("id", "n").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("latest").alias("latest")) \
        .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "latest"))).alias("spans"))


def alerts(merged: DataFrame, last_day) -> DataFrame:
    """``(id, alert_on, latest_activity)``: the ends of active spans up to ``last_day``."""
    return merged.select("id", F.explode("spans").alias("span")).where("span.start < span.end") \
        .where(F.col("span.end") <= F.lit(last_day)) \
        .select("id", F.col("span.end").alias("alert_on"), F.col("span.latest").alias("latest_activity"))
