"""How long accounts stay active after sign-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def account_survival(accounts: DataFrame, cutoff: Column) -> DataFrame:
    """Share of each sign-up year's accounts still active after a number of days (Kaplan-Meier).

    ``accounts`` has ``created`` and ``latest_activity``. An account inactive at
    ``cutoff`` ended with its latest notice. The others were only followed until
    ``cutoff``: they count as at risk up to there. Accounts are reduced to counts by
    year and day before they are put in order.
    """
    signed, latest = F.col("created"), F.col("latest_activity")
    ended = latest.isNull() | (latest < cutoff)
    until = F.when(~ended, cutoff).otherwise(F.greatest(signed, latest))
    counts = accounts.where(signed < cutoff) \
        .groupBy(F.year(signed).alias("signup_year"), F.extract(F.lit("DAY"), until - signed).cast("bigint").alias("days")) \
        .agg(F.count("*").alias("left"), F.count_if(ended).alias("ended"))
    year = Window.partitionBy("signup_year")
    return counts.withColumn("at_risk", F.sum("left").over(year.orderBy(F.desc("days")))) \
        .where("ended > 0") \
        .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(year.orderBy("days"))) \
        .select("signup_year", "days", "at_risk", "ended", "survival")
