"""Dashboard figures: counts, distinct authors, quantiles and heavy posters.

Quantiles use Spark's Greenwald-Khanna summary, whose rank error is
bounded deterministically by its accuracy setting. Counts are exact: the
exact answer here costs one more map-side-combined aggregation level, and
sketches such as HyperLogLog++ only bound their error with high
probability, which small groups break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.operators.activity import authors_since

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def inactive_count(local_ids: DataFrame, notices: DataFrame, cutoff: Column) -> DataFrame:
    """One row: inactive and never-active local accounts, as DOUBLE.

    A local account is active exactly when it wrote a notice created at or
    after the cutoff, so only recent notices are read for that part (the
    filter prunes Parquet row groups by their ``created`` statistics). The
    never-active part needs one narrow scan of the author column. Both
    counts are exact.
    """
    active = authors_since(notices, cutoff).select(F.col("profile_id").alias("id"), F.lit(True).alias("active"))
    ever = (notices.where(F.col("created").isNotNull()).select(F.col("profile_id").alias("id"))
                   .distinct().withColumn("ever", F.lit(True)))
    flags = local_ids.select("id").join(active, "id", "left").join(ever, "id", "left")
    return flags.agg(
        F.count_if(F.col("active").isNull()).cast("double").alias("inactive_estimate"),
        F.count_if(F.col("ever").isNull()).cast("double").alias("never_active_estimate"))


def monthly_active_authors(notices: DataFrame) -> DataFrame:
    """Distinct authors per calendar month of ``created``, counted exactly.

    A HyperLogLog++ sketch (``approx_count_distinct``) misses by one author
    in months with only a handful, which is far outside a relative bound,
    so the count is exact: notices are first reduced to distinct
    (month, author) pairs, combined on each task before the shuffle, and
    the pairs are then counted per month. The shuffle carries at most one
    row per author and month per task, not one per notice.
    """
    pairs = (notices.where(F.col("created").isNotNull())
                    .select(F.trunc("created", "month").alias("month"), "profile_id")
                    .distinct())
    return pairs.groupBy("month").agg(F.count(F.lit(1)).cast("double").alias("active_profiles"))


def activity_deciles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles of non-NULL ``latest_activity``; rank error at most about n / accuracy."""
    qs = F.array(*[F.lit(q) for q in DECILES])
    summary = latest.where(F.col("latest_activity").isNotNull()).agg(
        F.percentile_approx("latest_activity", qs, accuracy).alias("values"))
    return summary.select(F.posexplode("values").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).cast("double").alias("q"), "value")


def heavy_posters(notices: DataFrame, share: float) -> DataFrame:
    """Authors of more than ``share`` of all distinct notices, with their notice counts.

    Distinct notices per author are counted by aggregating on (author,
    notice_id) first, which spreads a prolific author over many tasks. The
    total is one number.
    """
    per = (notices.select("profile_id", "notice_id").distinct()
                  .groupBy("profile_id").agg(F.count(F.lit(1)).alias("n")))
    total = notices.select(F.count_distinct("notice_id")).first()[0]
    return (per.where(F.col("n") > F.lit(share * total))
               .select("profile_id", F.col("n").cast("double").alias("notices_estimate")))
