"""Helpers the corpus operators share: reading tables, numbering rows, joining groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lullwatch.sources.sinks import checkpoint, fresh_dir

SPAN = 10_000  # neighbouring keys whose values are summed up in one task
BUCKETS = 1024  # hash buckets in which the rows of one group are numbered side by side


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    Spark then knows their size, so a join broadcasts them only if they are
    below its broadcast threshold.
    """
    folder = fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def number_within(rows: DataFrame, group: Sequence[str], key: Sequence[str],
                  name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over the rows of each group, in an order shuffled by ``key``.

    A group of any size is numbered by many tasks: its rows are dealt into hash
    buckets, each bucket is numbered by itself, and starts where the buckets
    before it end. ``rows`` is read twice, so it should be cheap to recompute
    or stored. Group columns must not be NULL.
    """
    dealt = rows.withColumn("_hash", F.xxhash64(*key)) \
        .withColumn("_bucket", F.pmod(F.col("_hash"), F.lit(BUCKETS)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_bucket")
    starts = dealt.groupBy(*group, "_bucket").count() \
        .withColumn("_start", F.sum("count").over(before) - F.col("count")).drop("count")
    inside = Window.partitionBy(*group, "_bucket").orderBy("_hash", *key)
    return dealt.withColumn("_place", F.row_number().over(inside) - 1) \
        .join(starts, [*group, "_bucket"]) \
        .withColumn(name, F.col("_start") + F.col("_place")) \
        .drop("_hash", "_bucket", "_start", "_place")


def total_before(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows with a smaller ``key``, a whole number that doesn't repeat.

    Stretches of ``SPAN`` keys are summed up side by side. Only one sum for each passes through a single task.
    """
    dealt = rows.withColumn("_span", F.floor(F.col(key) / SPAN))
    earlier = lambda window, order: window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_span").agg(F.sum(value).alias("_sum")).select(
        "_span", F.coalesce(F.sum("_sum").over(earlier(Window, "_span")), F.lit(0)).alias("_start"))
    return dealt.join(starts, "_span") \
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(earlier(Window.partitionBy("_span"), key)), F.lit(0))) \
        .drop("_span", "_start")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    ``component`` is the smallest node that can be reached. Each round points
    every node's larger neighbours, then its smaller ones, at its smallest
    neighbour, until only stars are left; the number of rounds grows with the
    logarithm of the longest chain. Rounds are stored in the shared folder.
    """
    def star(pairs: DataFrame, takes) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low")) \
            .withColumn("low", F.least("a", "low"))
        moved = pairs.join(lowest, "a").where(takes).select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.unionByName(lowest.select("a", F.col("low").alias("b"))) \
            .where("a != b").distinct()

    def shape(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    pairs = checkpoint(links.where("a != b")
                       .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := shape(pairs)) != before and now[0]:
        before = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both, F.col("b") > F.col("a"))
        pairs = checkpoint(star(large, F.lit(True)))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
