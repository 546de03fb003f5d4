"""Lookups of a large, skewed table against a table that is unique on the key.

One moderator may send a third of all reminder requests, and one feed bot
may be the target of many. In a shuffle join every row of such a key goes
to one task. ``skew_aware_lookup`` finds the keys that hold more than half
of one partition's fair share of rows (so there are at most twice as many
such keys as partitions: a bounded list), broadcasts the matching rows of
the unique side for those keys only, and joins the remaining keys with an
ordinary shuffle join. No row is dropped or duplicated: the two parts hold
disjoint keys, and NULL keys go with the ordinary part.

``hot_key_sets`` finds the hot keys of several columns in one grouping-sets
aggregation (combined on each task before the shuffle), so a table looked
up on two columns is scanned once, not once per column.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_key_sets(facts: DataFrame, keys: list[str], partitions: int | None = None) -> dict[str, list]:
    """For each column in ``keys``, its values held by more than ``rows / (2 * partitions)`` rows.

    One aggregation with one grouping set per column plus the grand total;
    its result (one row per distinct value) stays on the executors, and at
    most ``2 * partitions`` values per column come back to the driver.
    """
    spark = facts.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    flags = [F.grouping(k).alias(f"_g{i}") for i, k in enumerate(keys)]
    counted = (facts.groupingSets([[k] for k in keys] + [[]], *keys)
                    .agg(F.count(F.lit(1)).alias("_n"), *flags)
                    .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        grand = F.lit(True)
        for i in range(len(keys)):
            grand = grand & (F.col(f"_g{i}") == 1)
        first = counted.where(grand).select("_n").first()
        if first is None:
            return {k: [] for k in keys}
        limit = first[0] / (2 * partitions)
        rows = counted.where(~grand & (F.col("_n") > F.lit(limit))).collect()
    finally:
        counted.unpersist()
    found: dict[str, list] = {k: [] for k in keys}
    for row in rows:
        for i, k in enumerate(keys):
            if row[f"_g{i}"] == 0 and row[k] is not None:
                found[k].append(row[k])
    return found


def hot_keys(facts: DataFrame, key: str, partitions: int | None = None) -> list:
    """Values of ``key`` with more than ``rows / (2 * partitions)`` rows."""
    return hot_key_sets(facts, [key], partitions)[key]


def skew_aware_lookup(facts: DataFrame, unique: DataFrame, key: str, how: str = "left",
                      partitions: int | None = None, hot: list | None = None) -> DataFrame:
    """``facts.join(unique, key, how)`` with hot keys of ``facts`` served by a broadcast.

    ``unique`` must hold each key at most once (checked by the callers'
    input validation), so its rows for the hot keys number at most the hot
    keys themselves. ``hot`` is the list from ``hot_keys`` when the caller
    has already found it.
    """
    if hot is None:
        hot = hot_keys(facts, key, partitions)
    if not hot:
        return facts.join(unique, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_side = F.broadcast(unique.where(F.col(key).isin(hot)))
    return (facts.where(is_hot).join(hot_side, key, how)
            .unionByName(facts.where(~is_hot).join(unique, key, how)))
