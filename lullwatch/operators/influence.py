"""How much the community asks for an account (PageRank over reminder requests)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.columns import has_email
from lullwatch.sources.sinks import checkpoint

PASSED_ON = 0.85  # share of a score that goes to the accounts that its owner asks for
PRECISION = 1e-12  # share of all scores that may still be under way in the end


def reminder_links(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(sender, target)``, once for every account that asked for another one that has an email."""
    asked = requests.select(F.col("sender_id").alias("sender"), "target_nickname").distinct()
    targets = accounts.where(has_email(F.col("email"))).select(F.col("id").alias("target"), F.col("nickname").alias("target_nickname"))
    return asked.join(targets, "target_nickname").join(accounts.select(F.col("id").alias("sender")), "sender", "left_semi") \
        .where("sender != target").select("sender", "target")


def community_scores(links: DataFrame, passed_on: float = PASSED_ON, precision: float = PRECISION) -> DataFrame:
    """``(id, score)`` of all accounts with a link; scores are positive and add up to 1.

    Every account starts with the same amount, keeps it as its score, and passes
    a share of what it received on to those it asks for, until next to nothing
    moves. What accounts without links would hand to all alike changes all
    scores by one factor, so it is left out and the scores are scaled in the end.
    Only accounts that received something take part in the next step.
    """
    links = checkpoint(links.distinct())
    weighted = checkpoint(links.join(links.groupBy("sender").agg((passed_on / F.count("*")).alias("share")), "sender"))
    moved = [checkpoint(links.select(F.explode(F.array("sender", "target")).alias("id")).distinct().withColumn("amount", F.lit(1.0)))]
    total = under_way = moved[0].count()
    while under_way > precision * total:
        received = weighted.join(moved[-1], F.col("sender") == F.col("id")) \
            .groupBy(F.col("target").alias("id")).agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
        moved.append(checkpoint(received))
        under_way = moved[-1].agg(F.sum("amount")).first()[0] or 0.0
        total += under_way
    return reduce(DataFrame.unionByName, moved).groupBy("id").agg((F.sum("amount") / F.lit(total)).alias("score"))
