"""Which account a misspelt nickname probably meant.

Two texts that differ in at most two edits have a text in common that remains
when up to two characters are deleted from each. Targets and nicknames are joined on
hashes of these remainders, so only likely pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lullwatch.operators.audit import with_folded
from lullwatch.sources.sinks import checkpoint

MAX_EDITS = 2  # characters to insert, delete or replace
BEGINNING = 32  # characters that remainders are made from; the whole text is compared in the end
HASHES = 1 << 40  # different hashes of remainders, five bytes each when shuffled; texts with equal ones are compared anyway


def remainders(text: Column, deletions: int = MAX_EDITS) -> Column:
    """The different texts left of ``text``, or of its beginning, after up to ``deletions`` deletions."""
    found = F.array(F.substring(text, 1, BEGINNING))
    for _ in range(deletions):
        # Deleting the character after the last one leaves the text as it is.
        found = F.array_distinct(F.flatten(F.transform(found, lambda t: F.transform(
            F.sequence(F.lit(0), F.length(t)), lambda i: F.concat(F.substr(t, F.lit(1), i), F.substr(t, i + 2))))))
    return found


def suggest_targets(requests: DataFrame, accounts: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The accounts nearest to each requested target that no account's folded nickname equals.

    Columns: ``target_nickname``, ``suggested_id``, ``suggested_nickname``,
    ``distance`` and ``requests``, the number of requests for this target. All
    accounts at the smallest distance are listed, if that is at most ``max_edits``.
    """
    asked = requests.where(F.col("target_nickname").isNotNull()) \
        .groupBy("target_nickname").agg(F.count_distinct("request_id").alias("requests"))
    known = with_folded(accounts.select("id", "nickname"), "nickname")
    missed = checkpoint(with_folded(asked, "target_nickname").where("folded != ''").join(known, "folded", "left_anti"))

    def hashed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col("folded").alias(name)).distinct() \
            .select(name, F.explode(remainders(F.col(name), max_edits)).alias("rest")) \
            .withColumn("rest", F.pmod(F.xxhash64("rest"), F.lit(HASHES)))

    distance = F.levenshtein(F.col("folded"), F.col("name"), max_edits)
    # Remainders are many times larger than the names, which Spark can't foresee, so it isn't left to broadcast them.
    near = hashed(missed, "folded").join(hashed(known, "name").hint("merge"), "rest").select("folded", "name").distinct() \
        .withColumn("distance", distance).where("distance > 0") \
        .withColumn("place", F.rank().over(Window.partitionBy("folded").orderBy("distance"))).where("place = 1")
    return missed.join(near.join(known.withColumnRenamed("folded", "name"), "name"), "folded").select(
        "target_nickname", F.col("id").alias("suggested_id"), F.col("nickname").alias("suggested_nickname"), "distance", "requests")
