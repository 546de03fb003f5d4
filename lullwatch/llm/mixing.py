"""Interleave the documents of several sources in proportion to target weights.

Each source's documents are dealt into blocks. Time runs in slots of one
block. The i-th block of a source with weight w (counted from 0) may run from
slot i/w and must be done by slot (i+1)/w. Running the released block with the
earliest deadline in every slot meets all deadlines, so at any time each
source is less than one block away from its share.

Weights are whole numbers of slots in a cycle. The schedule of one cycle is
worked out once and repeats, so each document's place follows from its number
within its source by arithmetic. A source too small for that has windows of many
slots; each of its blocks runs in the middle of its window, between two slots
of the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.llm.frames import number_within, read_table
from lullwatch.sources.sinks import checkpoint

BLOCK_ROWS = 16  # documents in a block
CYCLE = 2000  # slots in a cycle, at least
LEAST_SLOTS = 20  # sources with fewer slots in a cycle run between them, since rounding would change their weight
FINE = 1024  # slots are numbered in steps of this, which leaves places between them
EVENNESS = 0.7  # default weights are sizes to this power, which lifts small sources


def slots_per_cycle(weights: Mapping[str, float], cycle: int = CYCLE) -> tuple[dict[str, int], dict[str, float]]:
    """Whole slots of the larger sources, which add up to the cycle, and the fraction of slots that the others get on top.

    The cycle is longer for many sources, so that some always have slots of their own.
    """
    cycle, total = max(cycle, 2 * LEAST_SLOTS * len(weights)), sum(weights.values())
    large = {name: weight for name, weight in weights.items() if weight / total * cycle >= LEAST_SLOTS}
    rate = cycle / sum(large.values())
    slots = {name: int(weight * rate) for name, weight in large.items()}
    for name in sorted(large, key=lambda name: (slots[name] - large[name] * rate, name))[:cycle - sum(slots.values())]:
        slots[name] += 1
    return slots, {name: weight * rate for name, weight in weights.items() if name not in large}


def schedule(slots: Mapping[str, int]) -> dict[str, list[int]]:
    """Slots of one cycle that each source's blocks run in, earliest deadline first."""
    cycle, plan = sum(slots.values()), {name: [] for name in slots}
    later = [(0, name, 0) for name in sorted(slots)]
    ready: list[tuple[int, str, int]] = []
    for now in range(cycle):
        while later and later[0][0] <= now:
            _, name, block = heapq.heappop(later)
            heapq.heappush(ready, (-(-(block + 1) * cycle // slots[name]), name, block))
        _, name, block = heapq.heappop(ready)
        plan[name].append(now)
        if block + 1 < slots[name]:
            heapq.heappush(later, ((block + 1) * cycle // slots[name], name, block + 1))
    return plan


def mixing_order(docs: DataFrame, weights: Mapping[str, float] | None = None,
                 repeat: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(doc_id, source, epoch, slot, place)``: sort by ``slot``, then ``place``, to read the mix.

    Documents of a source are shuffled by a hash of ``doc_id``. Every document
    takes part. Without ``repeat`` each is used once, and a source that has run
    out leaves its slots to the others. With ``repeat``, short sources start
    again (``epoch`` counts from 0) until every larger source is used up, so the
    weights hold to the end. Sources that ``weights`` doesn't name get the smallest
    weight in it. A NULL source counts as ''. ``weights`` and the list of
    sources pass through Spark's driver; their number is that of the feeds.
    """
    rows = checkpoint(docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("source")))
    sizes = {row["source"]: row["count"] for row in rows.groupBy("source").count().collect()}
    spark = docs.sparkSession
    schema = "source string, size long, share int, slots array<int>, rows long, rate double"
    if sizes:
        least = min(weights.values()) if weights else None
        chosen = {name: weights.get(name, least) if weights else size ** EVENNESS for name, size in sizes.items()}
        slots, between = slots_per_cycle(chosen)
        plan, cycle, rates = schedule(slots), sum(slots.values()), slots | between
        end = max(-(-sizes[name] // block_rows) / slots[name] for name in slots)  # in cycles
        table = [(name, size, slots.get(name), plan.get(name), max(size, round(end * rates[name] * block_rows)), float(rates[name]))
                 for name, size in sizes.items()]
    else:
        table, cycle = [], 1
    feeds = spark.createDataFrame(table, schema)
    numbered = number_within(rows, ["source"], ["doc_id"], "number").join(feeds, "source")
    epochs = F.ceil(F.col("rows") / F.col("size")) if repeat else F.lit(1)
    copies = numbered.withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs.cast("int") - 1))) \
        .withColumn("number", F.col("number") + F.col("epoch") * F.col("size")) \
        .withColumn("block", F.floor(F.col("number") / block_rows))
    if repeat:
        copies = copies.where(F.col("number") < F.col("rows"))
    turn = F.floor(F.col("block") / F.col("share"))
    slot = turn * cycle + F.get("slots", (F.col("block") - turn * F.col("share")).cast("int"))
    middle = F.floor((F.col("block") + 0.5) / F.col("rate") * cycle)
    return copies.select(
        "doc_id", "source", "epoch",
        F.when(F.col("share").isNotNull(), slot * FINE)
        .otherwise(middle * FINE + 1 + F.pmod(F.xxhash64("source"), F.lit(FINE - 1))).alias("slot"),
        (F.col("number") % block_rows).cast("int").alias("place"))


def document_slots(docs: DataFrame, weights: Mapping[str, float] | None = None,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(doc_id, slot, place)`` once for each ``doc_id``: where it stands in the mix without repeats."""
    return mixing_order(docs, weights, block_rows=block_rows).where("doc_id IS NOT NULL") \
        .groupBy("doc_id").agg(F.min(F.struct("slot", "place")).alias("at")).select("doc_id", "at.*")


def in_mixing_order(docs: DataFrame, weights: Mapping[str, float] | None = None,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All documents once, columns unchanged, sorted into the mix.

    Rows without a ``doc_id`` come last; rows that repeat one stand together.
    """
    order = document_slots(docs, weights, block_rows).select("doc_id", F.struct("slot", "place").alias("_at"))
    return docs.join(order, "doc_id", "left").orderBy(F.col("_at").asc_nulls_last()).select(docs.columns)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The whole corpus mixed to the default weights, short sources repeated."""
    return mixing_order(read_table(spark, tables, "documents"), repeat=True)
