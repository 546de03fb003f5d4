"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the document's word shingles. Documents whose fingerprints differ in
few bits are linked, and linked documents form a group.

Close pairs are found without comparing all pairs. The 64 bits are cut into
more blocks than bits may differ, so some blocks of a close pair are equal;
fingerprints are compared only where they agree on a whole set of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.llm.frames import connected_components, read_table, stored
from lullwatch.sources.sinks import checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3  # fingerprints that differ in at most so many bits are linked
SPARE_BLOCKS = 2  # blocks that a close pair is sure to share
CELL_ROWS = 1000  # fingerprints of one bucket that are compared in one piece
HASH_ROWS = 50_000  # hashes unpacked to bits at a time


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of UTF-8 text: 0 without words, and one shingle if it has too few.

    Only the letters A-Z are lower-cased; words are split at ASCII white space.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASH_ROWS):
        part = hashes[at:at + HASH_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits, text_hash)`` for every document, the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64)), batch.column(2)],
                ["doc_id", "bits", "text_hash"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.xxhash64("text")) \
        .mapInArrow(run, "doc_id long, bits long, text_hash long")


def block_masks(max_bits: int = MAX_BITS, spare: int = SPARE_BLOCKS) -> list[int]:
    """Bit masks of every set of ``spare`` blocks out of ``max_bits + spare``, as signed longs."""
    edges = np.linspace(0, 64, max_bits + spare + 1).astype(int)
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, spare)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def spanning_links(ids: np.ndarray, bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that hold together whatever is close in one cell: fewer than it has rows."""
    left, links = np.arange(len(ids)), []
    while len(left):  # walk from one row to all it reaches, then start again with the rest
        seed, left = left[0], left[1:]
        edge = [seed]
        while edge and len(left):
            at = edge.pop()
            near = np.bitwise_count(bits[left] ^ bits[at]) <= max_bits
            links += [(int(ids[at]), int(ids[other])) for other in left[near]]
            edge += left[near].tolist()
            left = left[~near]
    return links


def close_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all ``(id, bits)`` rows with close fingerprints.

    Fingerprints must be distinct. A bucket of more than ``CELL_ROWS`` is cut
    into parts, and each two parts are compared in a task of their own, so
    no task holds more than two parts and no close pair is missed.
    """
    masks = F.array(*(F.lit(mask) for mask in block_masks(max_bits)))
    keyed = marks.select("id", "bits", F.posexplode(masks).alias("set", "mask")) \
        .select("id", "bits", "set", F.col("bits").bitwiseAND(F.col("mask")).alias("key"))
    shared = keyed.groupBy("set", "key").count().where("count > 1")
    parts = F.ceil(F.col("count") / CELL_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    cells = keyed.join(shared, ["set", "key"]).withColumn("parts", parts).withColumn("mine", mine) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .groupBy("set", "key", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")) \
        .agg(F.collect_list("id").alias("ids"), F.collect_list("bits").alias("all_bits")) \
        .where(F.size("ids") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for ids, bits in zip(batch.column(0), batch.column(1))
                     for link in spanning_links(ids.values.to_numpy(), bits.values.to_numpy(), max_bits)]
            a, b = zip(*set(found)) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return cells.select("ids", "all_bits").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, bits, text_hash, component_id)``: each document with the smallest ``doc_id`` of its group.

    Documents without words share the fingerprint 0 and so form one group.
    Rows that repeat a ``doc_id`` are all returned; a NULL ``doc_id`` joins the
    group of its fingerprint. An empty table gives an empty result.
    """
    marked = checkpoint(with_fingerprints(docs, shingle))
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("id"))
    joined = connected_components(close_links(first.where("id IS NOT NULL"), max_bits))
    groups = first.join(joined, F.col("id") == F.col("node"), "left") \
        .select("bits", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "bits").select("doc_id", "bits", "text_hash", "component_id")


def keep_first(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, that with the smallest ``doc_id``; columns are unchanged.

    Of rows that share this ``doc_id``, or where all are NULL, one stays too.
    """
    found = near_duplicates(docs, shingle, max_bits)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    # Groups are told apart by the fingerprint where they have no id.
    group = [F.col("component_id").alias("group"), F.when(F.col("component_id").isNull(), F.col("bits")).alias("bits")]
    copies = found.groupBy(*group, row.alias("row")).agg(F.count("*").alias("times"))
    first = copies.groupBy("group", "bits").agg(F.min("row").alias("first"))
    same = F.col("c.group").eqNullSafe(F.col("f.group")) & F.col("c.bits").eqNullSafe(F.col("f.bits"))
    judged = stored(copies.alias("c").join(first.alias("f"), same)
                    .select("row.doc_id", "row.text_hash", "times", (F.col("row") == F.col("first")).alias("stays")), "near-duplicates")

    def those(wanted: DataFrame, how: str) -> DataFrame:
        wanted = wanted.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        return docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), how)

    kept = those(judged.where("NOT stays OR times > 1"), "left_anti")
    repeated = judged.where("stays AND times > 1")
    if not repeated.isEmpty():
        kept = kept.unionByName(those(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(docs.columns)


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
