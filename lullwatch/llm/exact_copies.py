"""Documents with the same text, found without moving the texts of all others.

The corpus stays in the parts in which it is read. Each part sends the sorted
short hashes of its texts, as Golomb codes, to the owners of their ranges. An
owner answers every part with a bitmap of the hashes that other parts hold too.
Only texts behind such a hash are then shuffled and compared byte by byte.

Texts are compared without white space.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.llm.frames import read_table, stored
from lullwatch.sources.sinks import fresh_dir

WHITE = " \t\n\x0b\x0c\r"
MAX_PARTS = 50_000  # parts of the corpus at most, so that messages stay worth sending
OWNER_HASHES = 1 << 22  # hashes that one owner compares, about
SPARE_BITS = 10  # one in 2 ** SPARE_BITS texts without a copy is suspected by chance


def golomb_encode(numbers: np.ndarray, span: int) -> tuple[int, bytes]:
    """Increasing numbers below ``span`` as codes of their gaps: the parameter's exponent and the bits.

    The high part of a gap is written in unary, the rest in binary. All high
    parts come first, which takes no more room and can be read in one go.
    """
    low = max(0, (span // len(numbers)).bit_length() - 1)
    gaps = np.diff(numbers, prepend=-1) - 1
    unary = np.zeros(int((gaps >> low).sum()) + len(gaps), np.uint8)
    unary[np.cumsum((gaps >> low) + 1) - 1] = 1
    rest = (gaps[:, None] >> np.arange(low)) & 1
    return low, np.packbits(np.concatenate([unary, rest.ravel().astype(np.uint8)])).tobytes()


def golomb_decode(count: int, low: int, code: bytes) -> np.ndarray:
    """The ``count`` numbers behind a code."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:count]
    rest = bits[ends[-1] + 1:][:count * low].reshape(count, low).astype(np.int64) << np.arange(low)
    return np.cumsum(((np.diff(ends, prepend=-1) - 1) << low) + rest.sum(axis=1) + 1) - 1


def shared_hashes(rows: DataFrame, bits: int, owner_bits: int) -> DataFrame:
    """``(part, again)``: for every part of ``(part, row, hash)``, a bitmap of its rows with a hash that occurs again.

    ``hash`` has ``bits`` bits; its highest ``owner_bits`` name the owner.
    ``again`` holds 64 rows a number. Parts without such rows are left out.
    """
    span = 1 << (bits - owner_bits)

    def send(key: tuple[pa.Scalar], part: pa.Table) -> pa.Table:
        hashes = np.unique(part["hash"].to_numpy())
        owners, starts = np.unique(hashes // span, return_index=True)
        sent = [(owner, len(some), *golomb_encode(some - owner * span, span))
                for owner, some in zip(owners.tolist(), np.split(hashes, starts[1:]))]
        return pa.table([*(pa.array(column) for column in zip(*sent)), pa.array([key[0].as_py()] * len(sent))],
                        ["owner", "hashes", "low", "code", "part"]).select(["owner", "part", "hashes", "low", "code"])

    def answer(messages: pa.Table) -> pa.Table:
        counts = messages["hashes"].to_pylist()
        hashes = np.concatenate([golomb_decode(*message) for message in zip(
            counts, messages["low"].to_pylist(), messages["code"].to_pylist())])
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        again = np.empty(len(hashes), bool)
        again[order] = np.r_[False, same] | np.r_[same, False]
        bitmaps = [np.packbits(some).tobytes() for some in np.split(again, np.cumsum(counts)[:-1])]
        return messages.select(["part", "owner", "hashes"]).append_column("bitmap", pa.array(bitmaps, pa.binary()))

    def receive(key: tuple[pa.Scalar], part: pa.Table, answers: pa.Table) -> pa.Table:
        _, place, times = np.unique(part["hash"].to_numpy(), return_inverse=True, return_counts=True)
        answers = answers.sort_by("owner")
        elsewhere = np.concatenate([np.unpackbits(np.frombuffer(bitmap, np.uint8))[:count] for bitmap, count in zip(
            answers["bitmap"].to_pylist(), answers["hashes"].to_pylist())]).astype(bool)
        rows = part["row"].to_numpy()[(elsewhere | (times > 1))[place]]
        marks = np.zeros(-(-(int(rows.max(initial=-1)) + 1) // 64) * 64, np.uint8)
        marks[rows] = 1
        again = np.packbits(marks, bitorder="little").view("<i8").tolist()
        return pa.table([pa.array([key[0].as_py()] if again else [], pa.int64()),
                         pa.array([again] if again else [], pa.list_(pa.int64()))], ["part", "again"])

    answers = rows.groupBy("part").applyInArrow(send, "owner long, part long, hashes long, low long, code binary") \
        .groupBy("owner").applyInArrow(answer, "part long, owner long, hashes long, bitmap binary")
    return rows.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(receive, "part long, again array<long>")


def mark_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``, which replace columns of these names.

    Of documents with the same text, the longest as written stays, then that with
    the smallest ``doc_id``; ``keep_id`` names it. Exactly one row of each group is
    ``kept``, also where a ``doc_id`` is repeated or NULL (which comes last). A
    NULL text counts as empty, and all texts without a word are equal. An
    empty table gives an empty result.

    The corpus is written once to the shared folder, bucketed by its parts. A
    part's bitmap therefore goes to the part, and texts stay where they are.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "copies")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bare = F.translate(F.coalesce("doc.text", F.lit("")), WHITE, "")
    numbered = docs.coalesce(MAX_PARTS).select(F.struct(*docs.columns).alias("doc")).select(
        "doc", F.spark_partition_id().cast("long").alias("part"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("row"),
        F.xxhash64(bare).alias("hash"), F.sha2(bare.cast("binary"), 256).alias("text_sha256"))
    name = f"copies_{uuid.uuid4().hex}"
    numbered.write.bucketBy(min(partitions, MAX_PARTS), "part").option("path", folder).saveAsTable(name)
    corpus = spark.table(name)
    size = corpus.count()
    owner_bits = max(partitions, size // OWNER_HASHES).bit_length()
    bits = min(62, max(size.bit_length(), owner_bits) + SPARE_BITS)
    again = shared_hashes(corpus.select("part", "row", F.shiftrightunsigned("hash", 64 - bits).alias("hash")), bits, owner_bits)
    suspected = corpus.join(again.hint("shuffle_hash"), "part").where(F.getbit(
        F.get("again", F.shiftright("row", 6).cast("int")), (F.col("row") % 64).cast("int")) == 1)
    best = F.struct(-F.length(F.coalesce("doc.text", F.lit(""))), F.col("doc.doc_id").isNull(), "doc.doc_id", "part", "row")
    groups = stored(suspected.groupBy("text_sha256", bare.alias("bytes")).agg(F.min(best).alias("best"), F.count("*").alias("copies"))
                    .where("copies > 1").select("text_sha256", "best.doc_id", "best.part", "best.row", "copies"), "copy-groups")
    spark.sql(f"DROP TABLE {name}")  # only its name: the files are still read
    found = spark.read.schema(corpus.schema).parquet(folder).alias("d").join(groups.alias("g"), "text_sha256", "left")
    alone = F.col("copies").isNull()
    new = {"text_sha256": F.col("text_sha256"),
           "keep_id": F.when(alone, F.col("doc.doc_id")).otherwise(F.col("g.doc_id")),
           "group_size": F.coalesce("copies", F.lit(1).cast("long")),
           "kept": alone | ((F.col("d.part") == F.col("g.part")) & (F.col("d.row") == F.col("g.row")))}
    return found.select(*(F.col(f"doc.`{c}`") for c in docs.columns if c not in new),
                        *(value.alias(c) for c, value in new.items()))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each text; see ``mark_copies``."""
    marked = mark_copies(docs.select(F.struct("*").alias("_row"), "doc_id", "text"))
    return marked.where("kept").select("_row.*")


def copied_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which one with the same text stays."""
    return mark_copies(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text")
