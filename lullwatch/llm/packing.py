"""Pack tokenized documents into training sequences of a fixed length.

A document is its token ids and an end mark. It is cut into full sequences
and a rest. Where an order of the documents is wanted, such as a mix of
sources, sequences follow it: the pieces are cut into parts along that order,
and each part is packed by itself. The number of rests of each length in a part
decides, by cutting stock, which lengths share a sequence.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.llm.cutting_stock import cutting_stock
from lullwatch.llm.frames import read_table, total_before
from lullwatch.sources.sinks import checkpoint

SEQUENCE = 1024  # tokens in a sequence
END = 0  # id that ends a document
STEP = 8  # lengths are grouped in steps of so many tokens when patterns are sought
SHORT = 64  # pieces of fewer tokens fill the gaps by their exact length
PART_PIECES = 8000  # pieces packed together, about
LEAST_PIECES, LEAST_PARTS = 500, 16  # a small corpus is cut finer, into so many parts at most
RANGES = 8  # ranges of slots that are counted for each part
SLOTS = 1 << 40  # places that documents without an order are shuffled over
GOLDEN = 0.6180339887498949  # multiples of it are spread evenly between whole numbers
RANKS = "byte_bpe_50k.tiktoken"  # vocabulary file, one token and its rank per line
TOKENIZER = "byte_bpe_50k.json"  # the tokenizer's description, which names tokens outside the vocabulary
# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


Vocabulary = tuple[bytes, str]  # content of the rank file and of the tokenizer's description


@lru_cache(maxsize=2)
def encoding(ranks: bytes, description: str) -> tiktoken.Encoding:
    """Byte-pair encoding from a rank file and the tokens added to it; each process builds it once."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=SPLIT,
                             special_tokens={token["content"]: token["id"] for token in json.loads(description)["added_tokens"]},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


described = lru_cache(maxsize=2)(Tokenizer.from_str)


def encode(text: str, vocabulary: Vocabulary) -> list[int]:
    """Token ids of any text.

    The fast encoder can't split very long runs of white space; the slower one, which gives the same ids, can.
    """
    try:
        return encoding(*vocabulary).encode(text, allowed_special="all")
    except ValueError:
        return described(vocabulary[1]).encode(text, add_special_tokens=False).ids


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The vocabulary in ``tokenizer_dir``, or else in the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS), "rb") as ranks, open(os.path.join(folder, TOKENIZER), encoding="utf-8") as description:
        return ranks.read(), description.read()


def cut_documents(docs: DataFrame, vocabulary: Vocabulary, sequence: int = SEQUENCE) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens)``: the pieces of every tokenized document."""
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or "", shipped.value), END], "<u4")
                rows += [(doc_id, at, len(part), zlib.crc32(part.tobytes()), len(ids))
                         for at in range(0, len(ids), sequence) for part in (ids[at:at + sequence],)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [[]] * 5)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def arrange(lengths: np.ndarray, sequence: int = SEQUENCE, step: int = STEP) -> np.ndarray:
    """The sequence, counted from 0, that each piece goes to; sequences follow the order of the pieces.

    Patterns are sought for all but short pieces. Each pattern's sequences are
    spread evenly, and pieces of one length take their places in order. Short
    pieces then go, by their exact length, to the nearest sequence with room,
    or to a new one if there is none.
    """
    room, short = sequence // step, lengths < SHORT
    sizes = np.where(short, 0, np.minimum(-(-lengths // step), room))
    patterns = cutting_stock(Counter(sizes[~short].tolist()), room)
    kind = np.repeat(np.arange(len(patterns)), np.array([times for _, times in patterns], np.int64))
    # Patterns start at different fractions of their distance, so that rare ones don't meet in one place.
    moment = np.concatenate([np.empty(0), *((np.arange(times) + (i + 1) * GOLDEN % 1) / times
                                            for i, (_, times) in enumerate(patterns))])
    order = np.argsort(moment, kind="stable")
    kind, moment = kind[order], moment[order]
    held = np.zeros((room + 1, len(patterns)), np.int64)
    for i, (pattern, _) in enumerate(patterns):
        for size, n in pattern:
            held[size, i] = n
    home = np.empty(len(lengths), np.int64)
    for size in np.unique(sizes[~short]):
        home[sizes == size] = np.repeat(np.arange(len(kind)), held[size, kind])
    free = sequence - np.bincount(home[~short], lengths[~short], len(kind)).astype(np.int64)
    for i in np.flatnonzero(short):
        fits = np.flatnonzero(free >= lengths[i])
        if len(fits):
            home[i] = fits[np.abs(moment[fits] - i / len(lengths)).argmin()]
        else:
            home[i], free, moment = len(free), np.append(free, sequence), np.append(moment, i / len(lengths))
        free[home[i]] -= lengths[i]
    return np.argsort(np.argsort(moment, kind="stable"))[home]


def place_pieces(pieces: DataFrame, sequence: int = SEQUENCE, step: int = STEP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` with a ``length``, and drop their ``slot``.

    Sequences follow ``slot``, a number from 0. Pieces are cut by it into parts
    of about ``PART_PIECES``, each packed by itself.
    """
    count, last = pieces.agg(F.count("*"), F.max("slot")).first()
    parts = max(count // PART_PIECES, min(LEAST_PARTS, count // LEAST_PIECES)) + 1
    width = (last or 0) // (RANGES * parts) + 1
    ranged = pieces.withColumn("_range", F.floor(F.col("slot") / width))
    counts = total_before(ranged.groupBy("_range").count(), "_range", "count", "_before")
    dealt = counts.select("_range", F.expr(f"_before * {parts} div {max(count, 1)}").alias("_part"))
    names = [name for name in pieces.columns if name != "slot"]

    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by([(name, "ascending") for name in ("slot", "doc_id", "start")])
        lengths = part["length"].to_numpy()
        home = arrange(lengths, sequence, step)
        order = np.lexsort((-lengths, home))
        ends, first = np.cumsum(lengths[order]), np.r_[True, np.diff(home[order]) != 0]
        begins = ends - lengths[order]
        offset = np.empty(len(order), np.int64)
        offset[order] = begins - begins[first][np.cumsum(first) - 1]
        return part.select([*names, "_part"]).append_column("_sequence", pa.array(home)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"{name} long" for name in [*names, "_part", "_sequence", "offset"])
    packed = checkpoint(ranged.join(dealt, "_range")
                        .select(*names, "slot", "_part").groupBy("_part").applyInArrow(run, schema))
    starts = total_before(packed.groupBy("_part").agg((F.max("_sequence") + 1).alias("_size")), "_part", "_size", "_first")
    return packed.join(starts, "_part") \
        .select(*names, (F.col("_first") + F.col("_sequence")).alias("sequence_id"), "offset")


def pack(docs: DataFrame, tokenizer_dir: str | None = None, sequence: int = SEQUENCE,
         order: DataFrame | None = None) -> DataFrame:
    """One row per piece of a document, with its sequence and its offset there.

    Sequences read by their number follow ``order``, which holds ``(doc_id,
    slot)`` once for each document. Documents that it doesn't name, or all
    without it, are shuffled. A NULL or empty text is its end mark alone. Rows
    that repeat a ``doc_id`` are packed as documents of their own. An empty
    table gives an empty result.
    """
    pieces = checkpoint(cut_documents(docs, read_vocabulary(tokenizer_dir), sequence))
    shuffled = F.xxhash64("doc_id", "start", "ids_crc32")
    if order is None:
        return place_pieces(pieces.withColumn("slot", F.pmod(shuffled, F.lit(SLOTS))), sequence)
    slots = (order.agg(F.max("slot")).first()[0] or 0) + 1
    return place_pieces(checkpoint(pieces.join(order.select("doc_id", "slot"), "doc_id", "left").withColumn(
        "slot", F.coalesce("slot", F.pmod(shuffled, F.lit(slots))))), sequence)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The whole corpus packed into sequences of 1024 tokens."""
    return pack(read_table(spark, tables, "documents"))
