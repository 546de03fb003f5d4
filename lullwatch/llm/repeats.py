"""Remove passages that the corpus holds before, byte by byte.

Every string of ``LENGTH`` bytes that also starts earlier, in a document with
a smaller id or further up in the same one, is removed. All strings are judged
on the input.

Strings are brought together by anchors. The anchor of a string is the
stretch of ``GRAM`` bytes in it with the smallest hash, so equal strings have equal
anchors at the same place. Neighbouring strings with one anchor form a
piece. Where pieces are equal as a whole, the first stands for all. Where
pieces share an anchor but differ, they go to a shard, and a suffix array over
the shard's pieces finds the strings they have in common. An anchor with very
many different pieces, such as a frequent line in changing surroundings, has no
shard: the single strings of its pieces are compared by hash, across all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.llm.frames import read_table, stored
from lullwatch.llm.suffix_array import starts_earlier

LENGTH = 100  # bytes in a string
GRAM = 32  # bytes in an anchor, a power of two
CHUNK = 1 << 20  # bytes of text hashed at a time
SHARD_PIECES = 20_000  # pieces in a shard, about
FREQUENT = 5_000  # different pieces at one anchor from which their strings are compared one by one
FACTOR = np.uint64(0x9E3779B97F4A7C15)
CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)  # a random number for each byte
PIECE = "doc_id long, start long, strings long, anchor long, content long, known boolean, route long"


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * FACTOR
    return values ^ (values >> np.uint64(29))


def stretch_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each stretch from ``start`` to ``end`` of a text given as ``CODES``, wherever it stands."""
    powers = np.cumprod(np.full(len(codes), FACTOR))
    sums = np.r_[np.uint64(0), np.cumsum(codes * powers)]
    back = np.cumprod(np.full(len(codes), np.uint64(pow(int(FACTOR), -1, 1 << 64))))
    return _mix((sums[end] - sums[start]) * back[start])


def pieces_of(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of strings, hash of the anchor, and hash of the content of each piece.

    ``text`` is a chain of documents and ``ends`` holds, for each byte, where
    its document ends.
    """
    n = len(text) - LENGTH + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 4
    codes, gram, size = CODES[text], CODES[text], 1
    while size < GRAM:
        gram = gram[:-size] * (FACTOR + np.uint64(2 * size)) + gram[size:]
        size *= 2
    gram = _mix(gram)
    # The smallest hash in each window, the first if several are equal: the place is in the lower half.
    least = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    window, size = LENGTH - GRAM + 1, 1
    while 2 * size <= window:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:n], least[window - size:window - size + n])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.arange(n) + LENGTH <= ends[:n]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]) | (ends[1:n] != ends[:n - 1])]
    start = np.flatnonzero(new)
    count = np.diff(np.r_[start, n])
    start, count = start[whole[start]], count[whole[start]]
    anchor = anchor[start]
    content = stretch_hashes(codes, start, start + count + LENGTH - 1)
    content = _mix(content + count.astype(np.uint64) * FACTOR + (anchor - start).astype(np.uint64))
    return start, count, gram[anchor].view(np.int64), content.view(np.int64)


def first_copies(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For columns sorted by anchor, content, document and start: which rows are the first
    of equal pieces, and which are later copies."""
    new = np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]
    own = np.flatnonzero(new)[np.cumsum(new) - 1]
    return new, (rows[2:4] != rows[2:4, own]).any(axis=0)


def find_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of all documents ``(doc_id, data)``.

    Copies of a piece that the same batch holds earlier are ``known`` at once.
    They are routed anywhere, other pieces by their anchor, so a passage that a
    large part of the corpus shares does not pile up in one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, found = batch.column("doc_id").to_numpy(), batch.column("data"), []
            data = [memoryview(text.as_buffer()) for text in texts]
            # Long texts are cut so that every string lies in one part. A piece may be cut too, as strings are judged one by one.
            parts = np.array([(i, at, min(len(text), at + CHUNK + LENGTH - 1)) for i, text in enumerate(data)
                              for at in range(0, max(len(text) - LENGTH + 1, 1), CHUNK)], np.int64).reshape(-1, 3)
            sizes = parts[:, 2] - parts[:, 1]
            for some in np.split(np.arange(len(parts)), np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK)) + 1):
                text = np.frombuffer(b"".join(data[i][at:end] for i, at, end in parts[some].tolist()), np.uint8)
                ends = np.cumsum(sizes[some])
                start, strings, anchor, content = pieces_of(text, np.repeat(ends, sizes[some]))
                row = np.searchsorted(ends, start, "right")
                doc, at, _ = parts[some][row].T
                found.append(np.stack([anchor, content, ids[doc], start - (ends - sizes[some])[row] + at, strings]))
            rows = np.concatenate(found, axis=1) if found else np.empty((5, 0), np.int64)
            if rows.shape[1]:
                rows = rows[:, np.lexsort(rows[3::-1])]
                known = first_copies(rows)[1]
                route = np.where(known, rows[2] ^ rows[3] << 32, rows[0])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*rows[2:], *rows[:2], known, route)],
                                                 ["doc_id", "start", "strings", "anchor", "content", "known", "route"])

    return docs.where(F.length("data") >= LENGTH).mapInArrow(run, PIECE)


def compare_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces to remove (``known``), and first copies of those that differ at one anchor.

    Pieces are sorted by anchor and content and read in one stream, which
    remembers a single piece, whatever the number of copies.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "content", "doc_id", "start", "strings"]
        last, last_differs = None, False  # the latest first copy, and whether it differs from the one before
        for batch in batches:
            rows = np.stack([batch.column(name).to_numpy() for name in names])
            settled = batch.column("known").to_numpy(zero_copy_only=False)
            yield out(rows[:, settled], True)
            rows = rows[:, ~settled]
            if not rows.shape[1]:
                continue
            if last is not None:
                rows = np.concatenate([last[:, None], rows], axis=1)
            same_anchor = np.r_[False, rows[0, 1:] == rows[0, :-1]]
            first, known = first_copies(rows)
            leader = np.flatnonzero(first)
            differs = same_anchor[leader]
            differs[0] = last_differs
            either = differs | np.r_[differs[1:] & same_anchor[leader][1:], False]
            last, last_differs = rows[:, leader[-1]], bool(differs[-1])
            yield out(rows[:, known], True)
            yield out(rows[:, leader[:-1][either[:-1]]], False)
        if last is not None and last_differs:
            yield out(last[:, None], False)

    def out(rows: np.ndarray, known: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rows[i]) for i in (2, 3, 4, 0)] + [pa.array(np.full(rows.shape[1], known))],
                                          ["doc_id", "start", "strings", "anchor", "known"])

    return pieces.repartition("route").sortWithinPartitions("anchor", "content", "doc_id", "start") \
        .mapInArrow(run, "doc_id long, start long, strings long, anchor long, known boolean")


def deal_shards(varied: DataFrame) -> DataFrame:
    """Add ``shard`` to stored pieces; it is NULL for those of frequent anchors."""
    shards = varied.count() // SHARD_PIECES + 1
    frequent = varied.groupBy("anchor").count().where(F.col("count") >= FREQUENT).select("anchor", F.lit(True).alias("_frequent"))
    return varied.join(frequent, "anchor", "left") \
        .withColumn("shard", F.when(F.col("_frequent").isNull(), F.pmod(F.xxhash64("anchor"), F.lit(shards)))).drop("_frequent")


def compare_strings(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """``(doc_id, start, strings)``: single strings in ``pieces`` that also start earlier in one with the same anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, data, wanted in zip(*(batch.column(name) for name in ("doc_id", "data", "wanted"))):
                data, (start, strings, anchor) = data.as_py(), (x.to_numpy() for x in wanted.values.flatten())
                parts = [data[at:at + n + LENGTH - 1] for at, n in zip(start.tolist(), strings.tolist())]
                sizes = np.array([len(part) for part in parts])
                count = np.maximum(sizes - LENGTH + 1, 0)
                inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                begin = np.repeat(np.cumsum(sizes) - sizes, count) + inside
                content = stretch_hashes(CODES[np.frombuffer(b"".join(parts), np.uint8)], begin, begin + LENGTH)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (np.repeat(anchor, count), content.view(np.int64),
                                           np.full(len(inside), doc_id.as_py()), np.repeat(start, count) + inside)],
                    ["anchor", "content", "doc_id", "start"])

    wanted = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings", "anchor")).alias("wanted"))
    strings = stored(docs.join(wanted, "doc_id").mapInArrow(cut, "anchor long, content long, doc_id long, start long"), "strings")
    place = F.struct("doc_id", "start")
    first = strings.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    return strings.join(first, ["anchor", "content"]).where(place > F.col("first")).select("doc_id", "start", F.lit(1).cast("long").alias("strings"))


def search_shards(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """``(doc_id, start, strings)``: runs of strings in ``pieces`` that also start earlier in their ``shard``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, data, wanted in zip(*(batch.column(name) for name in ("doc_id", "data", "wanted"))):
                data, wanted = data.as_py(), wanted.values.flatten()
                start, strings, shard = (x.to_pylist() for x in wanted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard, pa.int64()), pa.array([doc_id.as_py()] * len(start), pa.int64()), pa.array(start, pa.int64()),
                     pa.array([data[at:at + n + LENGTH - 1] for at, n in zip(start, strings)], pa.binary())],
                    ["shard", "doc_id", "start", "data"])

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        parts = shard["data"].to_pylist()
        sizes = np.array([len(part) for part in parts])
        strings, begin = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
        piece = np.repeat(np.arange(len(parts)), strings)
        inside = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
        ids, at = shard["doc_id"].to_numpy()[piece], shard["start"].to_numpy()[piece] + inside
        order = np.lexsort((at, ids))
        new = np.r_[True, (np.diff(ids[order]) != 0) | (np.diff(at[order]) != 0)]
        times = np.empty(len(order), np.int64)
        times[order] = np.cumsum(new)
        again = starts_earlier(np.frombuffer(b"".join(parts), np.uint8), begin[piece] + inside, times, LENGTH)
        edge = again & ~(np.r_[False, again[:-1]] & (inside > 0))
        run = np.cumsum(edge)[again]
        first = np.flatnonzero(edge)
        return pa.table([ids[first], at[first], np.bincount(run, minlength=len(first) + 1)[1:].astype(np.int64)],
                        ["doc_id", "start", "strings"])

    wanted = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings", "shard")).alias("wanted"))
    return docs.join(wanted, "doc_id").mapInArrow(cut, "shard long, doc_id long, start long, data binary") \
        .groupBy("shard").applyInArrow(search, "doc_id long, start long, strings long")


def removed_spans(start: np.ndarray, strings: np.ndarray, size: int) -> np.ndarray:
    """Where the bytes covered by runs of repeated strings begin and end, in a text of ``size`` bytes."""
    order = np.argsort(start, kind="stable")
    start, end = np.minimum(start[order], size), np.minimum((start + strings)[order] + LENGTH - 1, size)
    end = np.maximum.accumulate(end)
    new = np.r_[True, start[1:] > end[:-1]]
    spans = np.stack([start[new], end[np.r_[new[1:], True]]])
    return spans[:, spans[0] < spans[1]]


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, kept, kept_sha256, n_bytes, n_removed, n_spans)`` for every document.

    ``kept`` is the UTF-8 text without its repeated bytes; a cut may fall inside
    a character. NULL texts count as empty. Rows with the same ``doc_id`` are
    one document to each other: copies among them stay. An empty table gives an
    empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, data, runs in zip(*(batch.column(name) for name in ("doc_id", "data", "runs"))):
                data, gone = memoryview(data.as_buffer()), np.empty((2, 0), np.int64)
                if runs.is_valid:
                    gone = removed_spans(*(x.to_numpy() for x in runs.values.flatten()), len(data))
                kept = b"".join(data[a:b] for a, b in zip([0, *gone[1].tolist()], [*gone[0].tolist(), len(data)]))
                rows.append((doc_id.as_py(), kept, hashlib.sha256(kept).hexdigest(), len(data), len(data) - len(kept), gone.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 6, types)], names)

    names = ["doc_id", "kept", "kept_sha256", "n_bytes", "n_removed", "n_spans"]
    types = [pa.int64(), pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    compared = stored(compare_pieces(find_pieces(texts.where("doc_id IS NOT NULL"))), "repeats")
    varied = deal_shards(compared.where("NOT known"))
    repeated = compared.where("known").select("doc_id", "start", "strings") \
        .unionByName(search_shards(texts, varied.where("shard IS NOT NULL"))) \
        .unionByName(compare_strings(texts, varied.where("shard IS NULL")))
    runs = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    return texts.join(runs, "doc_id", "left").mapInArrow(
        run, "doc_id long, kept binary, kept_sha256 string, n_bytes long, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document, as sizes and a checksum."""
    return without_repeats(read_table(spark, tables, "documents")).drop("kept")
