"""Hard negatives for contrastive training: wrong answers that score almost like right ones.

Scores are inner products. For each anchor and each of its positives, the
negatives that score a little below the positive are wanted, best first.

Rows are searched in blocks through an inverted index that depends on a score
threshold. A row is listed under its strongest dimensions only, as long as the
rest of it can't reach the threshold by itself. Scores are first worked out over
the dimensions listed, and a row is dropped if even the largest possible rest is
too little for every query. The threshold is a score that enough rows of a sample
reach; if too few fit, it starts high and is lowered until every window is full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lullwatch.sources.sinks import checkpoint

POSITIVES = 5
NEGATIVES = 5
WINDOW = (80, 100)  # a negative's score in per cent of the positive's, from and to
BLOCK_ROWS, BLOCK_ANCHORS = 4096, 2048  # rows and anchors that one task compares
STEP_ANCHORS = 256  # anchors handled at a time
STRIDE = 8  # dimensions listed together
SLACK = 1e-9  # for rounding in the bounds; scores themselves are exact
SAMPLE = 8  # every how many rows one is scored to choose the first threshold
HIGH, LOWER = 0.9, 0.7  # first threshold if too few of them fit, and what a threshold is lowered by


class ThresholdIndex:
    """Finds the vectors of one block, rows of whole numbers, by their inner product with others."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.tails = self._tails(self.vectors)

    @staticmethod
    def _tails(vectors: np.ndarray) -> np.ndarray:
        """Norm of what is left of each vector from every ``STRIDE``-th dimension on."""
        squares = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], STRIDE), axis=1)
        return np.sqrt(np.hstack([squares[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((len(vectors), 1))]))

    def at_least(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and score of all pairs that reach the query's threshold ``least``."""
        queries = queries[:, self.order]
        if not (least > 0).all():  # nothing can be ruled out
            scores = queries @ self.vectors.T
            query, row = np.nonzero(scores >= least[:, None])
            return query, row, scores[query, row]
        rest = self._tails(queries)
        # Strides under which a row is listed: what is left of it there could still reach some query's threshold.
        listed = (self.tails * (rest / least[:, None]).max(axis=0) >= 1 - SLACK).sum(axis=1)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for strides in np.unique(listed[listed > 0]):
            rows, dims = np.flatnonzero(listed == strides), strides * STRIDE
            scores = queries[:, :dims] @ self.vectors[rows, :dims].T
            possible = scores + np.outer(rest[:, strides], self.tails[rows, strides]) >= least[:, None] * (1 - SLACK)
            some = possible.any(axis=0)
            rows, scores = rows[some], scores[:, some]
            scores += queries[:, dims:] @ self.vectors[rows, dims:].T
            query, place = np.nonzero(scores >= least[:, None])
            found.append((query, rows[place], scores[query, place]))
        query, row, score = map(np.concatenate, zip(*found))
        order = np.argsort(query, kind="stable")
        return query[order], row[order], score[order]


def fill_windows(index: ThresholdIndex, ids: np.ndarray, labels: np.ndarray, anchors: list[dict],
                 same_label: bool, k: int) -> list[tuple[int, float, int, float]]:
    """``(anchor, high, id, score)``: the ``k`` best rows in each of the anchors' windows ``(low, high)``.

    ``ids`` must be in rising order. Rows have the anchor's label or another one, as ``same_label`` says.
    """
    vectors, found = np.array([anchor["vector"] for anchor in anchors]), []
    lowest = np.array([min(low for low, _ in anchor["windows"]) for anchor in anchors])
    first_high = np.array([min(high for _, high in anchor["windows"]) for anchor in anchors])
    last_high = np.array([max(high for _, high in anchor["windows"]) for anchor in anchors])
    most = np.sqrt((vectors ** 2).sum(axis=1)) * index.tails[:, 0].max()  # no score is higher
    # The k-th best score among some of the rows is a threshold that k rows reach for sure.
    some = slice(None, None, SAMPLE)
    fits = ((labels[some] == np.array([[anchor["label"]] for anchor in anchors])) == same_label) \
        & (ids[some] != np.array([[anchor["id"]] for anchor in anchors]))
    scores = vectors[:, index.order] @ index.vectors[some].T
    scores = np.sort(np.where(fits & (scores <= first_high[:, None]), scores, -np.inf), axis=1)
    reached = scores[:, -k] if scores.shape[1] >= k else np.full(len(anchors), -np.inf)
    least = np.maximum(lowest, np.where(reached > 0, reached, HIGH * np.minimum(most, last_high)))
    left = np.arange(len(anchors))
    while len(left):
        query, row, score = index.at_least(vectors[left], least[left])
        edges = np.searchsorted(query, np.arange(len(left) + 1))
        again = []
        for at, (a, b) in zip(left.tolist(), zip(edges[:-1], edges[1:])):
            anchor, rows, scores = anchors[at], row[a:b], score[a:b]
            fits = ((labels[rows] == anchor["label"]) == same_label) & (ids[rows] != anchor["id"])
            rows, scores = rows[fits], scores[fits]
            order = np.lexsort((rows, -scores))
            rows, scores = rows[order], scores[order]
            best = []
            for low, high in anchor["windows"]:
                first = np.searchsorted(-scores, -high)
                chosen = slice(first, first + k)
                if len(scores[chosen]) < k and least[at] > low:
                    again.append(at)
                    break
                best += [(anchor["id"], high, i, s) for i, s in zip(ids[rows[chosen]].tolist(), scores[chosen].tolist()) if s >= low]
            else:
                found += best
        left = np.array(again, np.int64)
        lowered = np.where(least[left] > 0.05 * most[left], LOWER * least[left], -np.inf)
        least[left] = np.maximum(lowest[left], lowered)
    return found


def best_in_windows(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``(anchor_id, high, rank, id, score)`` over stored ``rows`` for ``anchors`` with their ``windows``.

    Every block of anchors meets every block of rows in a task of its own, which
    returns no more than ``k`` rows for a window.
    """
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            rows = rows.sort_by("id")
            vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            index, ids, labels = ThresholdIndex(vectors), rows["id"].to_numpy(), rows["label"].to_numpy()
            for some in anchors.to_batches(STEP_ANCHORS):
                asked = [anchor | {"windows": [(w["low"], w["high"]) for w in anchor["windows"]]} for anchor in some.to_pylist()]
                found += fill_windows(index, ids, labels, asked, same_label, k)
        kinds = (pa.int64(), pa.float64(), pa.int64(), pa.float64())
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*found) if found else [[]] * 4, kinds)],
                        ["anchor_id", "high", "id", "score"])

    blocks, groups = (max(1, -(-frame.count() // size)) for frame, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("block", block(blocks)).withColumn("group", every(groups))
    anchors = anchors.withColumn("group", block(groups)).withColumn("block", every(blocks))
    rank = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "id")
    return anchors.groupBy("group", "block").cogroup(rows.groupBy("group", "block")) \
        .applyInArrow(run, "anchor_id long, high double, id long, score double") \
        .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)


def whole_vectors(table: DataFrame, scale: float) -> DataFrame:
    """``(id, label, vector)`` with components ``floor(scale * x)``, for rows that have all three.

    Vectors with a component that is NULL or not finite are left out, and those
    of another length than most.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))
    most = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (most["size"] if most else 0)) \
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


def mine(table: DataFrame, is_anchor: Column, scale: float = 256, positives: int = POSITIVES,
         negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``table`` has ``(id, label, vector)``. An anchor's positives are the best
    ``positives`` other rows of its label. For each, the best ``negatives`` rows of
    other labels follow whose score is in the ``window``, in per cent of the positive's.
    Ties go to the smaller ``id``. Scores are exact as long as they have no more
    than 15 digits. A positive without negatives has no row, so an empty table has
    none. Rows that repeat an ``id`` are candidates of their own, but not for an
    anchor with the same ``id``; repeated anchors aren't supported.
    """
    rows = checkpoint(whole_vectors(table, scale))
    asked = checkpoint(rows.where(is_anchor))
    near = best_in_windows(rows, asked.withColumn("windows", F.expr(
        "array(named_struct('low', double('-inf'), 'high', double('inf')))")), True, positives)
    near = checkpoint(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("high")))
    low = F.ceil(F.col("high") * window[0] / 100).cast("double")
    high = F.floor(F.col("high") * window[1] / 100).cast("double")
    windows = near.where(low <= high).groupBy(F.col("anchor_id").alias("id")) \
        .agg(F.collect_set(F.struct(low.alias("low"), high.alias("high"))).alias("windows"))
    far = best_in_windows(rows, checkpoint(asked.join(windows, "id")), False, negatives)
    return near.withColumn("positive_score", F.col("high")).withColumn("high", high).join(far, ["anchor_id", "high"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))
