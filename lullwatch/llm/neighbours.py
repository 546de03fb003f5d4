"""Nearest neighbours by learned partitions.

A bounded sample of vectors is linked to its nearest neighbours, and the graph
is cut into parts of equal size with few links between them. A small
classifier learns which part a vector belongs to and places every vector of
the table; another learns in which parts a vector's neighbours lie. It sends
each query to the most probable parts, as many as are needed to expect a given
share of the neighbours there. All vectors in them are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lullwatch.llm.frames import read_table
from lullwatch.sources.sinks import checkpoint

SAMPLE = 4096  # vectors on which partitions and classifier are fitted
LINKS = 10  # neighbours of a vector in the graph
PART_ROWS = 256  # vectors of the sample's share in a part, which sets the number of parts
EXPECTED = 0.95  # share of the neighbours that a query should find
CELL_ROWS = 4096  # vectors, and queries, compared in one piece


def neighbour_graph(vectors: np.ndarray, links: int = LINKS) -> np.ndarray:
    """Indices of the ``links`` vectors with the largest inner product, for each vector."""
    links, found = min(links, len(vectors) - 1), []
    for at in range(0, len(vectors), 1024):
        scores = vectors[at:at + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, links - 1, axis=1)[:, :links] if links else np.zeros((len(scores), 0), int))
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Part of each vector: equal halves along the widest direction, then better links by exchange."""
    part = np.zeros(len(vectors), int)

    def halve(rows: np.ndarray, first: int, n: int) -> None:
        if n == 1:
            part[rows] = first
            return
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order, cut = rows[np.argsort(centred @ axis)], len(rows) * (n // 2) // n
        halve(order[:cut], first, n // 2)
        halve(order[cut:], first + n // 2, n - n // 2)

    halve(np.arange(len(vectors)), 0, parts)
    most = int(1.1 * len(vectors) / parts) + 1
    for _ in range(rounds):
        held = np.zeros((len(vectors), parts), np.int32)
        np.add.at(held, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(held, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        better, size = held.argmax(axis=1), np.bincount(part, minlength=parts)
        gain = held[np.arange(len(part)), better] - held[np.arange(len(part)), part]
        for row in np.argsort(-gain):
            if gain[row] > 0 and size[better[row]] < most:
                size[part[row]] -= 1
                size[better[row]] += 1
                part[row] = better[row]
    return part


def softmax(logits: np.ndarray) -> np.ndarray:
    chance = np.exp(logits - logits.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def fit_classifier(vectors: np.ndarray, shares: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights of a softmax regression from vectors, with a constant added, to shares of the parts."""
    scale = np.sqrt((vectors ** 2).sum(axis=1).mean()) or 1.0
    inputs = np.hstack([vectors / scale, np.ones((len(vectors), 1))])
    weights, speed, moment = np.zeros((inputs.shape[1], shares.shape[1])), 0.0, 0.0
    for step in range(1, steps + 1):
        slope = inputs.T @ (softmax(inputs @ weights) - shares) / len(inputs)
        speed = 0.9 * speed + 0.1 * slope
        moment = 0.99 * moment + 0.01 * slope ** 2
        weights -= 0.3 * (speed / (1 - 0.9 ** step)) / (np.sqrt(moment / (1 - 0.99 ** step)) + 1e-8)
    weights[:-1] /= scale
    return weights


def with_one(vectors: np.ndarray) -> np.ndarray:
    return np.hstack([vectors, np.ones((len(vectors), 1))])


def fit(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights that place vectors in parts, and weights that say where their neighbours are."""
    parts = max(1, round(len(sample) / PART_ROWS))
    graph = neighbour_graph(sample)
    place = fit_classifier(sample, np.eye(parts)[balanced_parts(sample, graph, parts)])
    placed = np.eye(parts)[(with_one(sample) @ place).argmax(axis=1)]
    around = placed[graph].mean(axis=1) if graph.shape[1] else placed
    return place, fit_classifier(sample, around)


def parts_to_visit(vectors: np.ndarray, route: np.ndarray, expected: float = EXPECTED) -> np.ndarray:
    """Which parts each query visits: the most probable ones that together reach ``expected``."""
    chance = softmax(with_one(vectors) @ route)
    order = np.argsort(-chance, axis=1)
    ranked = np.take_along_axis(chance, order, axis=1)
    visit = np.empty(chance.shape, bool)
    np.put_along_axis(visit, order, ranked.cumsum(axis=1) - ranked < expected, axis=1)
    return visit


def usable(table: DataFrame) -> DataFrame:
    """``(id, vector)`` of the vectors that are finite and not zero, in double precision."""
    vector = F.col("vector").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col("id").cast("long"), vector.alias("vector")) \
        .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(table: DataFrame, is_query: Column, k: int = 20, expected: float = EXPECTED,
            sample: int = SAMPLE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows found nearest to each query row of ``(id, vector)``.

    Nearness is the inner product; ties go to the smaller ``id``. All rows but
    the query's own are candidates. Vectors that are NULL, zero, not finite or
    of another length than most take no part. Equal vectors are candidates of
    their own. An empty table gives an empty result. ``expected`` is the share
    of the true neighbours to aim for; 1 visits every part. The sample of at
    most ``sample`` vectors is the only data that passes through Spark's driver.
    """
    rows = usable(table)
    drawn = [row["vector"] for row in rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(sample).collect()]
    lengths = [len(vector) for vector in drawn]
    width = max(set(lengths), key=lengths.count) if lengths else 0
    place, route = fit(np.array([v for v in drawn if len(v) == width])) if drawn else (None, None)
    rows = rows.where(F.size("vector") == width)

    def with_parts(batches):
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            parts = (with_one(vectors) @ place).argmax(axis=1)
            visits = parts_to_visit(vectors, route, expected)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(parts, pa.int32()),
                 pa.array([np.flatnonzero(v).tolist() if q else None for v, q in zip(visits, batch.column("query").to_pylist())],
                          pa.list_(pa.int32()))], ["id", "vector", "query", "part", "visits"])

    placed = checkpoint(rows.withColumn("query", F.coalesce(is_query, F.lit(False))).mapInArrow(
        with_parts, "id long, vector array<double>, query boolean, part int, visits array<int>"))
    queries = placed.where("query").select(
        F.col("id").alias("query_id"), F.col("vector").alias("query_vector"), F.explode("visits").alias("part"))
    pieces = lambda n: F.greatest(F.ceil(n / cell_rows), F.lit(1)).cast("int")
    cells = placed.groupBy("part").agg(pieces(F.count("*")).alias("pieces")) \
        .join(queries.groupBy("part").agg(pieces(F.count("*")).alias("query_pieces")), "part")
    piece = lambda row, n: F.pmod(F.xxhash64(row), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    candidates = placed.join(cells, "part") \
        .select("part", piece("id", "pieces").alias("piece"), every("query_pieces").alias("query_piece"), "id", "vector")
    asked = queries.join(cells, "part") \
        .select("part", every("pieces").alias("piece"), piece("query_id", "query_pieces").alias("query_piece"),
                "query_id", "query_vector")

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(queries) and len(candidates):
            ids = candidates["id"].to_numpy()
            by_id = np.argsort(ids, kind="stable")
            ids, vectors = ids[by_id], _matrix(candidates["vector"])[by_id]
            asked_ids, asked_vectors = queries["query_id"].to_numpy(), _matrix(queries["query_vector"])
            for at in range(0, len(asked_ids), 256):
                scores = asked_vectors[at:at + 256] @ vectors.T
                for query, row in zip(asked_ids[at:at + 256], scores):
                    row[ids == query] = -np.inf
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    good = np.flatnonzero((row >= least) & (row > -np.inf))
                    best = good[np.argsort(-row[good], kind="stable")[:k]]
                    for column, values in zip(found, (np.full(len(best), query), ids[best], row[best])):
                        column.append(values)
        types = (np.int64, np.int64, np.float64)
        return pa.table([np.concatenate([np.empty(0, t), *column]).astype(t) for t, column in zip(types, found)],
                        ["query_id", "id", "score"])

    keys = ["part", "piece", "query_piece"]
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return asked.groupBy(*keys).cogroup(candidates.groupBy(*keys)) \
        .applyInArrow(compare, "query_id long, id long, score double") \
        .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")
