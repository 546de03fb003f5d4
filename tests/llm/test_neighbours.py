import numpy as np
import pytest
from pyspark.sql import functions as F

from lullwatch.llm import neighbours


def exact(rows, k):
    """All pairs, by brute force."""
    found = {}
    for query, vector in rows.items():
        if query % 20 == 0:
            scores = sorted((-float(np.dot(vector, other)), i) for i, other in rows.items() if i != query)
            found[query] = [(i, -score) for score, i in scores[:k]]
    return found


@pytest.mark.parametrize("expected", [0.95, 1.0])
def test_finds_true_neighbours(spark, expected):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 16))
    rows = {i: centres[i % 12] + random.normal(size=16) * 0.4 for i in range(1500)}
    rows |= {i: rows[7] for i in range(1500, 1540)}  # equal vectors tie
    odd = [(-20, None), (-40, [0.0] * 16), (-60, [float("nan")] * 16), (-80, [None] * 16), (-100, [1.0])]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows.items()] + odd, "id long, vector array<double>")
    found = {}
    for row in neighbours.nearest(table, F.col("id") % 20 == 0, k=20, expected=expected, cell_rows=100).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["id"], row["score"]))
    truth = exact(rows, 20)
    assert found.keys() == truth.keys()
    hits = [len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) / 20 for q in truth]
    assert np.mean(hits) >= (0.9 if expected < 1 else 1)
    if expected == 1:
        assert all([i for i, _ in found[q]] == [i for i, _ in truth[q]] for q in truth)
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
