import numpy as np
from pyspark.sql import functions as F

from lullwatch.llm.hard_negatives import ThresholdIndex, fill_windows, mine

SCHEMA = "id long, label int, vector array<double>, rank int"


def expected(ids, labels, vectors):
    """All scores of each tenth row, sorted."""
    rows = set()
    for i in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        order = order[order != i]
        for positive in order[labels[order] == labels[i]][:5]:
            score = scores[positive]
            fits = [n for n in order if labels[n] != labels[i] and 80 * score <= 100 * scores[n] <= 100 * score]
            rows |= {(int(ids[i]), int(ids[positive]), rank, int(ids[n]), int(score), int(scores[n])) for rank, n in enumerate(fits[:5], 1)}
    return rows


def test_mined_negatives_equal_sorted_scores(spark, monkeypatch):
    # Made-up vectors in clusters; a third are copies of one, and odd rows take no part.
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(8, 12))[draw.integers(0, 8, 700)] + draw.normal(size=(700, 12)) * 0.3
    vectors[::3] = vectors[0]
    labels = draw.integers(0, 3, 700)
    rows = [(i, int(labels[i]), vectors[i].tolist(), 1) for i in range(700)]
    odd = [(700, None, [1.0] * 12, 1), (710, 1, None, 1), (720, 1, [float("nan")] * 12, 1), (730, 1, [1.0, None] * 6, 1),
           (740, 1, [float("inf")] * 12, 1), (750, 1, [], 1), (760, 1, [9.0] * 5, 1), (None, 1, [1.0] * 12, 1)]
    monkeypatch.setattr("lullwatch.llm.hard_negatives.BLOCK_ROWS", 150)
    monkeypatch.setattr("lullwatch.llm.hard_negatives.BLOCK_ANCHORS", 30)
    found = [tuple(row) for row in mine(spark.createDataFrame(rows + odd, SCHEMA), F.col("id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(np.arange(700), labels, np.floor(256 * vectors))


def test_empty_table(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.col("id") == 0).count() == 0


def test_index_finds_all_pairs_and_lists_rows_under_few_dimensions():
    draw = np.random.default_rng(4)
    vectors = np.floor(draw.normal(size=(500, 64)) * 100 / np.arange(1, 65))
    queries, least = vectors[:40], np.full(40, 20_000.0)
    query, row, score = ThresholdIndex(vectors).at_least(queries, least)
    scores = queries @ vectors.T
    assert {*zip(query.tolist(), row.tolist())} == {*zip(*(x.tolist() for x in np.nonzero(scores >= 20_000)))}
    assert (scores[query, row] == score).all()


def test_one_search_fills_all_windows(monkeypatch):
    draw = np.random.default_rng(5)
    vectors = np.floor(draw.normal(size=(800, 16)) * 100)
    ids, labels = np.arange(800) // 2, draw.integers(0, 3, 800)  # every id comes twice
    labels[[10, 400, 790]] = 3
    index, searched, at_least = ThresholdIndex(vectors), [], ThresholdIndex.at_least
    monkeypatch.setattr(ThresholdIndex, "at_least", lambda self, queries, least: searched.append(len(queries)) or at_least(self, queries, least))

    def check(rows, windows, same_label):
        anchors = [{"id": int(ids[i]), "label": int(labels[i]), "vector": vectors[i].tolist(), "windows": windows} for i in rows]
        expected = []
        for anchor in anchors:
            scores = vectors @ anchor["vector"]
            fits = [i for i in np.lexsort((np.arange(800), -scores)) if (labels[i] == anchor["label"]) == same_label and ids[i] != anchor["id"]]
            expected += [(anchor["id"], high, ids[i], scores[i]) for low, high in windows
                         for i in [i for i in fits if scores[i] <= high][:5] if scores[i] >= low]
        assert sorted(fill_windows(index, ids, labels, anchors, same_label, 5)) == sorted(expected) != []

    common = np.flatnonzero(labels < 3)[::40]
    check(common, [(float("-inf"), float("inf"))], True)
    check(common, [(20_000.0, 30_000.0), (30_000.0, 50_000.0)], False)
    assert searched == [len(common)] * 2
    check([10], [(float("-inf"), float("inf"))], True)  # only two other rows fit
