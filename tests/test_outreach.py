"""Suggestions, scores and the send plan against plain versions."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np

from lullwatch.operators import influence, spelling


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def fold(text: str) -> str:
    return unicodedata.normalize("NFKC", text.strip()).lower()


def test_suggestions_equal_all_distances(spark):
    # Made-up nicknames and misspelt targets: short, long, in full width, with marks outside the basic plane.
    draw = random.Random(6)
    name = lambda: "".join(draw.choice("abcé😀") for _ in range(draw.choice([1, 2, 4, 6, 9])))
    names = [*{name() for _ in range(150)}, "Zed", "zoë", "x" * 60, "y" * 31 + "tail"]
    targets = [name() for _ in range(150)] + ["x" * 58, "x" * 63, "y" * 31 + "tali", "y" * 33 + "tail", " ＺＥＰ\t", "zep", "ZED", "", " ", None]
    accounts = [(i, name) for i, name in enumerate(names)]
    requests = [(i // 2, target) for i, target in enumerate(target for target in targets for _ in range(4))]
    expected, counts = set(), defaultdict(set)
    for request, target in requests:
        counts[target].add(request)
    for target in counts:
        if target and fold(target) and fold(target) not in map(fold, names):
            near = {i: edits(fold(target), fold(name)) for i, name in accounts}
            expected |= {(target, i, names[i], d, len(counts[target])) for i, d in near.items() if d == min(near.values()) <= 2}
    found = spelling.suggest_targets(spark.createDataFrame(requests, "request_id long, target_nickname string"),
                                     spark.createDataFrame(accounts, "id long, nickname string")).collect()
    assert len(found) == len(expected) > 50 and set(map(tuple, found)) == expected


def test_suggestions_hold_for_equal_hashes_repeated_rows_and_missing_ids(spark, monkeypatch):
    # Made-up accounts; with a single hash, every nickname is compared with every target.
    monkeypatch.setattr(spelling, "HASHES", 1)
    accounts = [(1, "anna"), (2, "Anna"), (2, "annas"), (None, "anka"), (3, "zoe"), (3, "zoe"), (4, None)]
    requests = [(1, "anma"), (1, "anma"), (2, "anma"), (3, "zoo"), (4, "unknown"), (5, None)]
    found = spelling.suggest_targets(spark.createDataFrame(requests, "request_id long, target_nickname string"),
                                     spark.createDataFrame(accounts, "id long, nickname string")).collect()
    assert Counter(map(tuple, found)) == {("anma", 1, "anna", 1, 2): 1, ("anma", 2, "Anna", 1, 2): 1,
                                          ("anma", None, "anka", 1, 2): 1, ("zoo", 3, "zoe", 1, 1): 2}


def test_scores_solve_the_equation(spark):
    draw = np.random.default_rng(3)
    links = {(int(a), int(b)) for a, b in draw.integers(0, 40, (150, 2)) ** 2 // 30 if a != b} | {(100, 1), (101, 1), (1, 100)}
    ids = sorted({i for link in links for i in link})
    n, at = len(ids), {i: k for k, i in enumerate(ids)}
    passed = np.zeros((n, n))
    sent = Counter(a for a, _ in links)
    for a, b in links:
        passed[at[b], at[a]] = 1 / sent[a]
    passed[:, [at[i] for i in ids if i not in sent]] = 1 / n
    expected = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    found = {row["id"]: row["score"] for row in influence.community_scores(
        spark.createDataFrame([*links, *links], "sender long, target long")).collect()}
    assert sorted(found) == ids and np.allclose([found[i] for i in ids], expected, rtol=1e-8)
    assert influence.community_scores(spark.createDataFrame([], "sender long, target long")).count() == 0


def test_links_need_another_account_with_email(spark):
    accounts = spark.createDataFrame([(1, "a", "a@x"), (2, "b", "0"), (3, "c", "c@x")], "id long, nickname string, email string")
    asked = [(1, "b"), (1, "c"), (1, "c"), (3, "c"), (9, "a"), (None, "a"), (3, "a "), (3, None), (2, "a")]
    links = influence.reminder_links(spark.createDataFrame(asked, "sender_id long, target_nickname string"), accounts)
    assert sorted(map(tuple, links.collect())) == [(1, 3), (2, 1)]
