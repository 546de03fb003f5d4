"""Near-miss targets against a brute-force Python version of the same rule."""

from __future__ import annotations

import collections

from lullwatch.functions.columns import fold_text
from lullwatch.plans import reminders
from lullwatch.sources.tables import load


def brute_force(requests, accounts):
    exact = {a["nickname"] for a in accounts}
    folded = collections.defaultdict(list)
    for a in accounts:
        folded[fold_text(a["nickname"])].append(a)
    out = {}
    for r in requests:
        t = r["target_nickname"]
        if t is None or t in exact:
            continue
        match = folded.get(fold_text(t), [])
        if len(match) == 1:
            out[r["request_id"]] = (t, match[0]["id"], match[0]["nickname"])
    return out


def test_near_miss_targets_match_brute_force(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_dir}/{scale}"
        got = {r["request_id"]: (r["target_nickname"], r["suggested_id"], r["suggested_nickname"])
               for r in reminders.near_miss_request_targets(spark, folder).collect()}
        expected = brute_force(load(spark, folder, "reminder_requests").collect(),
                               load(spark, folder, "accounts").collect())
        assert got == expected
