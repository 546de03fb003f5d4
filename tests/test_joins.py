"""Hot-key lookups give exactly the rows of a plain join."""

from __future__ import annotations

from lullwatch.operators.joins import hot_key_sets, hot_keys, skew_aware_lookup


def test_hot_keys_are_split_without_changing_rows(spark):
    # Made-up requests: sender 1 sends a third of them, some have no sender.
    facts = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else (None if i % 17 == 0 else i % 50)) for i in range(3000)],
        "request_id bigint, sender_id bigint")
    unique = spark.createDataFrame([(k, f"user{k}") for k in range(1, 40)], "sender_id bigint, nickname string")
    assert 1 in hot_keys(facts, "sender_id", partitions=8)
    got = sorted(tuple(r) for r in skew_aware_lookup(facts, unique, "sender_id", partitions=8)
                 .select("request_id", "sender_id", "nickname").collect())
    plain = sorted(tuple(r) for r in facts.join(unique, "sender_id", "left")
                   .select("request_id", "sender_id", "nickname").collect())
    assert got == plain and len(got) == 3000


def test_no_hot_keys_is_a_plain_join(spark):
    facts = spark.createDataFrame([(i, i) for i in range(100)], "request_id bigint, sender_id bigint")
    unique = spark.createDataFrame([(k, "x") for k in range(50)], "sender_id bigint, nickname string")
    assert hot_keys(facts, "sender_id", partitions=8) == []
    assert skew_aware_lookup(facts, unique, "sender_id", partitions=8).count() == 100


def test_hot_keys_of_two_columns_in_one_pass(spark):
    # Made-up requests: sender 1 sends half, nickname "bot" is the target of a
    # third, some targets are NULL (a NULL is never reported as hot).
    rows = [(i, 1 if i % 2 == 0 else i, "bot" if i % 3 == 0 else (None if i % 5 == 0 else f"u{i}"))
            for i in range(600)]
    facts = spark.createDataFrame(rows, "request_id bigint, sender_id bigint, target_nickname string")
    got = hot_key_sets(facts, ["sender_id", "target_nickname"], partitions=8)
    assert got == {"sender_id": [1], "target_nickname": ["bot"]}
    assert got["sender_id"] == hot_keys(facts, "sender_id", partitions=8)


def test_hot_keys_of_an_empty_table(spark):
    facts = spark.createDataFrame([], "sender_id bigint, target_nickname string")
    assert hot_key_sets(facts, ["sender_id", "target_nickname"]) == {"sender_id": [], "target_nickname": []}
