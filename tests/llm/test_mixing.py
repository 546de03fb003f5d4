from collections import Counter

from lullwatch.llm import mixing


def test_every_source_stays_within_a_block_of_its_share():
    slots, between = mixing.slots_per_cycle({"a": 0.61, "b": 0.3, "c": 0.0899, "d": 0.0001}, 1000)
    assert list(between) == ["d"] and abs(between["d"] - 0.1) < 0.001
    plan = mixing.schedule(slots)
    assert sum(slots.values()) == 1000 and sorted(sum(plan.values(), [])) == list(range(1000))
    for name, runs in plan.items():
        for now in range(1001):
            assert abs(sum(at < now for at in runs) - now * slots[name] / 1000) < 1


def plain_order(slots, cycles):
    """Sources in the order of a plain loop: in every slot the released block with the earliest deadline."""
    cycle, done, order = sum(slots.values()), Counter(), []
    for now in range(cycle * cycles):
        released = [name for name in slots if done[name] * cycle // slots[name] <= now]
        order.append(min(released, key=lambda name: (-(-(done[name] + 1) * cycle // slots[name]), name)))
        done[order[-1]] += 1
    return order


def test_mix_equals_a_plain_earliest_deadline_loop(spark):
    weights = {"a": 3.0, "b": 2.0, "c": 1.0}
    docs = spark.range(24_000).selectExpr("id AS doc_id", "array('a', 'a', 'a', 'b', 'b', 'c')[id % 6] AS source")
    found = mixing.mixing_order(docs, weights, block_rows=4).where("place = 0").orderBy("slot").collect()
    # Near the end, rounded weights let one source run out a little before the others.
    assert [row["source"] for row in found][:5900] == plain_order(mixing.slots_per_cycle(weights)[0], 3)[:5900]


def test_a_tiny_source_gets_its_tiny_share(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "IF(id % 30000 = 7, 'tiny', IF(id % 2 = 0, 'a', 'b')) AS source")
    found = mixing.mixing_order(docs, {"a": 1.0, "b": 1.0, "tiny": 0.002}, repeat=True, block_rows=1).orderBy("slot").collect()
    places = [at for at, row in enumerate(found) if row["source"] == "tiny"]
    assert abs(len(places) - 60) <= 1  # a thousandth of 60,000
    assert all(abs(at - (i + 0.5) * 1001) < 5 for i, at in enumerate(places))
    single = docs.where("source != 'tiny' OR doc_id = 7")
    assert mixing.mixing_order(single, {"a": 1.0, "b": 1.0, "tiny": 1e-6}, repeat=True).where("source = 'tiny'").count() == 1


def test_mix(spark, odd_docs):
    rows = [(i, f"t{i}", "a" if i % 3 else "b") for i in range(600)] + [(600, None, None), (601, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = mixing.mixing_order(docs, {"a": 1, "b": 1}, repeat=True, block_rows=4).orderBy("slot", "place").collect()
    assert {r["doc_id"] for r in order} == set(range(602))
    first = Counter(r["source"] for r in order[:400])
    assert abs(first["a"] - first["b"]) <= 8
    assert len({(r["slot"], r["place"]) for r in order}) == len(order)
    once = mixing.in_mixing_order(docs)
    assert once.columns == docs.columns
    assert Counter(map(tuple, once.collect())) == Counter(rows)
    assert {r["doc_id"] for r in mixing.in_mixing_order(odd_docs).collect()} == {r["doc_id"] for r in odd_docs.collect()}
    assert mixing.in_mixing_order(docs.limit(0)).count() == 0
