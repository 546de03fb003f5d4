import xxhash

from lullwatch.llm import simhash


def test_fingerprints_and_groups(spark, odd_docs):
    # Invented near copies: one long text with single words changed, in a chain.
    base = [f"token{i % 97} of{i}" for i in range(900)]
    chain = [(100 + k, " ".join(base[:k * 3] + ["changed"] * (k % 5) + base[k * 3:]), "en", "a", 0) for k in range(40)]
    docs = odd_docs.unionByName(spark.createDataFrame(chain, odd_docs.schema)).repartition(3)
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    expected = {i: fingerprint(text) for i, text in texts.items()}
    groups = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if groups[a] < groups[b] and (expected[a] ^ expected[b]).bit_count() <= 3:
                    groups[b], changed = groups[a], True
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["bits"] % (1 << 64) for r in found} == expected
    assert {r["doc_id"]: r["component_id"] for r in found} == groups
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_large_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 10)
    marks = spark.createDataFrame([(i, i) for i in range(256)], "id long, bits long")
    links = simhash.close_links(marks, 1)
    from lullwatch.llm.frames import connected_components
    assert {r["component"] for r in connected_components(links).collect()} == {0}


def test_one_row_of_each_group_stays_with_repeated_or_missing_ids(spark):
    a, b, c = ("".join(f"{word}{i} " for i in range(50)) for word in ("alpha", "beta", "gamma"))
    rows = [(1, a), (5, a), (5, b), (5, b), (None, c), (None, c), (None, a), (7, None), (None, None), (1, a)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(row) for row in kept), key=repr) == sorted([(1, a), (5, b), (None, c), (7, None)], key=repr)
