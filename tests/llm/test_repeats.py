import hashlib
import random

import numpy as np
import pytest

from lullwatch.llm import repeats, suffix_array

# Invented texts: runs of one letter, periods, shared passages, and one very long text.
PASSAGE = "".join(random.Random(1).choices("abcdef ", k=160))


def texts():
    draw = random.Random(2)
    noise = lambda n: "".join(draw.choices("abcdefgh é\n", k=n))
    found = [noise(300), "a" * 250, "a" * 99, "a" * 100, "ab" * 120, None, "", noise(50) + PASSAGE + noise(70)]
    found += [noise(k) + PASSAGE[k % 50:] + noise(90) for k in range(12)]
    found += [found[0], found[7], found[7][:150] + "X" + found[7][150:], noise(30_000) + found[0], "漢字" * 80]
    return found


def removed(texts, length=100):
    """Bytes to remove, by a dictionary of all strings."""
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if (string := data[at:at + length]) in seen:
                gone[at:at + length] = True
            seen.add(string)
        found.append((data, gone))
    return found


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_array(letters):
    text = np.random.default_rng(letters).integers(0, letters, 700).astype(np.uint8)
    data = text.tobytes()
    order = suffix_array.suffix_array(text, 100)
    assert sorted(order) == list(range(700))
    assert [data[i:i + 100] for i in order] == sorted(data[i:i + 100] for i in range(700))


@pytest.mark.parametrize("frequent", [repeats.FREQUENT, 6, 1])
def test_against_all_strings(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    given = texts()
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(given)], "doc_id long, text string, start int").repartition(3)
    found = {row["doc_id"]: row for row in repeats.without_repeats(docs).collect()}
    assert len(found) == len(given)
    for i, (data, gone) in enumerate(removed(given)):
        row = found[i]
        assert (row["n_bytes"], row["n_removed"]) == (len(data), int(gone.sum())), i
        assert row["n_spans"] == int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert row["kept"] == kept and row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_no_shard_takes_a_frequent_anchor(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT", 50)
    monkeypatch.setattr(repeats, "SHARD_PIECES", 50)
    # Invented texts: one line of 54 bytes between different words.
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh ", k=80))
    docs = spark.createDataFrame([(i, (word() + PASSAGE[:54] + word()).encode()) for i in range(1000)], "doc_id long, data binary")
    varied = repeats.compare_pieces(repeats.find_pieces(docs)).where("NOT known").checkpoint()
    assert varied.groupBy("anchor").count().agg({"count": "max"}).first()[0] > 150
    shards = repeats.deal_shards(varied).where("shard IS NOT NULL").groupBy("shard").count().collect()
    assert all(row["count"] < 150 for row in shards)


def test_long_texts_are_read_in_parts(spark):
    # Invented noise: passages of a long text recur, also around the places where it is cut.
    draw = random.Random(4)
    long, size = "".join(draw.choices("abcdefgh ", k=3_300_000)), repeats.CHUNK
    copied = [(size - 700, 1500), (2 * size - 99, 100), (2 * size, 100), (3 * size - 60, 99), (5, 300)]
    docs = [long, *(long[at:at + n] + "-" for at, n in copied), "#" + long[size // 2:size * 3]]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {row["doc_id"]: (row["n_removed"], row["n_spans"]) for row in repeats.without_repeats(table).collect()}
    assert found == {0: (0, 0), 1: (1500, 1), 2: (100, 1), 3: (100, 1), 4: (0, 0), 5: (300, 1), 6: (size * 3 - size // 2, 1)}
