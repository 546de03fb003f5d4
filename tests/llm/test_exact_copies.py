import re
from collections import defaultdict
from hashlib import sha256

import numpy as np

from lullwatch.llm.exact_copies import drop_copies, golomb_decode, golomb_encode, mark_copies


def expected(rows):
    """Plain grouping of (doc_id, text) by the text without white space."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {doc_id: (sha256(text.encode()).hexdigest(), min(group)[1], len(group), doc_id == min(group)[1])
            for text, group in groups.items() for _, doc_id in group}


def test_golomb_codes_give_the_numbers_back():
    draw = np.random.default_rng(1)
    for count, span in ((1, 1), (1, 1 << 40), (50, 50), (1000, 1 << 20), (3, 1 << 30)):
        numbers = np.sort(draw.choice(min(span, 5000), count, replace=False)) * (span // min(span, 5000))
        low, code = golomb_encode(numbers, span)
        assert golomb_decode(count, low, code).tolist() == numbers.tolist()


def test_copies_equal_plain_grouping(spark, odd_docs):
    # Made-up copies that differ in white space only, spread over many parts.
    copies = [(100 + i, ["a b c", "abc", "a\tb\nc ", f"text {i}"][i % 4], "en", "a", 0) for i in range(400)]
    docs = odd_docs.unionByName(spark.createDataFrame(copies, odd_docs.schema)).repartition(7)
    found = {row["doc_id"]: (row["text_sha256"], row["keep_id"], row["group_size"], row["kept"])
             for row in mark_copies(docs).collect()}
    assert found == expected([(row["doc_id"], row["text"]) for row in docs.collect()])
    assert drop_copies(docs).columns == docs.columns
    assert {row["doc_id"] for row in drop_copies(docs).collect()} == {i for i, row in found.items() if row[3]}


def test_one_row_stays_with_repeated_or_missing_ids(spark):
    rows = [(1, "same text"), (1, "same text"), (None, "same text"), (None, "other"), (2, "third"), (1, "fourth")]
    marked = mark_copies(spark.createDataFrame([(*row, "x", 1) for row in rows],
                                               "doc_id long, text string, kept string, part int")).collect()
    assert sorted((row["text_sha256"], row["kept"]) for row in marked if row["group_size"] == 3) \
        == [(sha256(b"sametext").hexdigest(), kept) for kept in (False, False, True)]
    assert sum(row["kept"] for row in marked) == 4
    assert "part" in marked[0]


def test_empty_table(spark):
    assert mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
