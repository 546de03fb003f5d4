import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from lullwatch.llm import packing
from lullwatch.llm.cutting_stock import cutting_stock


def test_patterns_hold_every_piece_with_little_waste():
    pieces = {length: 1 + length * 37 % 90 for length in range(1, 65)}
    found = cutting_stock(pieces, 64)
    held = Counter()
    for pattern, times in found:
        assert sum(length * n for length, n in pattern) <= 64
        for length, n in pattern:
            held[length] += n * times
    assert held == pieces
    assert sum(times for _, times in found) <= 1.01 * sum(k * n for k, n in pieces.items()) / 64 + 2


def test_every_token_once(spark, odd_docs):
    more = spark.createDataFrame([(1000 + i, "some words " * i, "en", "a", 0) for i in range(300)], odd_docs.schema)
    # Made up for the test: a document that holds the text of an added token.
    marked = spark.createDataFrame([(2000, "before <|endoftext|> after<|endoftext|>", "en", "a", 0)], odd_docs.schema)
    docs = odd_docs.unionByName(more).unionByName(marked)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r["doc_id"]: np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4") for r in docs.collect()}
    covered, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack(docs).collect():
        part = ids[row["doc_id"]][row["start"]:row["start"] + row["length"]]
        assert (zlib.crc32(part.tobytes()), len(ids[row["doc_id"]])) == (row["ids_crc32"], row["doc_tokens"])
        covered[row["doc_id"]].append((row["start"], row["length"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, tokens in ids.items():
        assert sum(n for _, n in covered[doc_id]) == len(tokens)
    for places in [*covered.values(), *sequences.values()]:
        at = 0
        for start, length in sorted(places):
            assert start == at
            at += length
    filled = [sum(n for _, n in places) for places in sequences.values()]
    assert max(filled) <= 1024 and sum(filled) > 0.95 * 1024 * len(filled)
    assert packing.pack(docs.limit(0)).count() == 0


def test_sequences_follow_the_mix_of_sources(spark):
    # Invented texts: one source has ten times the documents of the other, which are shorter.
    rows = [(i, "some words " * (20 + i * 7 % 300 if i % 11 else 20 + i % 40), "rare" if i % 11 == 0 else "hot") for i in range(3300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").where("start = 0").orderBy("sequence_id").collect()
    assert len(packed) == 3300
    rare = np.array([row["doc_id"] % 11 == 0 for row in packed])
    # By the default weights 17 % of the mix is rare until that source runs out at 1,800 documents.
    assert 0.13 < rare[:800].mean() < 0.21 and 0.13 < rare[800:1600].mean() < 0.21
    assert rare[2400:].mean() < 0.01


def test_long_runs_of_white_space(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary = packing.read_vocabulary()
    for text in (" " * 2_000_000, "\n" * 2_000_000, "a" + " " * 1_000_000 + "b"):
        assert packing.encode(text, vocabulary) == tokenizer.encode(text, add_special_tokens=False).ids


def test_whole_pipeline_on_odd_documents(spark, odd_docs, tmp_path):
    # Made-up texts: good prose of many words, one with a very long run of white space, and a copy of it.
    prose = lambda seed: " ".join(f"w{(i * seed) % 9973}" for i in range(1, 200))
    rows = [(1000 + i, prose(i + 2), "en", "ab"[i % 2], 0) for i in range(40)]
    rows += [(i, prose(99) + " " * 1_000_000 + prose(101), "en", "a", 0) for i in (2000, 2001)]
    odd_docs.unionByName(spark.createDataFrame(rows, odd_docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row["doc_id"] for row in packed} >= {*range(1000, 1040), 2000} and 2001 not in {row["doc_id"] for row in packed}


def test_short_pieces_fill_sequences():
    for length in (1, 9, 63):
        home = packing.arrange(np.full(3000, length))
        assert np.bincount(home).max() == 1024 // length
        assert home.max() + 1 == -(-3000 // (1024 // length))
