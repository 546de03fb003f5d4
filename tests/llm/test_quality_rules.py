import random
import re

from lullwatch.llm import quality_rules


def counts(text):
    """The counts by plain loops."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for run in runs:
        seen[run] = seen.get(run, 0) + 1
    repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_and_verdict(odd_docs):
    texts = {row["doc_id"]: row["text"] for row in odd_docs.collect()}
    for row in quality_rules.judge(odd_docs).collect():
        n_words, *_, repeated = expected = counts(texts[row["doc_id"]])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (n_words < 20 or 100 * repeated > 30 * n_words)
        assert not (row["base_failed"] and row["kept"])


def test_common_words_are_not_repeated_phrases(spark):
    """Invented prose from few words: single words recur all the time, phrases only where pasted in."""
    draw = random.Random(5)
    prose = [" ".join(draw.choices("the of and to in that was for on with as by at from this".split(), k=150)) for _ in range(30)]
    texts = [*prose, *(f"{text} {text[:200]} {text}" for text in prose[:5]), *(f"{text} {text[40:110]}" for text in prose[:10])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row for row in quality_rules.judge(docs).collect()}
    assert [found[i]["n_repeat_words"] for i in range(len(texts))] == [counts(text)[-1] for text in texts]
    assert all(found[i]["kept"] for i in range(30)) and not any(found[i]["kept"] for i in range(30, 35))


def test_stage_keeps_what_the_verdict_keeps(odd_docs):
    kept = quality_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in quality_rules.judge(odd_docs).where("kept").collect()} != set()
    assert quality_rules.keep_good(odd_docs.limit(0)).count() == 0
