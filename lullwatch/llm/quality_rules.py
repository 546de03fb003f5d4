"""Rule-based document quality, as a short-circuit cascade of column expressions.

A rule is a condition that rejects a document. Rules differ in price (counting
symbols is cheap, finding repeated phrases is not) and in how much they
reject. ``order_rules`` measures both on a bounded sample and puts the rules
with the most rejections per second first; ``cascade`` evaluates them in that
order and stops at the first that rejects. The order changes the run time
only: a document is kept if no rule rejects it, whatever the order.

Everything is a built-in Spark function, so the work stays in the JVM.
A NULL or empty text has no words and is rejected as too short.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.llm.frames import read_table
from lullwatch.sources.sinks import checkpoint

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8  # words in a phrase that counts as repeated; a power of two
SAMPLE_ROWS = 500  # documents on which the rules are timed, at most
SAMPLE_SHARE = 0.01  # share of the documents that they are drawn from, so that they come from many places


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def count_symbols(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")


def count_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(NOT_SPACE))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _joined(hashes: Column, length: int) -> Column:
    """Hashes of runs twice as long, from those of runs of ``length`` words."""
    return _let(hashes, lambda half: F.transform(half, lambda x, i: F.xxhash64(x, F.get(half, i + length))))


def _run_hashes(word_list: Column) -> Column:
    """A hash for each run of ``WINDOW`` words, built from runs of half the length."""
    hashes, length = F.transform(word_list, lambda word: F.xxhash64(word)), 1
    while length < WINDOW:
        hashes, length = _joined(hashes, length), 2 * length
    return _let(hashes, lambda x: F.slice(x, F.lit(1), F.greatest(F.size(x) - (WINDOW - 1), F.lit(0))))


def count_repeated_words(word_list: Column) -> Column:
    """Words inside any run of ``WINDOW`` words that occurs twice or more in the document."""
    def covered(keys: Column) -> Column:
        pairs = F.sort_array(F.transform(keys, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(pairs, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, j: x["h"].eqNullSafe(F.get(p, j - 1)["h"])
                     | x["h"].eqNullSafe(F.get(p, j + 1)["h"])), lambda x: x["i"])))
        gaps = _let(starts, lambda s: F.transform(s, lambda x, j: F.least(
            F.lit(WINDOW), F.coalesce(F.get(s, j + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    return _let(_run_hashes(word_list), lambda keys: F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(0)).cast("long")


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Columns of these names in the input are replaced.
    """
    text = F.col("text")
    found = docs.withColumn("_words", words(text))
    return found.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count_symbols(text),
        "n_dup_lines": count_duplicate_lines(text),
        "n_repeat_words": count_repeated_words(F.col("_words")),
    }).drop("_words")


@dataclass(frozen=True)
class Rule:
    """A document is rejected when ``rejects`` is true."""

    name: str
    rejects: Column


def base_rules(n_words: Column, n_repeat_words: Column) -> list[Rule]:
    """Too short to learn from, or mostly the same phrases again."""
    return [Rule("short", n_words < 20),
            Rule("repetitive", 100 * n_repeat_words > 30 * n_words)]


def surface_rules(text: Column, n_words: Column, n_symbols: Column,
                  n_dup_lines: Column) -> list[Rule]:
    """Markup debris, shouting and pages made of the same lines."""
    marks = F.length(text) - F.length(F.regexp_replace(text, "!", ""))
    lines = F.size(F.split(text, "\n"))
    return [Rule("symbols", 100 * n_symbols > 20 * n_words),
            Rule("shouting", 100 * marks > 30 * n_words),
            Rule("same_lines", 100 * n_dup_lines > 30 * lines)]


def rules_on_text(text: Column) -> list[Rule]:
    """Every rule computed from the text alone, each paying only for what it reads."""
    found = words(text)
    n_words = F.size(found)
    return [*base_rules(n_words, count_repeated_words(found)),
            *surface_rules(text, n_words, count_symbols(text), count_duplicate_lines(text))]


def order_rules(docs: DataFrame, rules: Sequence[Rule], rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` on ``text`` by falling rejections per second, measured on at most ``rows`` documents.

    Each rule runs twice, as the first run also compiles it. What a rule that does
    nothing takes is Spark's own time and doesn't count.
    """
    texts = docs.select("text")
    sample = checkpoint(texts.sample(SAMPLE_SHARE, seed=1).limit(rows))
    if sample.count() < rows / 10:  # a small table
        sample = checkpoint(texts.limit(rows))

    def measure(rejects: Column) -> tuple[float, float]:
        """Share of the sample that is rejected, and the seconds it took."""
        for _ in range(2):
            began = time.monotonic()
            share = sample.agg(F.avg(F.coalesce(rejects, F.lit(False)).cast("int"))).first()[0]
        return share or 0.0, time.monotonic() - began

    idle = measure(F.length("text") < 0)[1]
    worth = {}
    for rule in rules:
        share, seconds = measure(rule.rejects)
        worth[rule.name] = share / max(seconds - idle, 0.001)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def cascade(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects the document; NULL if it is kept.

    Later rules are not evaluated once one has rejected.
    """
    first, *rest = rules
    verdict = F.when(first.rejects, first.name)
    for rule in rest:
        verdict = verdict.when(rule.rejects, rule.name)
    return verdict


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    rules = order_rules(docs, rules_on_text(F.col("text")))
    return docs.where(cascade(rules).isNull())


def judge(docs: DataFrame) -> DataFrame:
    """Every document with its counts, ``base_failed`` and the verdict ``kept``.

    The rules read the counts, but run in the order found best on the text.
    ``rejected_by`` names the first rule that rejected the document in this order.
    Columns of these names in ``docs`` are replaced. An empty table gives an empty result.
    """
    counted = with_text_counts(docs)
    base = base_rules(F.col("n_words"), F.col("n_repeat_words"))
    more = surface_rules(F.col("text"), F.col("n_words"), F.col("n_symbols"), F.col("n_dup_lines"))
    by_name = {rule.name: rule for rule in [*base, *more]}
    ordered = [by_name[rule.name] for rule in order_rules(docs, rules_on_text(F.col("text")))]
    return counted.withColumn("base_failed", base[0].rejects | base[1].rejects) \
        .withColumn("rejected_by", cascade(ordered)) \
        .withColumn("kept", F.col("rejected_by").isNull())


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every document, with the counts behind it."""
    return judge(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text")
