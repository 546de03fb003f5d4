"""Toxicity of documents, scored clause by clause with weighted transducers.

Word beginnings that mark toxic documents are learned from labels, with a
weight each. Small transducers then read a clause word by word: one finds
threats against somebody, others raise the weight of an insult aimed at
somebody, before or after it, and lower it where it is denied or only reported.
They are composed into one machine. What the clauses of a document weigh together is turned
into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.llm.frames import read_table, stored

LEARN_DOCS = 8000  # labelled documents that the model is fitted on, at most
STEM = range(4, 10)  # letters of a learned word beginning
MIN_DOCS = 4  # toxic documents that must hold it
PURITY = 0.9  # share of toxic documents among those that hold it, each class weighted alike
MAX_STEMS = 5000  # size of the lexicon
THREAT_WEIGHT = 12.0
WORD = r"[^\W\d_]+"
AIMED = 5.0  # an insult aimed at somebody weighs so many times one without a target
DENIED = REPORTED = 0.5  # a denied or reported insult weighs so much of a plain one

# Words that give a clause its meaning, in English, German, French and Spanish. A word may mean
# something else in another language, such as "du", so each language has a list of its own.
WORDS = {
    "en": {"threat": "kill hurt destroy murder", "target": "you your he she they him them",
           "denial": "no not never isn aren wasn ain without", "report": "said says wrote quoted called claimed"},
    "de": {"threat": "töten umbringen vernichten schlagen", "target": "du dich dir ihr euch dein deine er sie",
           "denial": "nicht nie kein keine keinen niemals", "report": "sagte sagt schrieb nannte behauptete"},
    "fr": {"threat": "tuer détruire frapper", "target": "tu toi te vous il elle ils elles",
           "denial": "pas jamais aucun aucune", "report": "disait dit écrivait appelait"},
    "es": {"threat": "matar destruir golpear", "target": "tú ti te usted ustedes eres él ella ellos",
           "denial": "no nunca jamás ningún ninguna", "report": "dijo dice escribió llamó"},
}
# Words so common in one language that a text with more of them than of the others' is in it.
COMMON = {"en": "the and of to is are was an in that it for with", "de": "der die das und ist ein eine den von zu mit sind bist",
          "fr": "le la les et est un une des du de que es êtes", "es": "el la los las y es un una de del que eres son"}
KINDS = ("threat", "target", "denial", "report")
SYMBOLS = ("insult", "attack", "aimed", "other", *KINDS)

State = int
Table = Mapping[tuple[State, str], tuple[State, str, float]]  # (state, read) -> (next, written, factor)


def threats(span: int = 3) -> Table:
    """Writes ``attack`` where a target follows a threat within ``span`` words."""
    table = {(state, read): (max(state - 1, 0), read, 1.0) for state in range(span + 1) for read in SYMBOLS}
    table |= {(state, "target"): (0, "attack", 1.0) for state in range(1, span + 1)}
    return table | {(state, "threat"): (span, "threat", 1.0) for state in range(span + 1)}


def late_targets(span: int = 2) -> Table:
    """Writes ``aimed`` where a target follows an insult within ``span`` words."""
    table = {(state, read): (max(state - 1, 0), read, 1.0) for state in range(span + 1) for read in SYMBOLS}
    table |= {(state, "target"): (0, "aimed", AIMED) for state in range(1, span + 1)}
    return table | {(state, "insult"): (span, "insult", 1.0) for state in range(span + 1)}


def context(cue: str, factor: float, span: int | None = None, raised: tuple[str, ...] = ("insult", "attack", "aimed")) -> Table:
    """Multiplies what ``raised`` names by ``factor`` within ``span`` words after ``cue``, or to the clause's end."""
    last = span or 1
    table = {}
    for state, read in product(range(last + 1), SYMBOLS):
        after = last if read == cue else state if span is None else max(state - 1, 0)
        table[state, read] = (after, read, factor if state and read in raised else 1.0)
    return table


def compose(first: Table, second: Table) -> Table:
    """The machine that passes what ``first`` writes to ``second``."""
    width = 1 + max(state for state, _ in second)
    table = {}
    for (a, read), (next_a, between, factor) in first.items():
        for b in range(width):
            next_b, written, more = second[b, between]
            table[a * width + b, read] = (next_a * width + next_b, written, factor * more)
    return table


def clause_machine() -> Table:
    machine = threats()
    for part in (late_targets(), context("target", AIMED, span=4, raised=("insult",)), context("denial", DENIED, span=4),
                 context("report", REPORTED)):
        machine = compose(machine, part)
    return machine


def languages(words: Iterable[str]) -> tuple[str, ...]:
    """Languages that most of the ``words`` with a meaning or of the common ones belong to; several if they tie."""
    found = Counter(words)
    held = {name: sum(found[word] for word in KNOWN[name]) for name in WORDS}
    return tuple(name for name in WORDS if held[name] == max(held.values()))


KNOWN = {name: {*COMMON[name].split(), *" ".join(kinds.values()).split()} for name, kinds in WORDS.items()}


class Scorer:
    """Weighs texts with a lexicon from word beginnings to weights."""

    def __init__(self, lexicon: Mapping[str, float]):
        self.lexicon, self.machine = lexicon, clause_machine()
        self.finder = ahocorasick.Automaton()
        for word in {*lexicon, *(word for kinds in WORDS.values() for word in kinds["threat"].split())}:
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()

    def starts_word(self, text: str) -> bool:
        """Whether a word of the text begins like an entry."""
        return any(end == size - 1 or not text[end - size].isalpha() for end, size in self.finder.iter(text))

    @staticmethod
    @lru_cache
    def kinds(spoken: tuple[str, ...]) -> dict[str, str]:
        return {word: kind for name in reversed(spoken) for kind in KINDS for word in WORDS[name][kind].split()}

    def symbol(self, word: str, kinds: Mapping[str, str]) -> tuple[str, float]:
        weight = max((self.lexicon.get(word[:n], 0.0) for n in STEM), default=0.0)
        return ("insult", weight) if weight else (kinds.get(word, "other"), THREAT_WEIGHT)

    def weigh(self, text: str) -> float:
        """Total weight of all clauses; each counts as the strongest insult or threat in it."""
        text, total = text.lower(), 0.0
        if not len(self.finder) or not self.starts_word(text):
            return total
        kinds = self.kinds(languages(re.findall(WORD, text)))
        for clause in re.split(r"[.!?;\n]+", text):
            if self.starts_word(clause):
                state, strongest, insult = 0, 0.0, 0.0
                for word in re.findall(WORD, clause):
                    read, weight = self.symbol(word, kinds)
                    state, written, factor = self.machine[state, read]
                    if written == "insult":
                        insult = weight
                    if written in ("insult", "attack", "aimed"):
                        strongest = max(strongest, factor * (insult if written == "aimed" else weight))
                total += strongest
        return total


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings that set toxic documents apart, with the logarithm of their odds.

    Of beginnings that the same numbers of documents hold, the longest stays, so
    that harmless words don't begin like it. Otherwise a longer beginning is
    left out where a shorter one says as much.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.flatten(F.transform(words, lambda w: F.transform(
        F.filter(F.array(*map(F.lit, STEM)), lambda n: n <= F.length(w)), lambda n: F.substr(w, F.lit(1), n))))
    held = labelled.select("toxic", F.explode(F.array_distinct(stems)).alias("stem"))
    sizes = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (float(size or 0) + 1 for size in sizes)
    rate = (F.col("bad") + 0.1) / toxic
    other = (F.col("good") + 1) / clean
    found = held.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")) \
        .where((F.col("bad") >= MIN_DOCS) & (rate / (rate + other) >= PURITY)) \
        .select("stem", F.log(rate / other).alias("weight"), "bad", "good") \
        .orderBy(F.desc("bad"), F.desc("weight"), F.desc(F.length("stem")), "stem").limit(MAX_STEMS).collect()
    held_by = {row["stem"]: (row["bad"], row["good"]) for row in found}
    extended = {stem[:n] for stem in held_by for n in range(STEM.start, len(stem)) if held_by.get(stem[:n]) == held_by[stem]}
    lexicon: dict[str, float] = {}
    for row in sorted((row for row in found if row["stem"] not in extended), key=lambda row: (len(row["stem"]), row["stem"])):
        shorter = max((lexicon.get(row["stem"][:n], 0.0) for n in STEM), default=0.0)
        if row["weight"] > shorter + 0.5:
            lexicon[row["stem"]] = row["weight"]
    return lexicon


def weigh_documents(docs: DataFrame, lexicon: Mapping[str, float], *columns: str) -> DataFrame:
    """``columns`` of ``docs`` and the ``weight`` of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in batches:
            weights = [scorer.weigh(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(weights, pa.float64())],
                                             [*columns, "weight"])

    rows = docs.select(*columns, "text")
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns)
    return rows.mapInArrow(run, f"{schema}, weight double")


def fit_probability(weights: Iterable[float], toxic: Iterable[int]) -> tuple[float, float]:
    """Slope and constant of a logistic regression on log(1 + weight), slightly held back."""
    x, y = np.log1p(np.array(list(weights), float)), np.array(list(toxic), float)
    inputs, found = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ found))
        slope = inputs.T @ (chance - y) + 0.1 * found
        found -= np.linalg.solve((inputs.T * (chance * (1 - chance))) @ inputs + 0.1 * np.eye(2), slope)
    return float(found[0]), float(found[1])


def score_toxicity(docs: DataFrame, labelled: DataFrame, learn_docs: int = LEARN_DOCS) -> DataFrame:
    """``(doc_id, score)`` for all ``docs``: the probability that a document is toxic.

    ``labelled`` holds ``(doc_id, toxic)`` with 0 or 1 and names the documents
    to learn from; at most ``learn_docs`` are used, drawn by a hash. Rows with
    NULL labels are ignored. NULL and empty texts get the score of a text
    without any insult. Without labels every score is 0.5. Rows that repeat a
    ``doc_id`` are all scored, and take its label.
    """
    drawn = labelled.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(learn_docs)
    known = stored(docs.select("doc_id", "text").join(stored(drawn, "labels"), "doc_id"), "labelled-documents")
    lexicon = learn_lexicon(known)
    fitted = weigh_documents(known, lexicon, "toxic").collect()
    slope, constant = fit_probability(*zip(*((row["weight"], row["toxic"]) for row in fitted))) if fitted else (0.0, 0.0)
    return weigh_documents(docs, lexicon, "doc_id").select(
        "doc_id", (1 / (1 + F.exp(-(slope * F.log1p("weight") + constant)))).alias("score"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(~held_out)
    return score_toxicity(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
