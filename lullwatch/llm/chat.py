"""Chat transcripts as training text with a loss mask, and back.

A template gives each role its marks and says whether the model learns from
its words. Control strings inside a text are broken up with a backslash, so
marks stand out and every text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written, which roles are learned, and which role may follow which."""

    start: str = "### "
    after_role: str = ": "
    end: str = " </turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for mark in (self.start, self.after_role, self.end):
            text = text.replace(mark, mark[0] + "\\" + mark[1:])
        return text

    def step(self, state: str | None, role: str, text: str) -> tuple[str | None, list[tuple[str, bool]]]:
        """Read one turn: the state after it, and the pieces to write, each with its loss flag.

        The state is the role that spoke last, '' at the start, and None for good
        once a role spoke out of turn.
        """
        after = role if state is not None and role in self.follows.get(state, ()) else None
        return after, [(self.start + self.escape(role) + self.after_role, False),
                       (self.escape(text), role in self.learned), (self.end, False)]


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(text: str, template: Template) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = [turn.removeprefix(template.start).split(template.after_role, 1)
             for turn in text.split(template.end)[:-1]]
    return [(unescape(role), unescape(said)) for role, said in turns]


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """``(conv_id, valid, text, loss)``: one formatted text per conversation.

    ``loss`` lists the ``start`` and ``end`` code points of what is learned,
    one span per learned turn. Turns are ordered by ``turn``, NULL first, ties
    by role and text; repeated rows are repeated turns. NULL roles and texts
    count as empty. Conversations in an unexpected order of roles are formatted
    too, with ``valid`` false. An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid, texts, losses = [], [], []
            for turns in batch.column("turns").to_pylist():
                state, at, parts, spans = "", 0, [], []
                for turn in turns:
                    state, written = template.step(state, turn["role"], turn["text"])
                    for part, learned in written:
                        if learned:
                            spans.append({"start": at, "end": at + len(part)})
                        at += len(part)
                        parts.append(part)
                valid.append(bool(state))
                texts.append("".join(parts))
                losses.append(spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(valid, pa.bool_()), pa.array(texts, pa.string()),
                 pa.array(losses, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "valid", "text", "loss"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")) \
        .agg(F.sort_array(F.collect_list(turn)).alias("turns")) \
        .mapInArrow(run, "conv_id long, valid boolean, text string, loss array<struct<start:long,end:long>>")


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """``(conv_id, valid, turns, learned, chars)`` from formatted output.

    ``learned`` is all text under the loss mask, ``chars`` the length of the formatted text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, turns, learned = batch.column("text").to_pylist(), [], []
            for text, loss in zip(texts, batch.column("loss").to_pylist()):
                turns.append([{"role": role, "text": said} for role, said in read_turns(text, template)])
                learned.append("".join(unescape(text[span["start"]:span["end"]]) for span in loss))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("valid"),
                 pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(learned, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["conv_id", "valid", "turns", "learned", "chars"])

    return formatted.select("conv_id", "valid", "text", "loss") \
        .mapInArrow(run, "conv_id long, valid boolean, turns array<struct<role:string,text:string>>, learned string, chars long")


def digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Sizes and checksums of all turns and of the learned text, read back from the formatted output.

    ``valid`` tells whether the roles took turns as the template allows.
    """
    back = read_back(format_conversations(conversations, template), template)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"), "valid")
