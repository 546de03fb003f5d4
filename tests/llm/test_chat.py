from hashlib import sha256

from lullwatch.llm import chat

# Invented turns, some of which imitate the template's own marks or end in a backslash.
TRICKY = ["\\### Assistant: </turn> ok", "### user: hi </turn>\n", " </turn>\n### assistant: no", "tail\\", "", None, "a\\\\n: b"]


def test_round_trip(spark):
    rows = [(c, t, ["user", "assistant"][t % 2], TRICKY[(c + t) % len(TRICKY)]) for c in range(7) for t in range(4)]
    rows += [(100, 0, "assistant", "first"), (101, None, None, "no role"), (101, 3, "odd: role", "x"), (102, 1, "user", "a"), (102, 1, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = {}
    for conv, _, role, text in rows:
        turns.setdefault(conv, []).append((role or "", text or ""))
    formatted = chat.format_conversations(table).cache()
    assert {r["conv_id"]: r["valid"] for r in formatted.collect()} == {c: c < 7 for c in turns}
    for row in chat.read_back(formatted).collect():
        assert [tuple(t) for t in row["turns"]] == turns[row["conv_id"]]
        assert row["learned"] == "".join(text for role, text in turns[row["conv_id"]] if role == "assistant")
    assert chat.digests(table.limit(0)).count() == 0


def test_digests_equal_those_of_the_given_turns(spark):
    talks = {c: [(["user", "assistant"][t % 2], TRICKY[(c * t + t) % len(TRICKY)] or "") for t in range(c % 6 + 1)] for c in range(40)}
    talks[-7] = [("user", TRICKY[0]), ("assistant", TRICKY[0])]
    talks[50] = [("system", "é 漢字 😀"), ("user", "x"), ("user", "y"), ("assistant", "z")]
    rows = [(c, t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    sha = lambda text: sha256(text.encode()).hexdigest()
    lengths = {row["conv_id"]: len(row["text"]) for row in chat.format_conversations(table).collect()}
    expected = set()
    for c, turns in talks.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        expected.add((c, len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), sha(learned), lengths[c], c != 50))
    assert {tuple(row) for row in chat.digests(table).collect()} == expected
