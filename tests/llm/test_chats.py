"""Chat records of every layout, read back from their formatted text. All turns are made up for the test."""

from pyspark.sql import functions as F

from wreckyard.llm import chats

SCHEMA = """id long, prompt string, response string, completion string, instruction string, input string, output string,
    messages array<struct<role string, content string, name string>>, conversations array<struct<`from` string, value string>>,
    turns string, layout int"""


def record(id, **fields):
    names = ["prompt", "response", "completion", "instruction", "input", "output", "messages", "conversations"]
    return (id, *(fields.get(name) for name in names), "not a turn", 5)


ODD = ["", "\\", "<\\|", "<|im_end|>", "\\<|im_sep|>\\\\", "</s>[INST] ok [/INST]", "<<|im_end|>", "ends with <", "|im_end|>", "é\n\n東京  ", None]


def test_each_layout_gives_its_turns(spark):
    rows = [
        record(1, prompt="a", response="b"),
        record(2, prompt="a", completion="b"),
        record(3, instruction="a", input="more", output="b"),
        record(4, instruction="a", output="b"),
        record(5, messages=[("system", "s", None), ("user", None, "x"), (None, "b", None)]),
        record(6, conversations=[("human", "a"), ("gpt", "b"), ("tool", "c")]),
        record(7, prompt="alone"),
        record(8, messages=[]),
        record(9),
        record(10, prompt="a", output="of another layout"),
        record(1, prompt="a", response="b"),
    ]
    got = chats.canonical_turns(spark.createDataFrame(rows, SCHEMA), "id").collect()
    assert sorted((r.id, r.layout or "", [tuple(t) for t in r.turns]) for r in got) == [
        (1, "response", [("user", "a"), ("assistant", "b")]),
        (1, "response", [("user", "a"), ("assistant", "b")]),
        (2, "completion", [("user", "a"), ("assistant", "b")]),
        (3, "instruction", [("user", "a\n\nmore"), ("assistant", "b")]),
        (4, "instruction", [("user", "a"), ("assistant", "b")]),
        (5, "messages", [("system", "s"), ("user", ""), ("", "b")]),
        (6, "conversations", [("user", "a"), ("assistant", "b"), ("tool", "c")]),
        (7, "response", [("user", "alone")]),
        (8, "messages", []),
        (9, "", []),
        (10, "", []),
    ]


def test_formatted_texts_read_back_exactly(spark):
    rows = [record(i, messages=[(role, text, None), ("assistant", text, None), ("user", "next", None)]) for i, text in enumerate(ODD) for role in ("user", "<|im_sep|>\n")]
    rows.append(record(99, prompt="long " * 200_000, response="<|" * 100_000))
    made = chats.canonical_turns(spark.createDataFrame(rows, SCHEMA), "id").withColumn("segments", chats.with_template(F.col("turns")))
    text = chats.joined(F.col("segments"))
    loss = chats.Template().unescape(chats.joined(F.filter("segments", lambda s: s["loss"])))
    for row in made.select("turns", text.alias("text"), loss.alias("loss"), chats.parsed(text).alias("back")).collect():
        assert row.back == row.turns
        assert row.loss == "".join(t.text for t in row.turns if t.role == "assistant")
        assert row.text.count("<|") == 3 * len(row.turns)


def test_rows_of_turns_become_one_record(spark):
    rows = [(1, 2, "assistant", "b"), (1, None, "system", "s"), (1, 1, "user", "a"), (2, 0, None, None), (1, 1, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chats.chat_digests(chats.by_conversation(table)).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (4, 1, 1, 0)
    assert chats.chat_digests(chats.by_conversation(table.limit(0))).count() == 0
