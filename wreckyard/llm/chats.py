"""Chat records of any known layout as canonical turns, and as training text with a loss mask.

Datasets lay out conversations in different ways: a list of messages, a prompt with its
response, an instruction with its input. The nested field paths that hold something in a
record are hashed; this fingerprint selects the declared layout that reads its turns. All
of it is built-in column functions, without a shuffle.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"

#: Names that some datasets give to the roles "user" and "assistant".
SPEAKERS = {"human": "user", "gpt": "assistant"}


@dataclass(frozen=True)
class TurnList:
    """One array column with a turn in each element, and the fields of its role and text."""

    column: str
    role: str
    text: str

    def path_sets(self) -> list[list[str]]:
        """Every set of paths that a record of this layout can fill; the array itself may be empty."""
        fields = sorted(f"{self.column}[].{name}" for name in (self.role, self.text))
        return [[f"{self.column}[]", *some] for n in range(3) for some in itertools.combinations(fields, n)]

    def turns(self, rows: DataFrame) -> Column:
        fields = rows.schema[self.column].dataType.elementType.names
        value = lambda turn, name: F.coalesce(turn[name].cast("string"), F.lit("")) if name in fields else F.lit("")
        renamed = F.create_map(*map(F.lit, itertools.chain(*SPEAKERS.items())))
        role = lambda turn: F.coalesce(renamed[value(turn, self.role)], value(turn, self.role))
        return F.transform(self.column, lambda turn: F.struct(role(turn).alias("role"), value(turn, self.text).alias("text")))


@dataclass(frozen=True)
class Exchange:
    """One turn for each role, read from columns of its own; texts of several columns are joined by an empty line."""

    columns: tuple[tuple[str, tuple[str, ...]], ...]

    def path_sets(self) -> list[list[str]]:
        names = sorted(name for _, parts in self.columns for name in parts)
        return [list(some) for n in range(1, len(names) + 1) for some in itertools.combinations(names, n)]

    def turns(self, rows: DataFrame) -> Column:
        made = []
        for role, parts in self.columns:
            if held := [F.col(name).cast("string") for name in parts if name in rows.columns]:
                turn = F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *held).alias("text"))
                made.append(F.when(F.coalesce(*held).isNotNull(), turn))
        return F.filter(F.array(*made), lambda turn: turn.isNotNull())


LAYOUTS = {
    "messages": TurnList("messages", "role", "content"),
    "conversations": TurnList("conversations", "from", "value"),
    "response": Exchange((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    "completion": Exchange((("user", ("prompt",)), ("assistant", ("completion",)))),
    "instruction": Exchange((("user", ("instruction", "input")), ("assistant", ("output",)))),
}


@dataclass(frozen=True)
class Template:
    """Marks around each turn, and the control strings that texts must not contain unescaped.

    A backslash goes behind the first character of each control string in a text and
    behind each backslash, so the text can be read back exactly. The marks must start
    with one of the control strings, and no control string may hold a backslash.
    """

    turn: str = "<|im_start|>"
    text: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    control: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def escape(self, text: Column) -> Column:
        starts = "|".join(rf"\Q{mark[0]}\E(?=\Q{mark[1:]}\E)" for mark in self.control)
        return F.regexp_replace(text, rf"\\|{starts}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")


def filled_paths(rows: DataFrame) -> dict[str, Column]:
    """Whether a record holds something, for each path of a known layout that the table has."""
    found = {}
    for layout in LAYOUTS.values():
        if isinstance(layout, Exchange):
            found |= {name: F.col(name).isNotNull() for _, parts in layout.columns for name in parts if name in rows.columns}
        elif layout.column in rows.columns:
            kind = rows.schema[layout.column].dataType
            if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
                found[f"{layout.column}[]"] = F.col(layout.column).isNotNull()
                held = {name: F.transform(layout.column, itemgetter(name)) for name in (layout.role, layout.text) if name in kind.elementType.names}
                found |= {f"{layout.column}[].{name}": F.exists(values, lambda value: value.isNotNull()) for name, values in held.items()}
    return found


def _fingerprint(paths: list[Column]) -> Column:
    return F.xxhash64(F.concat_ws(",", *paths))


def canonical_turns(records: DataFrame, key: str) -> DataFrame:
    """The turns of each chat record, whatever its layout.

    Records of all layouts share one table, as ``spark.read.json`` gives them: a column for
    each field, null where a record lacks it. Other columns do not matter. Returns one row
    for each record: ``key``, ``layout`` (a name of ``LAYOUTS``) and ``turns`` (role and
    text, in order). Null roles and texts become empty. Records that fill no known layout,
    or fields of several, have a null layout and no turns. Repeated records are all
    returned; an empty table gives no rows.
    """
    filled = filled_paths(records)
    fingerprint = _fingerprint([F.when(filled[path], F.lit(path)) for path in sorted(filled)])
    layout = turns = F.lit(None)
    for name, known in reversed(LAYOUTS.items()):
        sets = [paths for paths in known.path_sets() if filled.keys() >= {*paths}]
        if sets:
            fits = fingerprint.isin(*(_fingerprint([F.lit(path) for path in paths]) for paths in sets))
            layout = F.when(fits, F.lit(name)).otherwise(layout)
            turns = F.when(fits, known.turns(records)).otherwise(turns)
    return records.select(key, layout.cast("string").alias("layout"), F.coalesce(turns.cast(TURNS), F.array().cast(TURNS)).alias("turns"))


def with_template(turns: Column, template: Template = Template(), trained: str = "assistant") -> Column:
    """The training text of a conversation in segments, each with its part in the loss mask.

    The texts of the segments, joined, are the formatted conversation. ``loss`` is true for
    the texts of the role ``trained`` and false for everything around them.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = lambda turn: F.array(
        segment(F.concat(F.lit(template.turn), template.escape(turn["role"]), F.lit(template.text)), F.lit(False)),
        segment(template.escape(turn["text"]), turn["role"] == trained),
        segment(F.lit(template.end), F.lit(False)),
    )
    return F.flatten(F.transform(turns, parts))


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parsed(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    whole = F.filter(F.split(formatted, rf"\Q{template.end}\E"), lambda part: part != "")

    def turn(part: Column) -> Column:
        sides = F.split(part, rf"\Q{template.text}\E", 2)
        role = F.substring(sides[0], len(template.turn) + 1, 2**31 - 1)
        return F.struct(template.unescape(role).alias("role"), template.unescape(sides[1]).alias("text"))

    return F.transform(whole, turn)


def by_conversation(rows: DataFrame) -> DataFrame:
    """Rows of single turns (``conv_id``, ``turn``, ``role``, ``text``) as one record of ``messages`` for each conversation.

    Rows with the same turn number are ordered by role and text. A conversation is one
    training text, so it must fit into one value.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", F.col("text").alias("content"))))
    messages = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return rows.groupBy("conv_id").agg(messages.alias("messages"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records and describe each result by what can be read back from it.

    Returns for each ``conv_id``: ``n_turns``; ``turns_sha256`` over role and text of every
    turn, each followed by a line feed; ``loss_chars`` and ``loss_sha256`` of all text under
    the loss mask; ``formatted_chars`` and the ``layout`` the record came in.
    """
    template = Template()
    chats = canonical_turns(records, "conv_id").withColumn("segments", with_template(F.col("turns"), template))
    trained = F.filter("segments", lambda s: s["loss"])
    read = chats.select("conv_id", "layout", joined(F.col("segments")).alias("formatted"), template.unescape(joined(trained)).alias("loss"))
    read = read.withColumn("turns", parsed(F.col("formatted"), template))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
