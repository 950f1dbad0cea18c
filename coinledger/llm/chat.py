"""Chat formatting: heterogeneous prompt, instruction and message records as one training template.

A record's layout is recognised by its fingerprint, a hash of the nested field
paths that hold something. The fingerprint selects a declarative mapping,
which names where roles and texts are, and every mapping gives the same
canonical turns. These are written with control strings around each turn.
Control strings inside a text or role get a backslash after their first
character, one more if they have some already, so that formatting can be
undone exactly. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Messages(NamedTuple):
    """A list of messages, each with a role and a text field; ``roles`` renames roles."""

    field: str
    role: str
    text: str
    roles: dict[str, str] = {}

    def paths(self) -> list[str]:
        return [f"{self.field}[].{self.role}", f"{self.field}[].{self.text}"]

    def turns(self) -> Column:
        def turn(m: Column) -> Column:
            role = m.getField(self.role).cast("string")
            for theirs, ours in self.roles.items():
                role = F.when(m.getField(self.role) == theirs, F.lit(ours)).otherwise(role)
            return _turn(role, m.getField(self.text))

        return F.transform(F.col(f"`{self.field}`"), turn)


class Fields(NamedTuple):
    """One column for each part of an exchange: ``(role, columns)``; the columns of a turn are joined by a blank line."""

    parts: tuple[tuple[str, tuple[str, ...]], ...]

    def paths(self) -> list[str]:
        return [column for _, columns in self.parts for column in columns]

    def turns(self) -> Column:
        return F.array(*[_turn(F.lit(role), F.concat_ws("\n\n", *[F.col(f"`{c}`") for c in columns])) for role, columns in self.parts])


LAYOUTS = (
    Messages("messages", "role", "content"),
    Messages("messages", "role", "text"),
    Messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    Fields((("user", ("prompt",)), ("assistant", ("response",)))),
    Fields((("user", ("question",)), ("assistant", ("answer",)))),
    Fields((("user", ("instruction",)), ("assistant", ("output",)))),
    Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
    Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
)

PROMPT, PROMPT_END, ANSWER, ANSWER_END, LINE = "[INST]", "[/INST]", "<s>", "</s>", "<nl>"
_CONTROL = r"([<\[])(\\*)(/?s>|nl>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|nl>|/?INST\])"


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _paths(kind: T.DataType, path: str) -> list[str]:
    if isinstance(kind, T.ArrayType):
        return _paths(kind.elementType, path + "[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in _paths(f.dataType, f"{path}.{f.name}")]
    return [path]


def _hash(paths: list[Column]) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(F.array_compact(F.array(*paths))), "\n"))


def layout_fingerprint(records: DataFrame) -> Column:
    """Hash of the nested field paths of each record's columns that are not null.

    Columns that no layout names, such as ids, take no part, and neither do
    further fields of a message, such as names or times. Where messages have
    the fields of several layouts, those count that some message fills.
    """
    layouts = [set(layout.paths()) for layout in LAYOUTS]
    named = set().union(*layouts)
    columns = {path.split("[")[0] for path in named}
    paths = []
    for field in records.schema.fields:
        if field.name not in columns:
            continue
        column, inner = F.col(f"`{field.name}`"), _paths(field.dataType, field.name)
        known = [path for path in inner if path in named]
        for path in known or inner:
            there = column.isNotNull()
            if path in known and "[]." in path and set(known) not in layouts:
                there = F.exists(column.getField(path.split("[].")[1]), lambda value: value.isNotNull())
            paths.append(F.when(there, F.lit(path)))
    return _hash(paths or [F.lit(None).cast("string")])


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``turns``, an array of role and text; null where no layout fits.

    Null roles and texts become empty strings. A column called ``turns`` is replaced.
    """
    there = {path for f in records.schema.fields for path in _paths(f.dataType, f.name)}
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in LAYOUTS:
        if set(layout.paths()) <= there:
            fits = layout_fingerprint(records) == _hash([F.lit(p) for p in layout.paths()])
            turns = F.when(fits, layout.turns()).otherwise(turns)
    return records.withColumn("turns", turns)


def escape(text: Column) -> Column:
    """Make control strings in ``text`` ordinary text; ``unescape`` undoes it exactly."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_chat(turns: DataFrame) -> DataFrame:
    """``turns`` with ``segments`` and ``formatted``.

    ``segments`` cuts the formatted conversation into pieces of text, each
    with a flag ``loss``: the loss covers what the assistant says and nothing
    else. ``formatted`` is the segments end to end.
    """

    def pieces(turn: Column) -> Column:
        answer = turn.role == "assistant"
        head = F.concat(F.when(answer, ANSWER).otherwise(PROMPT), F.replace(escape(turn.role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn.text).alias("text"), answer.alias("loss")),
            F.struct(F.when(answer, ANSWER_END).otherwise(PROMPT_END).alias("text"), F.lit(False).alias("loss")),
        )

    segments = F.flatten(F.transform("turns", pieces))
    return turns.withColumn("segments", segments).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s.text), "")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    closed = F.split(formatted, r"</s>|\[/INST\]", -1)
    bodies = F.transform(F.slice(closed, F.lit(1), F.size(closed) - 1), lambda p: F.regexp_replace(p, r"^(<s>|\[INST\])", ""))

    def turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        text = F.substr(body, F.length(role) + 2)
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(bodies, turn)
