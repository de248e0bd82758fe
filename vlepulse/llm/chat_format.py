"""Turning chat records of differing layouts into canonical turns and into one training text with a loss mask."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role: string, text: string>>"


class Layout(NamedTuple):
    """A record layout: an example with all the fields it needs, and SQL that makes turns of a variant ``record``."""

    name: str
    example: str
    turns: str


def _field(path: str) -> str:
    return f"variant_get(record, '$.{path}', 'string')"


def _said(*turns: tuple[str, str]) -> str:
    return f"array({', '.join(f"struct('{role}' AS role, {text} AS text)" for role, text in turns)})"


#: A record gets the first layout all of whose fields it has.
LAYOUTS = [
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}',
           "transform(variant_get(record, '$.messages', 'array<struct<role: string, content: string>>'), "
           "m -> struct(m.role AS role, m.content AS text))"),
    Layout("from and value", '{"conversations": [{"from": "", "value": ""}]}',
           "transform(variant_get(record, '$.conversations', 'array<struct<from: string, value: string>>'), "
           "m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, "
           "m.value AS text))"),
    Layout("prompt with system", '{"system": "", "prompt": "", "response": ""}',
           _said(("system", _field("system")), ("user", _field("prompt")), ("assistant", _field("response")))),
    Layout("prompt", '{"prompt": "", "response": ""}',
           _said(("user", _field("prompt")), ("assistant", _field("response")))),
    Layout("instruction with input", '{"instruction": "", "input": "", "output": ""}',
           _said(("user", f"concat_ws('\\n\\n', {_field('instruction')}, nullif({_field('input')}, ''))"),
                 ("assistant", _field("output")))),
    Layout("instruction", '{"instruction": "", "output": ""}',
           _said(("user", _field("instruction")), ("assistant", _field("output")))),
]


def field_paths(record: Column) -> Column:
    """Hashes of a variant's nested field paths, whatever their order, values and types; an empty list has a path of its own."""
    name = r"(?:`(?:[^`]|``)*`|[^<>:, `]+)"
    parts = F.regexp_extract_all(F.schema_of_variant(record), F.lit(rf"(?:{name}: )?(?:OBJECT<|ARRAY<|[A-Z_]+(?:\([0-9, ]*\))?)|>"), F.lit(0))
    start = F.struct(F.array(F.lit("")).alias("open"), F.array().cast("array<string>").alias("paths"))

    def step(state: Column, part: Column) -> Column:
        inside = F.concat(F.element_at(state["open"], -1), F.lit("."))
        field = F.regexp_extract(part, rf"^({name}): ", 1)
        path = F.concat(inside, field)
        ends = F.struct(F.slice(state["open"], F.lit(1), F.size(state["open"]) - 1).alias("open"), state["paths"].alias("paths"))
        opens = F.struct(F.concat(state["open"], F.array(path)).alias("open"), state["paths"].alias("paths"))
        value = F.when(field == "", F.concat(inside, part)).otherwise(path)
        return F.when(part == ">", ends).when(part.endswith("<"), opens).otherwise(
            F.struct(state["open"].alias("open"), F.concat(state["paths"], F.array(value)).alias("paths")))

    return F.aggregate(parts, start, step, lambda state: F.transform(state["paths"], lambda path: F.xxhash64(path)))


def _has_layout(paths: Column, example: str) -> Column:
    """Whether a record with these ``paths`` has all fields of the example, or its list without any turns."""
    def has(record: str) -> Column:
        return F.size(F.array_except(field_paths(F.parse_json(F.lit(record))), paths)) == 0

    without_turns = re.sub(r"\[.*\]", "[]", example)
    return has(example) if without_turns == example else has(example) | has(without_turns)


def _escaped(text: Column) -> Column:
    """Keep control strings out of a text by one more backslash inside each ``<|`` or ``<\\|``; fully reversible."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    return _escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role(line: Column) -> Column:
    return F.replace(F.replace(unescaped(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def canonical_turns(records: DataFrame, record_column: str = "record", layouts: list[Layout] | None = None) -> DataFrame:
    """Add ``layout`` and ``turns`` (roles and texts in order) to records given as JSON text.

    The hashes of a record's nested field paths select the first layout whose fields it has; other fields are passed
    over. Null or missing roles and texts become empty, and an empty list gives no turns. A record that is null, not JSON
    or of no known layout gets null in both columns.
    """
    layouts = LAYOUTS if layouts is None else layouts
    out = records.drop("layout", "turns").withColumn("\x01", F.try_parse_json(F.col(f"`{record_column}`")))
    found = out.withColumn("\x02", field_paths(F.col("\x01")))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        same = _has_layout(F.col("\x02"), layout.example)
        name = F.when(same, F.lit(layout.name)).otherwise(name)
        turns = F.when(same, F.expr(layout.turns.replace("(record, ", "(`\x01`, "))).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                   F.coalesce(t["text"], F.lit("")).alias("text")))
    return found.withColumns({"layout": name, "turns": filled}).drop("\x01", "\x02")


def format_chats(records: DataFrame, record_column: str = "record", trained_role: str = "assistant",
                 layouts: list[Layout] | None = None) -> DataFrame:
    """Write each record as one text in which control strings mark the turns, with the spans to learn from.

    Adds to the result of ``canonical_turns`` the columns ``formatted`` and ``loss_spans``: code point ranges (``end``
    exclusive) that hold the texts of ``trained_role`` and nothing else. Control strings inside texts are escaped.
    A record without turns gives an empty text; one of unknown layout gives null. Repeated records stay repeated, and
    columns of ``records`` with the new names give way.
    """
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n")).alias("head"), _escaped(t["text"]).alias("text"),
        (t["role"] == trained_role).alias("trained")))
    tail = f"{END}\n"
    out = canonical_turns(records, record_column, layouts).drop("formatted", "loss_spans").withColumn("\x01", parts)
    first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: long, end: long>>").alias("spans"))

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["head"])
        end = start + F.length(part["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(tail)).alias("at"),
                        F.when(part["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return out.withColumns({
        "formatted": F.when(F.col("turns").isNotNull(), F.array_join(
            F.transform("\x01", lambda p: F.concat(p["head"], p["text"], F.lit(tail))), "")),
        "loss_spans": F.aggregate("\x01", first, place, lambda done: done["spans"]),
    }).drop("\x01")


def read_turns(formatted: Column) -> Column:
    """The turns that a text written by ``format_chats`` holds."""
    marked = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(marked, 1, F.size(marked) - 1), lambda turn: F.struct(
        _role(F.substring_index(F.substr(turn, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(turn, F.length(F.substring_index(turn, "\n", 1)) + 2)).alias("text")))


def read_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss mask."""
    return F.transform(loss_spans, lambda s: unescaped(F.substr(
        formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
