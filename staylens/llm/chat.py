"""Chat formatting: records of many layouts become one marked-up text with a loss mask.

Training sets write conversations in different ways: a prompt with its completion, an
instruction with input and output, or a list of messages. Each layout is declared in
``LAYOUTS`` by its nested field paths and by where the turns stand. The paths a record
fills are hashed, and the hash selects the layout, so one table may mix them all.
Everything runs on Spark's own expressions.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))

START, END = "<|im_start|>", "<|im_end|>\n"


class FieldLayout(NamedTuple):
    """Turns in columns of their own: (role, column), the first of them always filled."""

    turns: tuple[tuple[str, str], ...]
    always: str


class ListLayout(NamedTuple):
    """Turns in an array of structs, with the names of the role and text fields."""

    array: str
    role: str
    text: str


LAYOUTS = (
    FieldLayout((("system", "system"), ("user", "prompt"), ("assistant", "completion")), "prompt"),
    FieldLayout((("system", "system"), ("user", "question"), ("assistant", "answer")), "question"),
    FieldLayout((("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
                "instruction"),
    ListLayout("messages", "role", "content"),
    ListLayout("conversations", "from", "value"),
    ListLayout("turns", "role", "text"),
)

# Role names of other layouts and what they are called here.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _paths(layout: FieldLayout | ListLayout) -> list[str]:
    if isinstance(layout, ListLayout):
        return [f"{layout.array}[].{layout.role}", f"{layout.array}[].{layout.text}"]
    return [column for _, column in layout.turns]


def _path_sets(layout: FieldLayout | ListLayout) -> list[list[str]]:
    """The sets of paths that a record of this layout may fill."""
    if isinstance(layout, ListLayout):
        return [_paths(layout)]
    others = [p for p in _paths(layout) if p != layout.always]
    return [[layout.always, *some] for n in range(len(others) + 1) for some in combinations(others, n)]


def _hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def fingerprint(df: DataFrame) -> Column:
    """Hash of the known nested field paths that a record fills; other columns do not count."""
    known = {p for layout in LAYOUTS for p in _paths(layout)}
    filled = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            names = [f"{field.name}[].{name}" for name in field.dataType.elementType.names]
        else:
            names = [field.name]
        filled += [F.when(F.col(f"`{field.name}`").isNotNull(), F.lit(name)) for name in names if name in known]
    return _hash(F.array_compact(F.array(*filled)) if filled else F.array().cast("array<string>"))


def _turns(layout: FieldLayout | ListLayout) -> Column:
    if isinstance(layout, ListLayout):
        roles = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.transform(layout.array, lambda m: F.struct(
            F.coalesce(F.try_element_at(roles, F.coalesce(m[layout.role], F.lit(""))), m[layout.role], F.lit(""))
            .alias("role"), F.coalesce(m[layout.text], F.lit("")).alias("text")))
    return F.array_compact(F.array(*[
        F.when(F.col(column).isNotNull(), F.struct(F.lit(role).alias("role"), F.col(column).alias("text")))
        for role, column in layout.turns]))


def canonical_turns(df: DataFrame, name: str = "turns") -> DataFrame:
    """Add the record's turns as an array of (role, text), read by the layout its paths select.

    A null role or text inside a message list is empty. A record that fits no layout gets
    null, so that it can be counted and looked at.
    """
    mark = fingerprint(df)
    turns = F.lit(None).cast(TURNS)
    for layout in LAYOUTS:
        columns = [layout.array] if isinstance(layout, ListLayout) else _paths(layout)
        if not isinstance(layout, ListLayout):
            layout = layout._replace(turns=tuple(t for t in layout.turns if t[1] in df.columns))
        sets = [s for s in _path_sets(layout) if set(columns) & set(df.columns)]
        if not sets or (isinstance(layout, FieldLayout) and layout.always not in df.columns):
            continue
        known = [_hash(F.array(*map(F.lit, s))) for s in sets]
        if isinstance(layout, ListLayout):
            kind = df.schema[layout.array].dataType
            if not (isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType)
                    and {layout.role, layout.text} <= set(kind.elementType.names)):
                continue
        turns = F.when(mark.isin(*known), _turns(layout).cast(TURNS)).otherwise(turns)
    return df.withColumn(name, turns)


def gather_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One record per conversation from a table with a row per turn, in the order of the turns.

    Rows with the same turn number are ordered by role and text, and repeated rows stay.
    A row without a turn number comes first. Rows without a conversation id form one record.
    """
    row = F.struct(F.coalesce(F.col(turn).cast("long"), F.lit(-(1 << 63))).alias("turn"),
                   F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.groupBy(conversation).agg(F.array_sort(F.collect_list(row)).alias("turns"))


def escape(text: Column) -> Column:
    r"""Keep control strings in ``text`` from being read as marks: ``<|`` becomes ``<\|``.

    One backslash is added between every ``<`` and ``|`` that have none or only backslashes
    between them, so ``unescape`` gives back exactly the text.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


# A role stands on the line of its mark, so it must hold neither a line feed nor a mark.
_ROLE_CODES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))


def _encode_role(role: Column) -> Column:
    for plain, code in _ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _decode_role(role: Column) -> Column:
    for plain, code in reversed(_ROLE_CODES):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def format_chat(df: DataFrame, turns: str = "turns", learn: str = "assistant") -> DataFrame:
    """Add ``segments``, pieces of text with a loss flag, and ``formatted``, all of them joined.

    Only the texts of the role ``learn`` carry the flag; marks, roles and line ends do not.
    """
    def pieces(turn: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), _encode_role(turn["role"]), F.lit("\n")).alias("text"),
                     F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learn).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    df = df.withColumn("segments", F.flatten(F.transform(turns, pieces)))
    return df.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parse_chat(formatted: Column) -> Column:
    """The turns, as an array of (role, text), that a formatted text holds."""
    marked = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda piece: piece != "")
    head = len(START)

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(head + 1)), "\n", 1)
        return F.struct(_decode_role(role).alias("role"),
                        unescape(F.substr(piece, F.length(role) + F.lit(head + 2))).alias("text"))

    return F.transform(marked, turn)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format a table of turns and describe each conversation as its formatted text gives it back.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn. The loss columns
    cover the assistant texts, one after another. A conversation without text has empty parts.
    """
    chats = format_chat(canonical_turns(gather_turns(rows)))
    back = chats.select(
        "conv_id", "formatted", parse_chat(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
        .alias("learned"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
