"""Canonical chat turns from differing layouts, one training string each, and back.

Chat data comes as prompts with completions, instructions with inputs, lists of
messages or one row per turn. The nested field paths of a table's schema are
hashed to a fingerprint, which selects a declarative mapping to canonical
turns (role, text). Fields that no layout knows are left out of the hash, so
extra columns do no harm.

Turns are written between ``<|im_start|>`` and ``<|im_end|>``. A control string
inside a text gets a backslash after its first character (one more, if it has
some already), so no text can open or close a turn and removing one backslash
restores it. All steps are built-in functions; a table of one row per turn is
shuffled once, by conversation. A null text or role counts as empty, repeated
rows stay, and turns with equal numbers are ordered by role and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates and tokenizers give a meaning, without their first character.
CONTROL_TAILS = r"(\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>)"


def _text(column: str | Column) -> Column:
    return F.coalesce((F.col(column) if isinstance(column, str) else column).cast("string"), F.lit(""))


def _turn(role: str | Column, text: str | Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else _text(role)
    return F.struct(role.alias("role"), _text(text).alias("text"))


def _message_list(column: str, role: str, text: str, names: dict[str, str]) -> Column:
    def renamed(said: Column) -> Column:
        out = said
        for old, new in names.items():
            out = F.when(said == old, F.lit(new)).otherwise(out)
        return out

    return F.transform(F.coalesce(F.col(column), F.array()), lambda m: _turn(renamed(m[role]), m[text]))


def _question(first: str, second: str) -> Column:
    return F.when(_text(second) == "", _text(first)).otherwise(F.concat(_text(first), F.lit("\n\n"), _text(second)))


#: Field paths of each layout (``[]`` steps into an array) and its mapping to turns.
#: ``None``: one row per turn, gathered by conversation.
LAYOUTS: list[tuple[frozenset[str], Callable[[], Column] | None]] = [
    (frozenset({"conv_id", "turn", "role", "text"}), None),
    (frozenset({"messages[].role", "messages[].content"}), lambda: _message_list("messages", "role", "content", {})),
    (frozenset({"conversations[].from", "conversations[].value"}),
     lambda: _message_list("conversations", "from", "value", {"human": "user", "gpt": "assistant"})),
    (frozenset({"prompt", "completion"}), lambda: F.array(_turn("user", "prompt"), _turn("assistant", "completion"))),
    (frozenset({"prompt", "response"}), lambda: F.array(_turn("user", "prompt"), _turn("assistant", "response"))),
    (frozenset({"instruction", "output"}), lambda: F.array(_turn("user", "instruction"), _turn("assistant", "output"))),
    (frozenset({"instruction", "input", "output"}),
     lambda: F.array(_turn("user", _question("instruction", "input")), _turn("assistant", "output"))),
]
KNOWN_PATHS = frozenset().union(*(paths for paths, _ in LAYOUTS))


def field_paths(kind: T.DataType, at: str = "") -> set[str]:
    """All leaf field paths of a schema, ``[]`` for each array on the way."""
    if isinstance(kind, T.StructType):
        return set().union(*(field_paths(f.dataType, f"{at}.{f.name}" if at else f.name) for f in kind.fields))
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return {at}


def layout_fingerprint(paths: set[str] | frozenset[str]) -> str:
    """Hash of the known field paths among ``paths``."""
    return hashlib.sha256("\n".join(sorted(KNOWN_PATHS & paths)).encode()).hexdigest()


MAPPINGS = {layout_fingerprint(paths): mapping for paths, mapping in LAYOUTS}


def canonical_turns(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """(``key``, turns: array of (role, text)), one row per conversation of a known layout.

    Raises ValueError for a schema whose fingerprint has no mapping.
    """
    paths = field_paths(records.schema)
    mark = layout_fingerprint(paths - {key} if "turn" not in paths else paths)
    if mark not in MAPPINGS:
        raise ValueError(f"No chat layout has the fields {sorted(paths)}")
    mapping = MAPPINGS[mark]
    if mapping is not None:
        return records.select(F.col(key), mapping().alias("turns"))
    rows = records.select(F.col("conv_id").alias(key), F.struct("turn", _text("role").alias("role"), _text("text").alias("text")).alias("row"))
    ordered = F.sort_array(F.collect_list("row"))
    return rows.groupBy(key).agg(F.transform(ordered, lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAILS, r"$1$2$3")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def formatted(conversations: DataFrame, key: str = "conv_id", learn_role: str = "assistant") -> DataFrame:
    """(``key``, formatted, loss_spans) of canonical turns.

    ``loss_spans`` are the (start from 1, length) code-point ranges of the
    texts of ``learn_role``, the only characters that count for the loss.
    """
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"),
        (t["role"] == learn_role).alias("learn"),
    ))
    tail = END + "\n"
    nothing = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        span = F.struct(start.alias("start"), F.length(p["body"]).alias("length"))
        return F.struct(
            (start + F.length(p["body"]) + len(tail)).alias("at"),
            F.when(p["learn"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    return conversations.select(key, pieces.alias("pieces")).select(
        key,
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(tail))), "").alias("formatted"),
        F.aggregate("pieces", nothing, step, lambda s: s["spans"]).alias("loss_spans"),
    )


def parsed_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted string holds."""
    closed = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        return F.struct(
            _unescape_role(F.substring(head, F.lit(len(START) + 1), F.length(head))).alias("role"),
            unescape(F.substring(piece, F.length(head) + 2, F.length(piece))).alias("text"),
        )

    return F.transform(closed, turn)


def learned_text(text: Column, spans: Column) -> Column:
    """All characters under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(text, s["start"], s["length"]))), "")


def read_back(formatted_rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Digests of what formatted rows hold, to prove that formatting lost nothing."""
    rows = formatted_rows.select(key, "formatted", parsed_turns(F.col("formatted")).alias("turns"),
                                 learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
