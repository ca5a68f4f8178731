"""Conversations of any common layout as one training format.

A record's layout is told by the paths of its filled fields, such as
``messages[].role``.  The hash of these paths selects a declarative mapping to
canonical turns, so one table may mix prompt, instruction and message records.
Turns are then set between markers; control strings inside a text are escaped
in a way that can be undone.  All of it runs as DataFrame functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURNS = "array<struct<role:string,text:string>>"

# Speaker names of public chat datasets and their canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Layouts: paths of the fields with the text, each with its role; for lists
# of turns, the paths of role and text.  Fields in OPTIONAL may be missing.
LAYOUTS = [
    ("turns[].role", "turns[].text"),
    ("messages[].role", "messages[].content"),
    ("conversations[].from", "conversations[].value"),
    {"system": "system", "instruction": "user", "input": "user", "output": "assistant"},
    {"system": "system", "prompt": "user", "response": "assistant"},
    {"system": "system", "prompt": "user", "completion": "assistant"},
    {"system": "system", "question": "user", "answer": "assistant"},
]
OPTIONAL = ("system", "input")
# Fields that may be filled beside a list of turns, each with its role.  They
# come first, unless the list holds the same turn.
BESIDE_LISTS = {"system": "system", "prompt": "user"}

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

# Control strings of public chat templates: "<|...", "<s>", "</s>", "[INST]",
# "[/INST]", "<<SYS>>", "<</SYS>>".  One more backslash is set behind the bracket.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?SYS>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def fingerprint(paths) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(schema: StructType) -> list[str]:
    """Paths of top-level fields and of the fields of lists of structs."""
    paths = []
    for field in schema:
        if isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StructType):
            paths += [f"{field.name}[].{inner.name}" for inner in field.dataType.elementType]
        else:
            paths.append(field.name)
    return paths


def _listed_turns(role_path: str, text_path: str) -> Column:
    """Turns of a list of structs; null roles and texts are empty."""
    (column, role), text = role_path.split("[]."), text_path.split("[].")[1]
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))

    def turn(t: Column) -> Column:
        said_by = F.coalesce(F.try_element_at(names, t[role]), t[role]) if role == "from" else t[role]
        return F.struct(F.coalesce(said_by, F.lit("")).alias("role"), F.coalesce(t[text], F.lit("")).alias("text"))

    return F.transform(column, turn)


def _with_turns_beside(turns: Column, fields: Sequence[str]) -> Column:
    """Turns of a list behind those of the given fields that it lacks."""
    beside = F.array(*(F.struct(F.lit(BESIDE_LISTS[f]).alias("role"), F.col(f).alias("text")) for f in fields)).cast(TURNS)
    listed = turns.cast(TURNS)
    return F.concat(F.filter(beside, lambda t: ~F.array_contains(listed, t)), listed)


def _subsets(names: Sequence[str]) -> Iterator[tuple[str, ...]]:
    return chain.from_iterable(combinations(names, n) for n in range(len(names) + 1))


def _mappings() -> dict[str, tuple[set[str], Column]]:
    """Fingerprint of every layout: its paths and its turns."""
    found = {}
    for layout in LAYOUTS:
        if isinstance(layout, tuple):
            for beside in _subsets(tuple(BESIDE_LISTS)):
                found[fingerprint([*layout, *beside])] = {*layout, *beside}, _with_turns_beside(_listed_turns(*layout), beside)
            continue
        for missing in _subsets([p for p in layout if p in OPTIONAL]):
            paths = [p for p in layout if p not in missing]
            asked = [F.col(p) for p in paths if layout[p] == "user"]
            parts = {"system": F.col("system"), "user": F.concat_ws("\n", *asked), "assistant": F.col(paths[-1])}
            turns = F.array(*(F.struct(F.lit(r).alias("role"), t.alias("text")) for r, t in parts.items() if r in {layout[p] for p in paths}))
            found[fingerprint(paths)] = set(paths), turns
    return found


def canonical_turns(records: DataFrame, id_column: str) -> DataFrame:
    """``id_column`` and ``turns`` (role and text) of every record.

    Fields that belong to no layout are ignored, null texts inside a list are
    empty.  A record whose filled fields match no layout has null turns."""
    there, mappings = field_paths(records.schema), _mappings()
    known = sorted({p for paths, _ in mappings.values() for p in paths} & set(there))
    filled = F.array(*(F.when(F.col(p.split("[].")[0]).isNotNull(), F.lit(p)) for p in known)).cast("array<string>")
    layout, turns = F.md5(F.array_join(filled, "\n").cast("binary")), F.lit(None).cast(TURNS)
    for mark, (paths, found) in mappings.items():
        if paths <= set(known):
            turns = F.when(layout == mark, found.cast(TURNS)).otherwise(turns)
    return records.select(id_column, turns.alias("turns"))


def gather_turns(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Rows by turn (``turn``, ``role``, ``text``) as one record a conversation.

    Turns are in the order of their number, equal numbers in that of role and
    text; repeated rows stay.  A conversation becomes one value of one row, as
    its formatted text must."""
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy(id_column).agg(turns.alias("turns"))


def format_chats(records: DataFrame, id_column: str = "conv_id", learn_from: str = "assistant") -> DataFrame:
    """Format every record for training.

    Returns ``id_column``, ``formatted`` and ``segments``: the same text in pieces
    with ``loss`` true for exactly the texts of the role to learn from.  A
    record of unknown layout has nulls, one without turns an empty text."""

    def pieces(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(OPEN), F.url_encode(turn.role), F.lit("\n")), F.lit(False)),
            piece(escape(turn.text), turn.role == learn_from),
            piece(F.lit(CLOSE), F.lit(False)),
        )

    segments = canonical_turns(records, id_column).select(id_column, F.flatten(F.transform("turns", pieces)).alias("segments"))
    return segments.select(id_column, F.array_join(F.transform("segments", lambda s: s.text), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted text: the inverse of ``format_chats``."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)
    return F.transform(
        parts,
        lambda p: F.struct(
            F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
            unescape(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
        ),
    )


def chat_digests(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of formatted chats, read back from them."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
    chats = chats.select(id_column, F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        id_column,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
