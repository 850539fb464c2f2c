"""Chat records of any known layout as training text with a loss mask.

A record's layout is recognised by its fingerprint, a hash of the nested field
paths it fills.  The layout found tells how to read the record's turns; these
are then written with one template.  Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates.  None may appear inside a text, where it would pass for a turn mark.
CONTROL = r"(<|\[)(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
ESCAPED = r"(<|\[)\\(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
TURNS = "array<struct<role:string,text:string>>"


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Every leaf of a schema, with ``[]`` after arrays: ``messages[].role``."""
    if isinstance(kind, StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(df: DataFrame, ignore: tuple[str, ...] = ()) -> Column:
    """A hash of the paths that a row fills; a path in an array counts as filled if the array is there."""
    paths = sorted(p for p in field_paths(df.schema) if p.split(".")[0] not in ignore)
    column = lambda path: df[path.split("[]")[0]]
    filled = [F.when(column(p).isNotNull(), F.lit(p)) for p in paths]
    return F.xxhash64(F.concat_ws(",", *filled) if filled else F.lit(""))


@dataclass(frozen=True)
class Layout:
    """The paths that records of a layout fill, those they may fill, and how to read their turns."""

    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: Callable[[DataFrame], Column]

    def fingerprints(self) -> list[Column]:
        subsets = [c for n in range(len(self.optional) + 1) for c in combinations(self.optional, n)]
        return [F.xxhash64(F.lit(",".join(sorted([*self.required, *c])))) for c in subsets]


def messages(column: str, role: str, text: str) -> Callable[[DataFrame], Column]:
    """Turns from an array of messages."""
    return lambda df: F.transform(df[column], lambda m: F.struct(m[role].alias("role"), m[text].alias("text"))).cast(TURNS)


def fields(**roles: str) -> Callable[[DataFrame], Column]:
    """Turns from single fields, given as field=role, in that order; fields that are missing or null give none."""

    def turns(df: DataFrame) -> Column:
        there = {c: r for c, r in roles.items() if c in df.columns}
        made = [F.when(df[c].isNotNull(), F.struct(F.lit(r).alias("role"), df[c].alias("text"))) for c, r in there.items()]
        return F.array_compact(F.array(*made)).cast(TURNS)

    return turns


LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), (), messages("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), (), messages("conversations", "from", "value")),
    Layout(("prompt",), ("response", "system"), fields(system="system", prompt="user", response="assistant")),
    Layout(("instruction",), ("input", "output"), fields(instruction="user", input="user", output="assistant")),
)


def canonical_turns(records: DataFrame, ignore: tuple[str, ...] = (), layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of each record, read by the layout that its fingerprint selects; null if no layout fits.

    ``ignore`` names columns that are not part of the record, such as its id.
    """
    own, known = fingerprint(records, ignore), {p for p in field_paths(records.schema)}
    fitting = [layout for layout in layouts if known.issuperset(layout.required)]
    tests = [F.when(own.isin(*layout.fingerprints()), layout.turns(records)) for layout in fitting]
    return F.coalesce(*tests, F.lit(None).cast(TURNS))


def escape(text: Column) -> Column:
    """Break up control strings with a backslash; any text comes back from :func:`unescape` as it was."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_turns(turns: Column) -> Column:
    """The training text as segments of ``text`` and ``loss``; joined, the segments are the text.

    Only the words of assistants are under the loss.  A null role or text counts as empty.
    """
    role = lambda t: F.coalesce(t["role"], F.lit(""))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                segment(F.concat(F.lit(BEGIN), F.url_encode(role(t)), F.lit("\n")), F.lit(False)),
                segment(escape(F.coalesce(t["text"], F.lit(""))), role(t) == "assistant"),
                segment(F.lit(f"{END}\n"), F.lit(False)),
            ),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda b: b.startswith(BEGIN))
    read = lambda b: F.struct(
        F.url_decode(F.substring_index(F.substring(b, len(BEGIN) + 1, 2**31 - 1 - len(BEGIN)), "\n", 1)).alias("role"),
        unescape(F.element_at(F.split(b, "\n", 2), 2)).alias("text"),
    )
    return F.transform(blocks, read)


def conversations_from_rows(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One record ``conv_id, messages`` per conversation from a table with a row for each turn.

    Rows follow their turn number, nulls first; equal ones follow role and text.
    """
    gathered = rows.groupBy(conv_id).agg(F.array_sort(F.collect_list(F.struct(turn, "role", F.col("text").alias("content")))).alias("_rows"))
    return gathered.select(conv_id, F.transform("_rows", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages"))


def format_conversations(rows: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Format conversations kept as rows, read them back, and return counts and digests of what was read.

    A row is a turn: repeated rows are repeated turns.  Rows with a null id
    form one conversation.  Other columns play no part; no rows give no result.
    """
    records = conversations_from_rows(rows, conv_id)
    segments = records.select(conv_id, format_turns(canonical_turns(records, ignore=(conv_id,))).alias("segments"))
    made = segments.select(
        conv_id,
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])).alias("_learned"),
    ).withColumns({"turns": read_turns(F.col("formatted")), "learned": F.array_join("_learned", "")})
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        conv_id,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
