"""Training text for chat models from records of many layouts.

Conversations come as lists of messages, as prompts with completions or as
instructions with outputs.  The field paths that a record fills in are hashed,
and that fingerprint selects a mapping which states where the turns are.  The
turns are then written out with one template, and a loss mask says which parts
a model should learn to produce.

Control strings inside texts are escaped with a backslash, which ``parse``
takes out again, so no text can pass for the end of a turn.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEARNED_ROLE = "assistant"
TURN_START, TURN_END = "<s>", "</s>"
#: What chat templates use as control strings, split behind the first character.
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"
#: Names of the same roles in message lists of other origin.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Field paths a record fills in, those it may leave out, and the turns they hold."""

    paths: tuple[str, ...]
    optional: tuple[str, ...]
    turns: Callable[[], Column]


def _turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _messages(field: str, role: str, text: str, renamed: bool = False) -> Callable[[], Column]:
    def turns() -> Column:
        def turn(m: Column) -> Column:
            name = m[role]
            if renamed:
                for old, new in ROLES.items():
                    name = F.when(m[role] == old, new).otherwise(name)
            return _turn(name, m[text])
        return F.transform(field, turn)
    return turns


def _exchange(system: str | None, asked: tuple[str, ...], answer: str) -> Callable[[], Column]:
    def turns() -> Column:
        user = _turn("user", F.concat_ws("\n\n", *asked))
        first = F.array(_turn("system", F.col(system))) if system else F.array()
        both = F.array(user, _turn(LEARNED_ROLE, F.col(answer)))
        return F.when(F.col(system).isNotNull(), F.concat(first, both)).otherwise(both) if system else both
    return turns


LAYOUTS = [
    Layout(("messages.role", "messages.content"), (), _messages("messages", "role", "content")),
    Layout(("conversations.from", "conversations.value"), (), _messages("conversations", "from", "value", True)),
    Layout(("instruction", "output"), ("input", "system"), _exchange("system", ("instruction", "input"), "output")),
    Layout(("prompt", "completion"), ("system",), _exchange("system", ("prompt",), "completion")),
    Layout(("prompt", "response"), ("system",), _exchange("system", ("prompt",), "response")),
    Layout(("question", "answer"), (), _exchange(None, ("question",), "answer")),
]
FIELDS = sorted({path for layout in LAYOUTS for path in layout.paths + layout.optional})


def _filled(schema: T.StructType) -> dict[str, Column]:
    """For each known path that the columns have: whether a record fills it in."""
    found = {}
    for path in FIELDS:
        name, _, inner = path.partition(".")
        if name not in schema.names:
            continue
        kind = schema[name].dataType
        if not inner:
            if isinstance(kind, T.StringType):
                found[path] = F.col(name).isNotNull()
        elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType) and inner in kind.elementType.names:
            found[path] = _any_filled(name, inner)
    return found


def _any_filled(name: str, inner: str) -> Column:
    return F.coalesce(F.exists(name, lambda item: item[inner].isNotNull()), F.lit(False))


def _fingerprint(paths: list[Column] | list[str]) -> Column:
    listed = F.array_compact(F.array(*paths)) if paths and isinstance(paths[0], Column) else F.array(*map(F.lit, paths))
    return F.xxhash64(F.array_join(listed, "\n"))


def canonical_turns(records: DataFrame, key: str) -> DataFrame:
    """``key``, the ``layout`` fingerprint and ``turns`` (``role``, ``text``) of every record.

    Columns that no layout knows are ignored.  Missing roles and texts count
    as empty.  Records that fit no layout have null ``turns``.
    """
    filled = _filled(records.schema)
    marked = records.withColumn("layout", _fingerprint([F.when(here, F.lit(path)) for path, here in filled.items()] or [F.lit("")]))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in LAYOUTS:
        if not set(layout.paths) <= set(filled):
            continue
        present = [p for p in layout.optional if p in filled]
        for p in set(layout.optional) - set(present):
            records = marked = marked.withColumn(p, F.lit(None).cast("string"))
        for size in range(len(present) + 1):
            for extra in combinations(present, size):
                turns = F.when(F.col("layout") == _fingerprint(sorted(layout.paths + extra)), layout.turns()).otherwise(turns)
    return marked.select(key, "layout", turns.alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _role_line(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def render(turns: DataFrame, key: str) -> DataFrame:
    """``key``, the ``formatted`` text and its ``loss_mask``: ``start`` and ``length`` in code points of what is learned."""
    written = turns.select(key, F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN_START), _role_line(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == LEARNED_ROLE).alias("learned"))).alias("parts"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def place(state: Column, part: Column) -> Column:
        begin, size = state["at"] + F.length(part["head"]), F.length(part["body"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct((begin + size + len(TURN_END)).alias("at"),
                        F.when(part["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return written.select(
        key, F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), "").alias("formatted"),
        F.aggregate("parts", start, place, lambda state: state["spans"]).alias("loss_mask"))


def parse(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted text was written from."""
    pattern = F.lit(rf"(?s){TURN_START}(.*?)\n(.*?){TURN_END}")
    pairs = F.arrays_zip(F.regexp_extract_all(formatted, pattern, 1).alias("role"), F.regexp_extract_all(formatted, pattern, 2).alias("text"))
    return F.transform(pairs, lambda p: F.struct(_role_of(p["role"]).alias("role"), unescape(p["text"]).alias("text")))


def learned_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(mask, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def message_records(rows: DataFrame) -> DataFrame:
    """One record with its ``messages`` per ``conv_id`` from one row per turn; equal turn numbers sort by role and text."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("messages"))


def formatted_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given one row per turn, and describe what reads back from the formatted text."""
    done = render(canonical_turns(message_records(rows), "conv_id"), "conv_id").select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
