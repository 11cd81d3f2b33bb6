"""Chat formatting of records in many layouts.

A record's fingerprint is a hash of its nested field paths.  It selects a declarative mapping, which
says where the record keeps its turns; the mapping turns instruction, prompt and message layouts into
the same (role, text) turns.  Turns are then written with control strings around them.  Control strings
inside a text get an escape, so the output can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this and other common chat templates.
CONTROL = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
           "<|endoftext|>", "<|startoftext|>")
_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where records of one shape keep their turns.

    ``paths`` lists the nested field paths of the shape, ``[]`` standing for the items of a list.
    Either ``items`` names the list of turns and ``role`` and ``text`` fields of its items, or ``fields``
    pairs a role with the path of its text.  ``roles`` renames roles.
    """

    paths: tuple[str, ...]
    items: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("role", "text"), items="$", role="role", text="text"),
    Layout(("role", "content"), items="$", role="role", text="content"),
    Layout(("messages[].role", "messages[].content"), items="$.messages", role="role", text="content"),
    Layout(("conversations[].from", "conversations[].value"), items="$.conversations", role="from", text="value",
           roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(("instruction", "input", "output"), fields=(("user", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
    Layout(("instruction", "output"), fields=(("user", "$.instruction"), ("assistant", "$.output"))),
    Layout(("prompt", "completion"), fields=(("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout(("prompt", "response"), fields=(("user", "$.prompt"), ("assistant", "$.response"))),
    Layout(("question", "answer"), fields=(("user", "$.question"), ("assistant", "$.answer"))),
)


def _shape(paths: tuple[str, ...]) -> str:
    """The field names and nesting of a layout, as ``schema_of_variant`` writes them without types."""
    tree: dict = {}
    for path in paths:
        node = tree
        for part in path.split("."):
            node = node.setdefault(part, {})

    def write(node: dict) -> str:
        return "OBJECT<" + ", ".join(
            f"{name.removesuffix('[]')}: " + (f"ARRAY<{write(below)}>" if name.endswith("[]") else "") for name, below in sorted(node.items())) + ">"

    return write(tree)


def fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field names; the types of single values don't count."""
    shape = F.regexp_replace(F.schema_of_variant(record), r"\b[A-Z_]+(\(\d+, ?\d+\))?(?=[,>])", "")
    return F.sha2(shape, 256)


def _mapped(record: Column, layout: Layout) -> Column:
    get = lambda value, path: F.coalesce(F.try_variant_get(value, path, "string"), F.lit(""))
    if layout.fields:
        turns = F.array(*[F.struct(F.lit(role).alias("role"), get(record, path).alias("text")) for role, path in layout.fields])
        # An optional input that is empty is no turn.
        return F.filter(turns, lambda t: (t["text"] != "") | (t["role"] == "assistant"))
    items = F.array(record) if layout.items == "$" else F.try_variant_get(record, layout.items, "array<variant>")
    renamed = lambda role: F.coalesce(F.create_map(*[F.lit(x) for pair in layout.roles for x in pair])[role], role) if layout.roles else role
    return F.transform(items, lambda item: F.struct(renamed(get(item, f"$.{layout.role}")).alias("role"), get(item, f"$.{layout.text}").alias("text")))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a variant record, array<struct<role, text>>; null when no layout has its fingerprint.

    Null roles and texts become empty.
    """
    found, mark = F.lit(None).cast(_TURNS), fingerprint(record)
    for layout in layouts:
        known = hashlib.sha256(_shape(layout.paths).encode()).hexdigest()
        found = F.when(mark == known, _mapped(record, layout)).otherwise(found)
    return found


def _inside_control(middle: str) -> str:
    """``middle`` after the first character of a control string, whatever backslashes follow it."""
    return "|".join(
        rf"(?<={re.escape(first)}){middle}(?=\\*(?:{'|'.join(re.escape(c[1:]) for c in CONTROL if c[0] == first)}))"
        for first in sorted({c[0] for c in CONTROL}))


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string, also of those that have some."""
    return F.regexp_replace(text, _inside_control(""), r"\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _inside_control(r"\\"), "")


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) from turn rows (conv_id, turn, role, text).

    Turns are written in the order of ``turn``; rows that repeat a turn number all stay, ordered by role
    and text.  Null roles and texts count as empty.  ``loss_spans`` are the places of the assistant's
    texts, array<struct<start, size>> in code points from 0: what a model is trained to write.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(TURN), F.col("role"), F.lit(TEXT))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.length("head") + F.length("text") + len(END)
    start = F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.length("head")
    written = (turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), (F.col("role") == "assistant").alias("learned"))
               .withColumn("head", head).withColumn("start", start).withColumn("place", F.row_number().over(order)))
    parts = F.array_sort(F.collect_list(F.struct(
        "place", F.concat("head", "text", F.lit(END)).alias("written"), "learned", "start", F.length("text").cast("long").alias("size"))))
    return written.groupBy("conv_id").agg(parts.alias("parts")).select(
        "conv_id", F.array_join(F.transform("parts", lambda p: p["written"]), "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p["learned"]), lambda p: F.struct(p["start"].alias("start"), p["size"].alias("size"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, array<struct<role, text>>."""
    pieces = F.split(formatted, re.escape(END))
    halves = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.split(F.substring(p, F.lit(len(TURN) + 1), F.length(p)), re.escape(TEXT)))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["size"].cast("int")))), "")


def format_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Format records of any known layout: (conv_id, formatted, loss_spans).

    ``records`` has (conv_id, turn, record): a variant with a whole conversation, or with one turn of it.
    Records of a conversation are taken in the order of ``turn``.  A conversation of which no record has
    a known layout is left out; see ``unknown_layouts``.
    """
    turns = records.select("conv_id", F.col("turn").alias("record_no"), F.posexplode(canonical_turns(F.col("record"), layouts))).select(
        "conv_id", F.struct("record_no", "pos").alias("turn"), F.col("col.role").alias("role"), F.col("col.text").alias("text"))
    return format_turns(turns)


def unknown_layouts(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(fingerprint, schema, records): the shapes that no layout covers, to write mappings for."""
    return records.filter(canonical_turns(F.col("record"), layouts).isNull()).groupBy(
        fingerprint(F.col("record")).alias("fingerprint"), F.schema_of_variant("record").alias("schema")).agg(F.count(F.lit(1)).alias("records"))
