"""Brings chat records of different layouts into one form and writes them as training text.

The nested field paths of a record, hashed, are its schema fingerprint. It selects a
declared layout, which says where the turns are. The template marks turns and escapes
its own control strings inside texts, so the text can be read back exactly.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role: string, text: string>>"


class Listed(NamedTuple):
    """Turns in an array: its field, and the fields of role and text; ``roles`` renames roles."""

    field: str
    role: str
    text: str
    roles: dict[str, str] = {}

    def paths(self) -> str:
        return f"OBJECT<{self.field}: ARRAY<OBJECT<{', '.join(sorted((self.role, self.text)))}>>>"

    def fits(self, record: Column) -> Column:
        """Whether the record has these fields among others; an empty array has no turns."""
        found = F.schema_of_variant(F.try_variant_get(record, f"$.{self.field}", "variant"))
        named = [found.rlike(rf"^ARRAY<OBJECT<(.*, )?{re.escape(name)}: ") for name in (self.role, self.text)]
        return (found == "ARRAY<VOID>") | (named[0] & named[1])

    def turns(self, record: Column) -> Column:
        rows = F.variant_get(record, f"$.{self.field}", f"array<struct<{self.role}: string, {self.text}: string>>")
        names = F.create_map(*[F.lit(x) for pair in self.roles.items() for x in pair]) if self.roles else None
        role = lambda t: t[self.role] if names is None else F.coalesce(F.get(F.array(names[t[self.role]]), F.lit(0)), t[self.role])
        return F.transform(rows, lambda t: F.struct(
            F.coalesce(role(t), F.lit("")).alias("role"), F.coalesce(t[self.text], F.lit("")).alias("text")))


class Flat(NamedTuple):
    """One field per turn, in order; fields of one role in a row are joined by an empty line."""

    fields: tuple[tuple[str, tuple[str, ...]], ...]

    def paths(self) -> str:
        return f"OBJECT<{', '.join(sorted(f for _, own in self.fields for f in own))}>"

    def fits(self, record: Column) -> Column:
        """Whether the record has these fields among others."""
        fields = [f for _, own in self.fields for f in own]
        return reduce(and_, [F.try_variant_get(record, f"$.{f}", "variant").isNotNull() for f in fields])

    def turns(self, record: Column) -> Column:
        text = lambda own: F.concat_ws("\n\n", *[F.variant_get(record, f"$.{f}", "string") for f in own])
        return F.array(*[F.struct(F.lit(role).alias("role"), text(own).alias("text")) for role, own in self.fields])


LAYOUTS = (
    Listed("messages", "role", "content"),
    Listed("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    Flat((("user", ("prompt",)), ("assistant", ("response",)))),
    Flat((("user", ("prompt",)), ("assistant", ("completion",)))),
    Flat((("user", ("instruction",)), ("assistant", ("output",)))),
    Flat((("user", ("instruction", "input")), ("assistant", ("output",)))),
    Flat((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
)


def schema_fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a variant, whatever the types of its values."""
    kinds = r": (?!OBJECT<|ARRAY<)[A-Z_]+(\(\d+,\s?\d+\))?"
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), kinds, ""))


def canonical_turns(record: Column, layouts: tuple = LAYOUTS) -> Column:
    """Turns (role, text) of a variant record; null if it lacks the fields of every layout.

    The fingerprint selects the layout. A record with further fields takes the layout with
    the most fields of those it has.
    """
    found = F.lit(None).cast(TURNS)
    for layout in sorted(reversed(layouts), key=lambda x: len(x.paths().split(", "))):
        found = F.when(layout.fits(record), layout.turns(record).cast(TURNS)).otherwise(found)
    mark = schema_fingerprint(record)
    for layout in reversed(layouts):
        found = F.when(mark == F.xxhash64(F.lit(layout.paths())), layout.turns(record).cast(TURNS)).otherwise(found)
    return found


def escaped(text: Column) -> Column:
    """The text with a backslash more in every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escaped_role(role: Column) -> Column:
    """Roles end at a line feed, so theirs are written ``<n>``."""
    return F.replace(F.regexp_replace(escaped(role), r"<(\\*)n>", r"<\\$1n>"), F.lit("\n"), F.lit("<n>"))


def _unescaped_role(role: Column) -> Column:
    return unescaped(F.regexp_replace(F.replace(role, F.lit("<n>"), F.lit("\n")), r"<\\(\\*)n>", r"<$1n>"))


def formatted(records: DataFrame, record: str = "record", layouts: tuple = LAYOUTS) -> DataFrame:
    """Add ``segments`` (text, trained) and ``formatted``, their texts joined.

    ``record`` is a variant. Segments with ``trained`` are what a model learns to write:
    the texts of assistant turns. Null texts and roles are empty. A record without turns
    is an empty text; one of an unknown layout has nulls. Columns of these names are replaced.
    """
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    segments = F.flatten(F.transform("_turns", lambda t: F.array(
        segment(F.concat(F.lit(START), _escaped_role(t["role"]), F.lit("\n")), F.lit(False)),
        segment(escaped(t["text"]), t["role"] == "assistant"),
        segment(F.lit(END), F.lit(False)))))
    return records.withColumn("_turns", canonical_turns(F.col(record), layouts)) \
        .withColumn("segments", segments).drop("_turns") \
        .withColumn("formatted", F.when(F.col("segments").isNotNull(), F.array_join("segments.text", "")))


def read_turns(text: Column) -> Column:
    """Turns (role, text) read back from formatted text."""
    parts = F.split(text, r"<\|im_start\|>")
    head = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: F.struct(
        _unescaped_role(head(p)).alias("role"),
        unescaped(F.substring(p, F.length(head(p)) + 2, F.length(p) - F.length(head(p)) - 1 - len(END))).alias("text")))


def trained_text(segments: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")
