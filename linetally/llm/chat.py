"""Formats conversations for training by a declarative template.

A finite-state machine over roles checks the order of turns. Each turn becomes
three segments: an opening that names the role, the text, and a closing. Only
texts of the roles that the template marks carry loss. Control strings inside
texts are escaped, so that no text can open or close a turn, and can be restored
exactly. Everything is DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, roles and order of a chat format.

    A turn is ``opening`` role ``middle`` text ``closing``. ``controls`` are escaped
    within texts and roles, with the three marks: every string that a tokenizer may
    read as a command. The first character of a control must not occur again in any.
    ``follows`` lists the roles allowed after each role; "" is the start.
    """

    opening: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def _control_pattern(self, between: str) -> str:
        """Matches ``between`` after the first character of a control, if its rest follows after any backslashes."""
        controls = {self.opening, self.middle, self.closing, *self.controls}
        firsts = {control[0] for control in controls}
        if any(len(control) < 2 or firsts & set(control[1:]) for control in controls):
            raise ValueError("the first character of a control string must not occur again in any")
        places = []
        for first in sorted(firsts):
            rests = "|".join(re.escape(control[1:]) for control in sorted(controls) if control[0] == first)
            places.append(rf"(?<={re.escape(first)}){between}(?=\\*(?:{rests}))")
        return "|".join(places)

    def escape(self, text: Column) -> Column:
        """Puts a backslash after the first character of each control, also where some stand already."""
        return F.regexp_replace(text, F.lit(self._control_pattern("")), F.lit(r"\\"))

    def restore(self, text: Column) -> Column:
        """The text that was escaped."""
        return F.regexp_replace(text, F.lit(self._control_pattern(r"\\")), F.lit(""))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(
    turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text", template: ChatTemplate | None = None
) -> DataFrame:
    """One row for each conversation: the key, ``segments`` (``text``, ``loss``) and ``valid``.

    ``valid`` tells whether the machine accepts the order of roles and the last turn
    carries loss; others are formatted too. Turns stand by ``order``, nulls first, ties
    by role and text; repeated rows are turns of their own. Null roles and texts count
    as empty. A null key is a conversation like any other. Other columns are ignored.
    A conversation must fit in memory, as its text does in any format.
    """
    template = template or ChatTemplate()
    turn = F.struct(F.col(order).alias("at"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    gathered = turns.groupBy(F.col(key).alias("_key")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    allowed = F.array(*(F.lit(f"{before}>{after}") for before, afters in template.follows.items() for after in afters))
    silent = F.lit(False)

    def segments(each: Column) -> Column:
        opened = F.concat(F.lit(template.opening), template.escape(each["role"]), F.lit(template.middle))
        return F.array(_segment(opened, silent), _segment(template.escape(each["text"]), each["role"].isin(*template.loss)), _segment(F.lit(template.closing), silent))

    def step(state: Column, each: Column) -> Column:
        # The state is the last role, and null once an order was refused.
        return F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), each["role"])), each["role"])

    last = F.aggregate("turns", F.lit(""), step)
    return gathered.select(
        F.col("_key").alias(key),
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.coalesce(last.isin(*template.loss), silent).alias("valid"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def loss_text(segments: Column, template: ChatTemplate) -> Column:
    """All text that carries loss, restored, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda segment: segment["loss"]), lambda segment: template.restore(segment["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, as they were before."""
    bodies = F.split(formatted, re.escape(template.closing), -1)

    def turn(body: Column) -> Column:
        parts = F.split(F.substring(body, len(template.opening) + 1, 2**31 - 1), re.escape(template.middle), 2)
        return F.struct(template.restore(parts[0]).alias("role"), template.restore(parts[1]).alias("text"))

    return F.transform(F.slice(bodies, 1, F.size(bodies) - 1), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from its segments."""
    template = template or ChatTemplate()
    formatted = format_conversations(turns, template=template).select("conv_id", "segments", "valid", formatted_text(F.col("segments")).alias("formatted"))
    restored = formatted.select("*", read_turns(F.col("formatted"), template).alias("turns"), loss_text(F.col("segments"), template).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return restored.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
    )
