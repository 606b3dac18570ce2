"""Rendering conversations as training text that parses back to exactly the same turns.

The grammar is ``conversation = turn*`` with ``turn = OPEN role NEWLINE text CLOSE NEWLINE``.
A turn is first rendered as it is and parsed again. If anything else comes back, as when a user's
text imitates the end of a turn, it is rendered with more escaping, until the two are identical.
Ordinary text thus stays untouched. Everything runs as built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.llm.words import evaluate_once, text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings around a turn, and the roles whose texts a model is trained on.

    Each control string must have the form ``<name>`` or ``[name]``. One is escaped by writing its
    first character as a character reference such as ``&#60;``.
    """

    open_turn: str = "<|im_start|>"
    close_turn: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    other_controls: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        if self.open_turn == self.close_turn:
            raise ValueError(
                "A turn must open and close with different control strings"
            )
        for control in self.controls:
            if not re.fullmatch(r"<[\w|/]+>|\[[\w|/]+\]", control):
                raise ValueError(f"{control!r} has neither the form <name> nor [name]")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.open_turn, self.close_turn, *self.other_controls

    def parse(self, formatted: Column) -> Column:
        """The array of ``(role, text)`` that a rendered text holds.

        A turn's body ends at the first control string of any kind, as it would for a tokenizer.
        """
        any_control = "|".join(map(re.escape, self.controls))
        brackets = re.escape("".join(sorted({control[0] for control in self.controls})))
        # Only a bracket can begin a control string, so the text between two is taken in one step.
        content = f"(?:[^{brackets}]++|(?!{any_control})[{brackets}])*+"
        body = f"{re.escape(self.open_turn)}({content})(?={any_control})"

        def turn(parts: Column) -> Column:
            role, text = (self.unescape(F.get(parts, part)) for part in (0, 1))
            return F.struct(role.alias("role"), text.alias("text"))

        bodies = F.regexp_extract_all(formatted, F.lit(body), 1)
        return F.transform(
            F.transform(bodies, lambda found: F.split(found, "\n", 2)), turn
        )

    def unescape(self, text: Column) -> Column:
        """The content that a rendered role or text stands for."""
        restored = text
        for plain in (*self.controls, "\n", "&"):
            restored = F.replace(
                restored, F.lit(_escape_first_char(plain)), F.lit(plain)
            )
        # Each replacement walks the whole text, and few texts hold any reference.
        return F.when(F.contains(text, F.lit("&#")), restored).otherwise(text)

    def render(self, role: Column, text: Column) -> Column:
        """A struct of the ``rendered`` turn and the level of ``escaping`` that it needed.

        Level 0 escapes nothing; 1 escapes control strings, and line breaks in the role; 2 also
        escapes ampersands, for content that already looks escaped. Level 2 always parses back.
        """
        source = F.array(F.struct(role.alias("role"), text.alias("text")))

        def attempt(
            level: int, in_role: Sequence[str], in_text: Sequence[str]
        ) -> Column:
            head = F.concat(F.lit(self.open_turn), _escape(role, in_role), F.lit("\n"))
            return evaluate_once(
                F.concat(head, _escape(text, in_text), F.lit(f"{self.close_turn}\n")),
                lambda rendered: F.when(
                    self.parse(rendered) == source,
                    F.struct(
                        rendered.alias("rendered"), F.lit(level).alias("escaping")
                    ),
                ),
            )

        return F.coalesce(
            attempt(0, [], []),
            attempt(1, [*self.controls, "\n"], self.controls),
            attempt(2, ["&", *self.controls, "\n"], ["&", *self.controls]),
        )

    def trained_text(self, formatted: Column, layout: Column) -> Column:
        """The unescaped content under the loss mask, with nothing between the turns."""

        def masked(body: Column, place: Column) -> Column:
            skipped = place["text_start"] - place["start"] - len(self.open_turn)
            text = F.substring(
                body, skipped + 1, place["text_end"] - place["text_start"]
            )
            return F.when(place["loss"], evaluate_once(text, self.unescape))

        # Cutting by turn first keeps the work linear: a substring walks its text from the start.
        pieces = F.split(formatted, re.escape(self.open_turn))
        bodies = F.filter(pieces, lambda _, index: index > 0)
        return F.array_join(F.zip_with(bodies, layout, masked), "")


CHATML = ChatTemplate()


def render_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Render each ``(conv_id, turn, role, text)`` row on its own, without a shuffle.

    ``text`` gives way to ``rendered``, ``escaping`` and a ``source_hash`` of role and text. A null
    role or text counts as empty.
    """
    content = [
        F.make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    ]
    return turns.select("conv_id", "turn", *content).select(
        "conv_id",
        "turn",
        "role",
        F.inline(F.array(template.render(F.col("role"), F.col("text")))),
        F.xxhash64("role", "text").alias("source_hash"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """One row ``(conv_id, formatted, layout, escaped_turns)`` per conversation.

    ``layout`` has for each turn its ``start``, its text's range ``text_start`` to ``text_end``, in
    characters from 0, and ``loss``: whether that range is under the loss mask. The assembled text
    is parsed once more, and the job fails rather than return one that differs from its source.

    Rows follow ``turn``, null last; ties go by role and then by text, and repeated rows all stay.
    Rows without a ``conv_id`` form one conversation. A conversation becomes one string and has to
    fit one; ``format_segments`` has no such limit.
    """
    return _assemble_turns(render_turns(turns, template), ["conv_id"], template)


def format_segments(
    turns: DataFrame, segment_turns: int, template: ChatTemplate = CHATML
) -> DataFrame:
    """Like ``format_conversations``, but with a row per ``segment`` of a conversation.

    A segment covers ``segment_turns`` consecutive values of ``turn``, counted from 0, so a
    conversation of any length is spread over many tasks. Each segment parses on its own and has
    its own ``layout``; joined in order they are the whole conversation. Rows without a ``turn``
    form the null segment, which comes last.
    """
    if segment_turns < 1:
        raise ValueError("A segment needs room for at least one turn")
    segment = F.floor(F.col("turn") / segment_turns)
    rendered = render_turns(turns, template).withColumn("segment", segment)
    return _assemble_turns(rendered, ["conv_id", "segment"], template)


def _assemble_turns(
    rendered: DataFrame, key: Sequence[str], template: ChatTemplate
) -> DataFrame:
    """Join the rendered turns of each key in order, and check that the text parses back."""
    length = F.col("length")
    head = F.instr("rendered", "\n")
    tail = len(template.close_turn) + 1
    # Every turn has parsed back already, so its text is what lies between its head and its tail.
    text = evaluate_once(
        F.substring("rendered", head + 1, length - head - tail), template.unescape
    )
    in_order = Window.partitionBy(*key).orderBy(F.asc_nulls_last("turn"), "role", text)
    end = F.sum(length).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = F.col("end") - length
    place = F.struct(
        start.alias("start"),
        (start + head).alias("text_start"),
        (F.col("end") - tail).alias("text_end"),
        F.col("role").isin(*template.trained_roles).alias("loss"),
    )
    assembled = (
        rendered.repartition(*key)
        .withColumn("length", F.length("rendered"))
        .withColumn("end", end.cast("int"))
        .groupBy(*key)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(place.alias("place"), "rendered", "source_hash")
                )
            ).alias("turns"),
            F.count_if(F.col("escaping") > 0).alias("escaped_turns"),
        )
    )

    def verified(formatted: Column) -> Column:
        parsed = template.parse(formatted)
        hashes = F.transform(
            parsed, lambda turn: F.xxhash64(turn["role"], turn["text"])
        )
        failure = F.format_string(
            "Conversation %s does not parse back to its turns", "conv_id"
        )
        same = hashes == F.col("turns.source_hash")
        return F.when(same, formatted).otherwise(F.raise_error(failure))

    return assembled.select(
        *key,
        evaluate_once(F.array_join("turns.rendered", ""), verified).alias("formatted"),
        F.col("turns.place").alias("layout"),
        "escaped_turns",
    )


def _escape_first_char(plain: str) -> str:
    return f"&#{ord(plain[0])};{plain[1:]}"


def _escape(text: Column, conflicts: Sequence[str]) -> Column:
    for plain in conflicts:
        text = F.replace(text, F.lit(plain), F.lit(_escape_first_char(plain)))
    return text
