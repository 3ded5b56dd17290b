"""Lossless formatting of conversations for training, using built-in DataFrame functions.

A message may contain turn markers, which would inject a turn or end one early. To prevent this,
every turn is rendered, parsed and compared with its source. Only turns that fail this round trip
are escaped, using the lowest escape level that makes them pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.corpus import lookup_table, text_or_empty
from blotter.operators.ranking import with_running_totals

PART_BYTES = 4 * 2**20

# Escape levels: nothing, whole markers, or every character that starts a marker. The last level
# leaves no position in a field where a marker could start, so it always round-trips.
PLAIN, MARKERS, INITIALS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening` + role + `separator` + text + `closing`.

    Within a role or text, `escape` followed by a digit encodes the escape character, a marker or a
    marker's first character. The loss is computed on the texts of `trained_roles`.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    escape: str = "\\"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or self.escape.isdigit():
            raise ValueError("the escape must be one character, and no digit")
        for marker in self._markers:
            if not marker or marker[0].isdigit() or self.escape in marker:
                raise ValueError(
                    f"the marker {marker!r} is empty or could be part of an escape"
                )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation, left to right, into an array of (`role`, `text`) structs.

        A role ends at the first separator and a text at the first closing marker, so parsing is
        unambiguous. Turns containing an extra marker and unparseable trailing text become null.
        """
        opening, separator, closing = map(
            re.escape, (self.opening, self.separator, self.closing)
        )
        pattern = f"(?s){opening}(?>.*?{separator}).*?{closing}|.+"
        return F.transform(
            F.regexp_extract_all(formatted, F.lit(pattern), 0), self._parsed_turn
        )

    def masked_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the unescaped, concatenated text of all spans in `loss_mask`."""

        def extract_span(content: Column, span: Column) -> Column:
            span_bytes = F.substring(
                content, span.byte_start + 1, span.byte_end - span.byte_start
            )
            return self.unescaped(span_bytes.cast("string"))

        def concat_spans(content: Column) -> Column:
            return F.array_join(
                F.transform(loss_mask, lambda span: extract_span(content, span)), ""
            )

        return _evaluate_once(formatted.cast("binary"), concat_spans)

    def least_escaping(self, role: Column, text: Column) -> Column:
        """Return the lowest escape level at which the turn round-trips."""
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))
        level = F.raise_error("a turn doesn't parse back however it is escaped")
        for candidate in (INITIALS, MARKERS, PLAIN):
            turn = F.concat(
                self.header(role, candidate),
                self.body(text, candidate),
                F.lit(self.closing),
            )
            level = F.when(self.parse(turn) == expected, candidate).otherwise(level)
        return level

    def header(self, role: Column, level: int) -> Column:
        escaped = self._escaped(role, self._markers, level)
        return F.concat(F.lit(self.opening), escaped, F.lit(self.separator))

    def body(self, text: Column, level: int) -> Column:
        return self._escaped(text, [self.opening, self.closing], level)

    def unescaped(self, field: Column) -> Column:
        for literal, escaped in reversed(self._escapes.items()):
            field = F.replace(field, F.lit(escaped), F.lit(literal))
        return field

    @property
    def _markers(self) -> list[str]:
        return [self.opening, self.closing, self.separator]

    @property
    def _escapes(self) -> dict[str, str]:
        literals = dict.fromkeys(
            [self.escape, *self._markers, *(marker[0] for marker in self._markers)]
        )
        return {
            literal: f"{self.escape}{digit}" for digit, literal in enumerate(literals)
        }

    def _escaped(self, field: Column, markers: list[str], level: int) -> Column:
        if level == PLAIN:
            return field
        to_escape = markers if level == MARKERS else [marker[0] for marker in markers]
        for literal in (self.escape, *to_escape):
            field = F.replace(field, F.lit(literal), F.lit(self._escapes[literal]))
        return field

    def _parsed_turn(self, turn: Column) -> Column:
        def parse_fields(content: Column) -> Column:
            role = F.substring_index(content, self.separator, 1)
            text = F.substr(content, F.length(role) + len(self.separator) + 1)
            role_has_marker = role.contains(self.opening) | role.contains(self.closing)
            is_valid = (
                content.contains(self.separator)
                & ~role_has_marker
                & ~text.contains(self.opening)
            )
            fields = self.unescaped(role).alias("role"), self.unescaped(text).alias(
                "text"
            )
            return F.when(is_valid, F.struct(*fields))

        content_length = F.length(turn) - len(self.opening) - len(self.closing)
        content = F.substring(turn, len(self.opening) + 1, content_length)
        is_delimited = turn.startswith(self.opening) & turn.endswith(self.closing)
        return F.when(is_delimited, _evaluate_once(content, parse_fields))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render the (`turn`, `role`, `text`) rows of each `conv_id` as a single text.

    Returns `conv_id`, `part`, `is_whole`, `text`, `n_escaped` (the number of escaped turns) and
    `loss_mask`. The mask has one span for the text of each turn with a trained role: `start` and
    exclusive `end` in code points, plus `byte_start` and `byte_end`.

    Conversations larger than `part_bytes` are never collected in a single task. They are split at
    turn boundaries into rows of about that size, which form the full text when concatenated in
    `part` order. Individual turns are never split. Turns are sorted by `turn` (nulls last), role
    and text, and duplicate rows are kept. Null roles and texts are treated as empty, invalid UTF-8
    is replaced, and rows with a null id form one conversation. Other columns are ignored, and empty
    input produces no rows.
    """
    fields = [
        F.make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    ]
    role = F.col("role")
    text = F.col("text")
    level = F.col("level")
    order = [F.asc_nulls_last("turn"), role, text]
    parts = _assign_parts(
        turns.select("conv_id", "turn", *fields), order, template, part_bytes
    )

    def render_at_level(
        render: Callable[[Column, int], Column], field: Column
    ) -> Column:
        plain, markers, initials = (
            render(field, candidate) for candidate in (PLAIN, MARKERS, INITIALS)
        )
        return (
            F.when(level == PLAIN, plain)
            .when(level == MARKERS, markers)
            .otherwise(initials)
        )

    running_window = (
        Window.partitionBy("key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    closing, bounds = F.lit(template.closing), []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        body_length = length_fn("body")
        end = F.sum(length_fn("header") + body_length + length_fn(closing)).over(
            running_window
        ) - length_fn(closing)
        bounds += [
            (end - body_length).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]
    rendered = F.struct("span.start", F.concat("header", "body", closing).alias("text"))
    trained_span = F.when(role.isin(list(template.trained_roles)), F.col("span"))
    return (
        # Render after repartitioning so that each text is shuffled only once.
        parts.withColumn("key", F.struct("conv_id", "part", "is_whole"))
        .repartition("key")
        .withColumn("level", template.least_escaping(role, text))
        .withColumn("header", render_at_level(template.header, role))
        .withColumn("body", render_at_level(template.body, text))
        .withColumn("span", F.struct(*bounds))
        .groupBy("key")
        .agg(
            F.array_join(F.sort_array(F.collect_list(rendered))["text"], "").alias(
                "text"
            ),
            F.count_if(level != PLAIN).alias("n_escaped"),
            F.sort_array(F.collect_list(trained_span)).alias("loss_mask"),
        )
        .select("key.*", "text", "n_escaped", "loss_mask")
    )


def _assign_parts(
    turns: DataFrame, order: list[Column], template: ChatTemplate, part_bytes: int
) -> DataFrame:
    """Add `part` and `is_whole`. Running totals are computed only for oversized conversations."""
    marker_bytes = len(
        f"{template.opening}{template.separator}{template.closing}".encode()
    )
    turn_bytes = (
        F.octet_length("role").cast("long") + F.octet_length("text") + marker_bytes
    )
    keyed = turns.withColumn("key", F.struct("conv_id"))
    sizes = keyed.groupBy("key").agg(F.sum(turn_bytes).alias("size"))
    oversized = lookup_table(
        sizes.filter(F.col("size") > part_bytes).select("key"), "key"
    )
    unsplit_columns = {"part": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    if not oversized.size:
        return turns.withColumns(unsplit_columns)
    with_totals = with_running_totals(
        oversized.join(keyed, "left_semi"), order, {"upto": turn_bytes}, ["conv_id"]
    )
    part = F.floor((F.col("upto") - turn_bytes) / part_bytes).alias("part")
    split_turns = with_totals.select(
        *turns.columns, part, F.lit(False).alias("is_whole")
    )
    return (
        oversized.join(keyed, "left_anti")
        .drop("key")
        .withColumns(unsplit_columns)
        .unionByName(split_turns)
    )


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once. In a lambda, Spark recomputes it per reference."""
    return F.transform(F.array(value), lambda x: fn(x))[0]
