"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions.

    <|turn|>user<|text|>Hello<|next|>Anyone there?<|end|>
    <|turn|>assistant<|text|>Yes.<|end|>

Consecutive messages with the same role are merged into one turn, separated by `<|next|>`. Every marker starts with
`<|`. To prevent marker injection, texts and roles are escaped by adding a backslash wherever `<` and `|` are
separated by zero or more backslashes.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from funnelyard.llm.expressions import (
    let,
    running_sums,
    span,
    text_slices,
    text_or_empty,
)

TURN = "<|turn|>"
TEXT = "<|text|>"
NEXT = "<|next|>"
END = "<|end|>\n"
NO_ROLE = "<|nobody|>"
TURNS_PER_PART = 1024


def format_conversations(
    messages_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return the `formatted` text and its `loss_spans` for each `conv_id` and `part`.

    `loss_spans` holds the code point ranges of the messages whose role is in `loss_roles`.

    Only `conv_id`, `turn`, `role` and `text` are read from `messages_df`. Messages are ordered by turn, nulls last,
    with ties broken by role and text. Null text is treated as empty, null roles are preserved, rows with a null
    `conv_id` form one conversation, and duplicate rows are kept.

    A typical conversation has one part. Longer ones are split by turn number every `turns_per_part` turns, so no task
    has to hold an entire conversation in memory. Each part is valid on its own. Messages with a null `turn` form the
    null part.
    """
    message = struct(
        col("turn").isNull().alias("last"),
        "turn",
        "role",
        text_or_empty().alias("text"),
    )
    keyed_df = messages_df.select(
        "conv_id", part_number(turns_per_part), message.alias("message")
    )
    grouped = keyed_df.groupBy("conv_id", "part")
    turns_df = grouped.agg(
        let(sort_array(collect_list("message")), _merge_consecutive_turns).alias(
            "turns"
        )
    )
    rendered = let(
        flatten(transform("turns", lambda turn: _add_turn_markers(turn, loss_roles))),
        _render_frames,
    )
    return turns_df.select("conv_id", "part", inline(array(rendered)))


def part_number(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Compute a message's `part` index within its conversation."""
    return floor(col("turn") / turns_per_part).alias("part")


def parse_messages(formatted: Column) -> Column:
    """Parse a formatted conversation back into the exact `role` and `text` of each message."""

    def parse_turn(fields: Column) -> Column:
        role = when(fields[0] != NO_ROLE, _unescape_markers(fields[0])).alias("role")
        texts = F.slice(fields, 2, size(fields) - 2)
        return transform(
            texts, lambda text: struct(role, _unescape_markers(text).alias("text"))
        )

    delimiter_pattern = "|".join(map(re.escape, (TEXT, NEXT, END)))
    turns = F.filter(split(formatted, re.escape(TURN)), lambda turn: turn != "")
    return flatten(
        transform(turns, lambda turn: let(split(turn, delimiter_pattern), parse_turn))
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract the text covered by the loss mask, unescaped and concatenated without separators."""
    return array_join(
        transform(text_slices(formatted, loss_spans), _unescape_markers), ""
    )


def _escape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def _unescape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _merge_consecutive_turns(ordered: Column) -> Column:
    """Merge each run of consecutive messages with the same role into a struct of `role` and `texts`."""

    def is_turn_start(index: Column) -> Column:
        return (index == 0) | ~ordered[index]["role"].eqNullSafe(
            get(ordered, index - 1)["role"]
        )

    def build_turn(start: Column, next_start: Column) -> Column:
        turn_messages = F.slice(
            ordered, start + 1, coalesce(next_start, size(ordered)) - start
        )
        return struct(
            ordered[start]["role"].alias("role"), turn_messages["text"].alias("texts")
        )

    turn_starts = F.filter(sequence(lit(0), size(ordered) - 1), is_turn_start)
    return let(
        turn_starts,
        lambda starts: zip_with(starts, F.slice(starts, 2, size(starts)), build_turn),
    )


def _add_turn_markers(turn: Column, loss_roles: Sequence[str]) -> Column:
    """Build one frame per message in a turn: the escaped text, its prefix and suffix markers, and a loss flag."""
    header = concat(
        lit(TURN), coalesce(_escape_markers(turn["role"]), lit(NO_ROLE)), lit(TEXT)
    )

    def build_frame(text: Column, index: Column) -> Column:
        return struct(
            when(index == 0, header).otherwise(NEXT).alias("before"),
            _escape_markers(text).alias("text"),
            when(index == size(turn["texts"]) - 1, END).otherwise("").alias("after"),
            turn["role"].isin(list(loss_roles)).alias("has_loss"),
        )

    return transform(turn["texts"], build_frame)


def _render_frames(frames: Column) -> Column:
    def compute_loss_span(frame: Column, frame_end: Column) -> Column:
        text_end = frame_end - length(frame["after"])
        return when(frame["has_loss"], span(text_end - length(frame["text"]), text_end))

    def render(strings: Column) -> Column:
        spans = zip_with(
            frames, running_sums(transform(strings, length)), compute_loss_span
        )
        return struct(
            array_join(strings, "").alias("formatted"),
            array_compact(spans).alias("loss_spans"),
        )

    return let(
        transform(
            frames, lambda frame: concat(frame["before"], frame["text"], frame["after"])
        ),
        render,
    )
