"""Format conversations as training windows that fit a token budget.

Window boundaries come from prefix sums of per-turn token counts. Turns are grouped by conversation
in a single shuffle. Very long conversations are split into segments using a distributed prefix sum.
Using only token counts, each segment maps every possible start of its first window (entry) to the
end of its last window (exit). These mappings are chained, and each segment then builds the windows
that start in it. Segmentation affects the query plan but never the resulting windows.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from linkloom.llm.bpe import encode, token_counter
from linkloom.llm.chat_template import CLOSE, split_turn_line, render_turn, text_start
from linkloom.llm.corpus import map_rows, repartition_if_small, text_or_empty
from linkloom.plans.ordering import with_prefix_sum
from linkloom.plans.scratch import save
from linkloom.plans.skew import lookup

BUDGETS_PER_SEGMENT = 64
TIE_BREAK_CHARS = 100
# A quarter of the minimum budget still fits the control strings plus one character.
MIN_BUDGET = 64
TURN_FIELDS = ["role", "line", "tokens"]


def format_chats(
    turns: DataFrame, vocabulary_path: str, budget: int = 2048, history: int = 512
) -> DataFrame:
    """Render (`conv_id`, `turn`, `role`, `text`) rows as windows of at most `budget` tokens.

    Each window holds as many complete turns as fit. Later windows start with repeated context: the
    opening system turn, if it uses at most half the budget, and up to `history` tokens of the most
    recent turns. A turn too long for one window is split across several, each with that context.
    `loss_spans` (code points, end-exclusive) cover only non-repeated assistant text, so each text
    counts once. The output also has `conv_id`, `text`, `n_tokens` and `n_repeated` (a turn count).
    Window order is defined by `position` (the first new turn's token offset in the conversation)
    and `part` (the index within a split turn). Windows flagged `whole` are also emitted
    contiguously in that order.

    Null roles and texts are treated as empty, null turn numbers sort last, and null ids form one
    conversation. Rows with duplicate turn numbers are all kept, ordered by the prefix of their
    rendered line. A role is never split, even if it exceeds the budget. Other columns are ignored,
    and empty input produces empty output.
    """
    if budget < MIN_BUDGET or not 0 <= history < budget:
        raise ValueError(
            f"budget must be at least {MIN_BUDGET}, and history from 0 to below it"
        )
    lines = _render_turns(turns)
    windowing = _Windowing(
        budget, history, token_counter(turns.sparkSession, vocabulary_path)
    )
    schema = (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position BIGINT, part INT,"
        " text STRING, n_tokens BIGINT, n_repeated INT,"
        " loss_spans ARRAY<STRUCT<start: INT, end: INT>>"
    )
    # A token is at least one byte, so conversations within this byte limit fit in one segment.
    is_long = F.sum(octet_length("line")) > windowing.span
    long_chats = save(
        lines.groupBy("chat").agg(is_long.alias("is_long")).filter("is_long")
    )
    short_chats = _group_turns_by_chat(
        _add_token_counts(
            lookup(lines, long_chats, "chat", "left_anti"), vocabulary_path
        )
    )
    windows = map_rows(short_chats, windowing.fill_chats, schema).withColumn(
        "whole", lit(True)
    )
    if long_chats.isEmpty():
        return windows
    positioned_turns = _add_turn_positions(
        _add_token_counts(
            lookup(lines, long_chats, "chat", "left_semi"), vocabulary_path
        )
    )
    segment_windows = map_rows(
        _build_chained_segments(positioned_turns, windowing),
        windowing.fill_segments,
        schema,
    )
    return windows.unionByName(segment_windows.withColumn("whole", lit(False)))


def _render_turns(turns: DataFrame) -> DataFrame:
    chat = struct("conv_id").alias("chat")
    role = text_or_empty("role")
    return turns.select(
        chat,
        "turn",
        role.alias("role"),
        render_turn(role, text_or_empty()).alias("line"),
    )


def _add_token_counts(lines: DataFrame, vocabulary_path: str) -> DataFrame:
    encoded = encode(repartition_if_small(lines), vocabulary_path, "line")
    return encoded.withColumn("tokens", size("ids")).drop("ids")


def _turn_sort_keys() -> dict[str, Column]:
    return {
        "unnumbered": isnull("turn"),
        "turn": col("turn"),
        "beginning": substring("line", 1, TIE_BREAK_CHARS),
        "line_hash": xxhash64("line"),
    }


def _group_turns_by_chat(turns_with_counts: DataFrame) -> DataFrame:
    sortable_turn = struct(
        *_turn_sort_keys().values(), struct(TURN_FIELDS).alias("said")
    )
    turns = sort_array(collect_list(sortable_turn))["said"].alias("turns")
    return turns_with_counts.repartition("chat").groupBy("chat").agg(turns)


def _add_turn_positions(turns_with_counts: DataFrame) -> DataFrame:
    """Add `position`, the token offset of each turn within its `chat`."""
    sort_keys = _turn_sort_keys() | {"row": monotonically_increasing_id()}
    prefix_sums = with_prefix_sum(
        save(turns_with_counts.withColumns(sort_keys)),
        ["chat", *sort_keys],
        "tokens",
        "before",
    )
    chat_offsets = save(
        prefix_sums.groupBy("chat").agg(F.min("before").alias("origin"))
    )
    turns_with_offsets = lookup(
        prefix_sums.select("chat", "before", *TURN_FIELDS), chat_offsets, "chat"
    )
    return save(
        turns_with_offsets.selectExpr(
            "chat", "before - origin AS position", *TURN_FIELDS
        )
    )


def _build_chained_segments(
    positioned_turns: DataFrame, windowing: "_Windowing"
) -> DataFrame:
    """Return the `turns`, `opening` turn and `entry` offset of each `segment` where a window starts."""
    segment_keys = ["chat", "segment"]
    offset_expr = f"position % {windowing.span}"
    # Replicate short turns near a boundary to the adjacent segment, whose windows may need them.
    target_segments_expr = f"""array_compact(array(
        own,
        if({offset_expr} >= {windowing.span - windowing.history} AND tokens <= {windowing.history}, own + 1, NULL),
        if({offset_expr} + tokens <= {windowing.budget} AND own > 0, own - 1, NULL)))"""
    segmented_turns = positioned_turns.withColumn(
        "own", expr(f"position div {windowing.span}")
    )
    segmented_turns = segmented_turns.withColumn(
        "segment", explode(expr(target_segments_expr))
    )
    opening_turns = positioned_turns.filter(
        f"position = 0 AND tokens <= {windowing.budget}"
    )

    def group_by_segment(*fields: str) -> DataFrame:
        turns = sort_array(collect_list(struct("position", *fields))).alias("turns")
        opening_by_chat = opening_turns.select("chat", struct(*fields).alias("opening"))
        return lookup(
            segmented_turns.groupBy(segment_keys).agg(turns),
            opening_by_chat,
            "chat",
            "left",
            keys_like=positioned_turns,
        )

    key_schema = f"chat {positioned_turns.schema['chat'].dataType.simpleString()}, segment BIGINT"
    exits = map_rows(
        group_by_segment("role", "tokens"),
        windowing.exits,
        f"{key_schema}, exits MAP<BIGINT, BIGINT>",
    )
    sorted_exits = exits.repartition("chat").sortWithinPartitions(segment_keys)
    return group_by_segment(*TURN_FIELDS).join(
        map_rows(sorted_exits, _chain_segments, f"{key_schema}, entry BIGINT"),
        segment_keys,
    )


def _chain_segments(reports: Iterable[dict]) -> Iterator[dict]:
    for chat, chat_reports in groupby(reports, itemgetter("chat")):
        entry = 0
        for report in chat_reports:
            if entry in (exits := dict(report["exits"])):
                yield {"chat": chat, "segment": report["segment"], "entry": entry}
                entry = exits[entry]


def _turn_end(turn: dict) -> int:
    return turn["position"] + turn["tokens"]


@dataclass(frozen=True)
class _Windowing:
    """Strategy for splitting turns into windows. `count` returns the token count of a line."""

    budget: int
    history: int
    count: Callable[[str], int]

    @property
    def span(self) -> int:
        """The segment size in tokens."""
        return self.budget * BUDGETS_PER_SEGMENT

    def fill_chats(self, chats: Iterable[dict]) -> Iterator[dict]:
        """Yield all windows of each conversation."""
        for chat in chats:
            position, turns = 0, chat["turns"]
            for turn in turns:
                turn["position"], position = position, position + turn["tokens"]
            yield from self._windows(chat | {"opening": turns[0]}, range(position))

    def fill_segments(self, segments: Iterable[dict]) -> Iterator[dict]:
        """Yield the windows that start in each segment."""
        for segment in segments:
            start_positions = range(
                segment["entry"], (segment["segment"] + 1) * self.span
            )
            yield from self._windows(segment, start_positions)

    def exits(self, segments: Iterable[dict]) -> Iterator[dict]:
        """Map each possible start of a segment's first window to the end of its last window."""
        for segment in segments:
            turns, exits = segment["turns"], {}
            for start, turn in reversed(list(enumerate(turns))):
                if turn["position"] // self.span == segment["segment"]:
                    end = _turn_end(
                        turns[self._context_and_stop(segment, start)[1] - 1]
                    )
                    exits[turn["position"]] = exits.get(end, end)
            max_entry = min(exits, default=0) + self.budget
            candidate_exits = [
                (entry, end) for entry, end in exits.items() if entry <= max_entry
            ]
            yield {
                "chat": segment["chat"],
                "segment": segment["segment"],
                "exits": candidate_exits,
            }

    def _context_and_stop(self, segment: dict, start: int) -> tuple[list[dict], int]:
        """Return the repeated context turns and exclusive stop index for the window at `start`."""
        turns = segment["turns"]
        opening_turn = segment["opening"]
        new_turn = segment["turns"][start]
        repeat_system = (
            opening_turn
            and opening_turn["role"] == "system"
            and 2 * opening_turn["tokens"] <= self.budget
        )
        system_tokens = (
            opening_turn["tokens"] if repeat_system and new_turn["position"] else 0
        )
        available_tokens = self.budget - system_tokens
        history_budget = (
            available_tokens - new_turn["tokens"]
            if new_turn["tokens"] <= available_tokens
            else available_tokens // 2
        )
        min_position = max(
            new_turn["position"] - min(self.history, history_budget), system_tokens
        )
        context_start = bisect_left(turns, min_position, key=itemgetter("position"))
        stop = bisect_right(
            turns,
            turns[context_start]["position"] + available_tokens,
            lo=start + 1,
            key=_turn_end,
        )
        return [opening_turn] * bool(system_tokens) + turns[context_start:start], stop

    def _windows(self, segment: dict, start_positions: range) -> Iterator[dict]:
        turns = segment["turns"]
        start = bisect_left(turns, start_positions.start, key=itemgetter("position"))
        while (
            start < len(turns) and (turn := turns[start])["position"] in start_positions
        ):
            context, stop = self._context_and_stop(segment, start)
            available_tokens = self.budget - sum(map(itemgetter("tokens"), context))
            parts = [turns[start:stop]]
            if turn["tokens"] > available_tokens:
                chunks = split_turn_line(turn["line"], available_tokens, self.count)
                parts = (
                    [turn | {"line": line, "tokens": tokens}] for line, tokens in chunks
                )
            for part, new_turns in enumerate(parts):
                window_key = segment["chat"] | {
                    "position": turn["position"],
                    "part": part,
                }
                yield window_key | _build_window(context + new_turns, len(context))
            start = stop


def _build_window(turns: list[dict], n_repeated: int) -> dict:
    char_offsets = list(accumulate((len(turn["line"]) for turn in turns), initial=0))
    return {
        "text": "".join(turn["line"] for turn in turns),
        "n_tokens": sum(turn["tokens"] for turn in turns),
        "n_repeated": n_repeated,
        "loss_spans": [
            (
                char_offsets[i] + text_start(turn["line"]),
                char_offsets[i + 1] - len(CLOSE),
            )
            for i, turn in enumerate(turns)
            if i >= n_repeated and turn["role"] == "assistant"
        ],
    }
