"""Detect faults in conversations and repair them with a minimum-cost edit sequence.

A valid conversation is empty, or has an optional system turn followed by user/assistant turn
pairs. The edits are found by dynamic programming over that state machine.

No task holds more than one section of a conversation. For long conversations, row numbering and
duplicate detection are distributed across tasks. Each section is then summarized by its best path
between every pair of states, these small summaries are chained, and each section is repaired
between its chosen entry and exit states. The edits match those of a single-pass repair.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from linkloom.llm.corpus import freeing_shuffles, map_rows, text_or_empty
from linkloom.llm.edit_trails import Trail, Way, advance
from linkloom.plans.ordering import number_rows
from linkloom.plans.scratch import keeps_only_result, save
from linkloom.plans.skew import lookup

ROWS_PER_SECTION = 1024
BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
FAULTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]

DELETE, INSERT, KEEP, REROLE = b"DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

STATES = EMPTY, BRIEFED, ANSWERED, ASKED = range(4)
# Maps each state to its expected role and next state.
AWAITED = {
    EMPTY: ("user", ASKED),
    BRIEFED: ("user", ASKED),
    ANSWERED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
}
INSERTIONS = [
    (state, next_state, COSTS[INSERT], INSERT)
    for state, (_, next_state) in AWAITED.items()
]
LAST_ROW = "STRUCT<turn: BIGINT, role: STRING>"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair the rows (`conv_id`, `turn`, `role`, `text`) and return one result per `section`.

    Only a row's first matching fault is counted: `blank`, `duplicate` (same role and text as an
    earlier row) or `truncated` (does not end in one of `.!?`). `gaps` counts missing turn numbers,
    and `illegal` counts invalid role transitions. Roles are identified by their first letter.

    `audit` has one letter per edit: Keep (cost 0), Rerole (1), Delete (2, the only option for a
    blank or duplicate row) and Insert an empty turn (5). A retained truncated row adds 5 to the
    `cost`. Ties go to the lexicographically smallest audit. `turns` lists each resulting `role` and
    `text`. Most conversations fit in one section and are flagged `whole`; for the others, sum the
    counts and costs and concatenate the audits and turns in `section` order.

    Null roles and texts are treated as empty, null turn numbers sort first, and null ids form one
    conversation. Rows with the same turn number are ordered by role and text, and a repeated row
    is a duplicate. Other columns are ignored, and empty input gives empty output.
    """
    rows = turns.select(
        struct("conv_id").alias("chat"),
        col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    long_chats = save(
        rows.groupBy("chat").count().filter(col("count") > ROWS_PER_SECTION)
    )
    if long_chats.isEmpty():
        return _repair_sections(_build_single_sections(rows), whole=True)
    single_sections = _build_single_sections(
        lookup(rows, long_chats, "chat", "left_anti")
    )
    chained_sections = _build_chained_sections(
        lookup(rows, long_chats, "chat", "left_semi")
    )
    return _repair_sections(single_sections, whole=True).unionByName(
        _repair_sections(chained_sections, whole=False)
    )


def _collect_sorted_rows(seen: Column) -> Column:
    row = struct("turn", "role", "text", seen.alias("seen"))
    return sort_array(collect_list(row)).alias("rows")


def _build_single_sections(rows: DataFrame) -> DataFrame:
    """Build one section per conversation, with the same columns as `_build_chained_sections`."""
    grouped = (
        rows.repartition("chat")
        .groupBy("chat")
        .agg(_collect_sorted_rows(seen=lit(False)))
    )
    return grouped.selectExpr(
        "*",
        "0L AS section",
        f"{EMPTY} AS entry",
        "int(NULL) AS exit",
        f"CAST(NULL AS {LAST_ROW}) AS previous",
    )


@keeps_only_result
def _assign_sections(rows: DataFrame) -> DataFrame:
    """Assign each row a `section`, and set `seen` if its role and text occur in an earlier one."""
    with freeing_shuffles(rows.sparkSession):
        numbered = number_rows(rows, ["chat", "turn", "role", "text"], "number")
        chat_offsets = save(
            numbered.groupBy("chat").agg(F.min("number").alias("origin"))
        )
        sectioned = lookup(numbered, chat_offsets, "chat").selectExpr(
            *rows.columns,
            f"(number - origin) div {ROWS_PER_SECTION} AS section",
            "unhex(sha2(concat(length(role), ':', role, text), 256)) AS said",
        )
        section_ranges = sectioned.groupBy("chat", "said").agg(
            F.min("section"), F.max("section")
        )
        duplicates = save(
            section_ranges.toDF("chat", "said", "first", "last").filter("first < last")
        )
    joined = lookup(sectioned, duplicates, ["chat", "said"], "left")
    return joined.selectExpr(
        *rows.columns, "section", "(first < section) IS true AS seen"
    )


def _build_chained_sections(rows: DataFrame) -> DataFrame:
    """Return each section's `rows`, its `entry` and `exit` states, and the `previous` row.

    The last section has a null `exit`, since it may end in any accepting state.
    """
    key = ["chat", "section"]
    chat_type = rows.schema["chat"].dataType.simpleString()
    sections = (
        _assign_sections(rows)
        .repartition(*key)
        .groupBy(key)
        .agg(_collect_sorted_rows(col("seen")))
    )
    key_schema = f"chat {chat_type}, section BIGINT"
    reports = map_rows(
        sections,
        _summarize_transitions,
        f"{key_schema}, moves ARRAY<ARRAY<INT>>, last {LAST_ROW}",
    )
    sorted_reports = reports.repartition("chat").sortWithinPartitions(key)
    boundaries = map_rows(
        sorted_reports,
        _chain_sections,
        f"{key_schema}, entry INT, exit INT, previous {LAST_ROW}",
    )
    return sections.join(boundaries, key)


def _repair_sections(sections: DataFrame, whole: bool) -> DataFrame:
    id_type = sections.schema["chat"].dataType["conv_id"].dataType.simpleString()
    metric_fields = ", ".join(f"{name} BIGINT" for name in [*FAULTS, "cost"])
    schema = (
        f"conv_id {id_type}, section BIGINT, {metric_fields}, audit STRING,"
        " turns ARRAY<STRUCT<role: STRING, text: STRING>>"
    )
    return map_rows(sections, _repair_partition, schema).withColumn("whole", lit(whole))


def _repair_partition(sections: Iterable[dict]) -> Iterator[dict]:
    for section in sections:
        rows = section["rows"]
        entry = section["entry"]
        exit_state = section["exit"]
        faults = list(_detect_row_faults(rows))
        paths = _find_best_paths(rows, faults, entry)
        path = _best_final_path(paths) if exit_state is None else paths[exit_state]
        edits = bytes(path.trail.letters())
        counts = Counter(faults) + _count_order_faults(
            filter(None, [section["previous"], *rows])
        )
        yield {
            **section["chat"],
            **{name: counts[name] for name in FAULTS},
            "section": section["section"],
            "cost": path.cost,
            "audit": edits.decode(),
            "turns": list(_apply_edits(edits, rows, entry)),
        }


def _detect_row_faults(rows: list[dict]) -> Iterator[str | None]:
    seen_keys = set()
    for row in rows:
        dedup_key = (row["role"], row["text"])
        last_char = row["text"].rstrip(BLANKS)[-1:]
        if not last_char:
            yield "blank"
        elif row["seen"] or dedup_key in seen_keys:
            yield "duplicate"
        else:
            yield None if last_char in SENTENCE_ENDS else "truncated"
        seen_keys.add(dedup_key)


def _count_order_faults(rows: Iterable[dict]) -> Counter:
    counts = Counter()
    for previous, row in pairwise(rows):
        counts["illegal"] += previous["role"][:1] + row["role"][:1] not in (
            "su",
            "ua",
            "au",
        )
        if previous["turn"] is not None:
            counts["gaps"] += max(0, row["turn"] - previous["turn"] - 1)
    return counts


def _row_transitions(initial: str, fault: str | None) -> list[tuple]:
    """Return the transitions that a row allows from each state."""
    moves = [(state, state, COSTS[DELETE], DELETE) for state in STATES]
    if fault in ("blank", "duplicate"):
        return moves
    penalty = TRUNCATED_COST if fault else 0
    for state, (role, next_state) in AWAITED.items():
        edit = KEEP if initial == role[0] else REROLE
        moves.append((state, next_state, COSTS[edit] + penalty, edit))
    if initial == "s":
        moves.append((EMPTY, BRIEFED, COSTS[KEEP] + penalty, KEEP))
    # Try low-cost transitions first, so that fewer trails are allocated and then discarded.
    return moves[::-1]


def _find_best_paths(
    rows: list[dict], faults: list[str | None], entry: int
) -> dict[int, Way]:
    """Return the best path to each state, among paths that end with the last row's edit.

    No such path is a prefix of another, so appending edits does not change their order.
    """
    paths = {entry: Way(0, Trail())}
    for row, fault in zip(rows, faults):
        paths = advance(
            advance(paths, INSERTIONS, optional=True),
            _row_transitions(row["role"][:1], fault),
        )
    return paths


def _best_final_path(paths: dict[int, Way]) -> Way:
    completed = advance(paths, INSERTIONS, optional=True)
    return min(completed[state] for state in (EMPTY, ANSWERED) if state in completed)


def _apply_edits(
    edits: bytes, rows: list[dict], state: int
) -> Iterator[tuple[str, str]]:
    remaining = map(itemgetter("role", "text"), rows)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(remaining)
        if edit != DELETE:
            expected_role, next_state = AWAITED[state]
            state = BRIEFED if edit == KEEP and role[0] == "s" else next_state
            yield (role if edit == KEEP else expected_role), text


def _summarize_transitions(sections: Iterable[dict]) -> Iterator[dict]:
    """Summarize each section as one transition per reachable pair of entry and exit states.

    A transition's letter encodes the next state and preserves the lexicographic order of the edit
    sequences that start from the same state.
    """
    for section in sections:
        rows, moves = section["rows"], []
        faults = list(_detect_row_faults(rows))
        for entry in STATES:
            paths = _find_best_paths(rows, faults, entry)
            for state, path in paths.items():
                rank = sum(other.trail.precedes(path.trail) for other in paths.values())
                moves.append([entry, state, path.cost, rank * len(STATES) + state])
        last_row = {"turn": rows[-1]["turn"], "role": rows[-1]["role"][:1]}
        yield {
            "chat": section["chat"],
            "section": section["section"],
            "moves": moves,
            "last": last_row,
        }


def _chain_sections(reports: Iterable[dict]) -> Iterator[dict]:
    for chat, chat_reports in groupby(reports, itemgetter("chat")):
        paths, last_rows = {EMPTY: Way(0, Trail())}, []
        for report in chat_reports:
            paths = advance(paths, report["moves"])
            last_rows.append(report["last"])
        letters = _best_final_path(paths).trail.letters()[: len(last_rows) - 1]
        states = [EMPTY, *(letter % len(STATES) for letter in letters), None]
        for index, previous in enumerate([None, *last_rows[:-1]]):
            boundary_states = {"entry": states[index], "exit": states[index + 1]}
            yield {
                "chat": chat,
                "section": index,
                "previous": previous,
                **boundary_states,
            }
