"""Test conversation repair on synthetic turns against a search over full edit sequences."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from linkloom.llm import chat_repair, edit_trails
from linkloom.llm.chat_repair import repair_conversations
from linkloom.llm.edit_trails import Trail
from linkloom.llm.queries import repair_digests
from tests.llm.texts import LONG_TEXT, documents
from tests.support import to_multiset, frame

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def find_faults(messages):
    for n, (_, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif messages[n] in messages[:n]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def find_min_cost_repair(messages, faults):
    """Find the cheapest valid repair by uniform-cost search, breaking ties lexicographically."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, offset, turns = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in turns)
        if offset == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, turns
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (offset, role_initials) in visited
        ):
            continue
        visited.add((offset, role_initials))
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if offset < len(messages):
            edits.append((2, "D", 1, []))
            if faults[offset] in (None, "truncated"):
                penalty, text = 5 * bool(faults[offset]), messages[offset][1]
                edits.append((penalty, "K", 1, [messages[offset]]))
                edits += [
                    (1 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, op, consumed, added_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op,
                    offset + consumed,
                    (*turns, *added_turns),
                ),
            )


def reference_reports(rows):
    chats, reports = defaultdict(list), Counter()
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, chat_rows in chats.items():
        turn_numbers, messages = {row[1] for row in chat_rows if row[0]}, [
            row[2:] for row in sorted(chat_rows)
        ]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        faults = list(find_faults(messages))
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        )
        cost, audit, turns = find_min_cost_repair(messages, faults)
        digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        reports[
            conv_id, gaps, *fault_counts, invalid_transitions, cost, audit, digest
        ] += 1
    return reports


def make_malformed_chats(seed, lengths):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    endings = [".", ".", "!", "? \n", ".", "", ".\xa0"]

    def make_text(length):
        text = f"{rng.randrange(2 * length)}{rng.choice(endings)}"
        return rng.choice([text] * 12 + ["", " \t\x0b", None])

    return [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * length)]),
            rng.choice(roles),
            make_text(length),
        )
        for conv_id, length in enumerate(lengths)
        for _ in range(length)
    ]


@pytest.mark.parametrize("modulus", [edit_trails.HASH_MODULUS, 3, 1])
def test_trails_compare_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(edit_trails, "HASH_MODULUS", modulus)
    rng = random.Random(modulus)
    trails = {(): Trail()}
    for _ in range(600):
        prefix = rng.choice(list(trails)[-4:])
        op = rng.randrange(3)
        trails.setdefault((*prefix, op), Trail(trails[prefix], op))
    assert all(trail.letters() == list(ops) for ops, trail in trails.items())
    for left, right in (rng.choices(list(trails), k=2) for _ in range(5000)):
        assert trails[left].precedes(trails[right]) == (left < right)


def test_finds_first_difference_in_logarithmic_comparisons():
    root, compared_lengths = Trail(), []
    left, right = Trail(root, 1), Trail(root, 2)
    for _ in range(5000):
        left, right = Trail(left, 3), Trail(right, 0)

    def hashes_differ(a, b):
        compared_lengths.append(a.length)
        return a.hash != b.hash

    assert [node.letter for node in left._shortest_differing(right, hashes_differ)] == [
        1,
        2,
    ]
    assert len(compared_lengths) <= 13


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be kind."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("x", ""),
    ]
    rows = [(1, 2 * n, *turn) for n, turn in enumerate(messages)]
    (report,) = repair_conversations(documents(spark, rows, SCHEMA)).collect()
    assert report[:9] == (1, 0, 4, 1, 1, 0, 3, 5, "KKDRD") and report.whole
    assert list(map(tuple, report.turns)) == [*messages[:2], ("assistant", "Hello.")]


@pytest.mark.parametrize(
    ("section_rows", "modulus"), [(1024, 2**61 - 1), (7, 2), (1, 2**61 - 1)]
)
def test_repairs_have_minimum_cost_for_any_section_size(
    spark, as_if_large, monkeypatch, section_rows, modulus
):
    monkeypatch.setattr(chat_repair, "ROWS_PER_SECTION", section_rows)
    monkeypatch.setattr(edit_trails, "HASH_MODULUS", modulus)
    rows = make_malformed_chats(
        section_rows, [150, 60, *(1 + n % 12 for n in range(400))]
    )
    turns = documents(spark, rows, SCHEMA)
    assert to_multiset(repair_digests(turns, turns)) == reference_reports(rows)


def test_long_conversation_is_split_into_bounded_sections(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"{n % 3000}.") for n in range(4000)]
    sections = (
        repair_conversations(documents(spark, rows, SCHEMA))
        .orderBy("section")
        .collect()
    )
    assert [len(section.audit) for section in sections] == [1024, 1024, 1024, 928]
    assert "".join(section.audit for section in sections) == "K" * 3000 + "D" * 1000


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, 0, "user", "No id?"),
        (None, 5, "assistant", LONG_TEXT + "."),
        (1, *[None] * 3),
    ]
    rows += [(2, 0, "user", "Twice.")] * 2 + [(2, 0, "assistant", "Tied.")]
    expected_ids = frame(spark, [(2,), (9,), (9,)], "conv_id BIGINT")
    turns = documents(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS chat", "2 AS section", "3 AS seen"
    )
    missing_chat_report = Counter(
        [(9, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
    )
    assert (
        to_multiset(repair_digests(turns, expected_ids))
        == reference_reports(rows) + missing_chat_report
    )
    assert repair_conversations(documents(spark, [], SCHEMA)).collect() == []
