"""Round-trip tests for chat windows on synthetic turns, with token counts from `tokenizers`."""

import hashlib
import random
from itertools import groupby

import pytest
from tokenizers import Tokenizer

from linkloom.llm import chat as chat_module
from linkloom.llm.chat import format_chats
from linkloom.llm.chat_template import parse_window, unescape
from linkloom.llm.corpus import tokenizer_file
from linkloom.llm.queries import BYTE_VOCABULARY, chat_digests
from tests.llm.texts import LONG_TEXT, documents, make_random_text

VOCABULARY = tokenizer_file(BYTE_VOCABULARY)
SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<say>",
    "<|endoftext|>",
    "<",
    "\\",
    "turn>",
    "\n",
    "é",
    " a",
]
FRAGMENTS += ["<more>", "\N{GRINNING FACE}"]
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY)


def collect_windows_by_chat(spark, rows, **budgets):
    windows = format_chats(documents(spark, rows, SCHEMA), VOCABULARY, **budgets)
    sorted_windows = windows.orderBy("conv_id", "position", "part").collect()
    return {
        conv_id: list(group)
        for conv_id, group in groupby(sorted_windows, lambda window: window.conv_id)
    }


def extract_new_turns(windows):
    turns = []
    for role, text in (
        turn for w in windows for turn in parse_window(w.text)[w.n_repeated :]
    ):
        role, prefix = turns.pop() if role is None else (role, "")
        turns.append((role, prefix + text))
    return turns


def tokens(turns):
    return sum(
        len(REFERENCE_TOKENIZER.encode(f"<turn>{role}<say>{text}</turn>\n"))
        for role, text in turns
    )


def reference_windows(turns, budget, history):
    """Yield the repeated context and new turns of each window, packing turns sequentially."""
    system = [
        turn
        for turn in turns[:1]
        if turn[0] == "system" and 2 * tokens([turn]) <= budget
    ]
    offset = 0
    while offset < len(turns):
        pinned_turns = system if offset else []
        history_turns = []
        new_turns = [turns[offset]]
        capacity = budget - tokens(pinned_turns)
        history_capacity = (
            capacity - tokens(new_turns)
            if tokens(new_turns) <= capacity
            else capacity // 2
        )
        for turn in reversed(turns[len(system) : offset]):
            if tokens([turn, *history_turns]) > min(history, history_capacity):
                break
            history_turns.insert(0, turn)
        for turn in turns[offset + 1 :]:
            if tokens([*history_turns, *new_turns, turn]) > capacity:
                break
            new_turns.append(turn)
        yield pinned_turns + history_turns, new_turns
        offset += len(new_turns)


def extract_loss_targets(windows):
    return [
        unescape(w.text[span.start : span.end])
        for w in windows
        for span in w.loss_spans
    ]


def test_windows_fit_budget_and_retain_system_turn_and_history(spark, as_if_large):
    messages = [
        (("user", "assistant")[n % 2], make_random_text(n, 1 + n * n % 7))
        for n in range(900)
    ]
    chats = {
        1: [("system", "Be brief."), *messages],
        2: messages[:40],
        3: [("system", "Alone.")],
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    result = collect_windows_by_chat(spark, rows[::-1], budget=120, history=45)
    for conv_id, turns in chats.items():
        assert extract_new_turns(result[conv_id]) == turns
        assert extract_loss_targets(result[conv_id]) == [
            text for role, text in turns if role == "assistant"
        ]
        system = [turn for turn in turns if turn[0] == "system"]
        offset = 0
        for window in result[conv_id]:
            window_turns = parse_window(window.text)
            assert (
                window.n_tokens == len(REFERENCE_TOKENIZER.encode(window.text)) <= 120
            )
            assert window_turns[: len(system)] == system
            if offset:
                history_turns = window_turns[len(system) : window.n_repeated]
                assert history_turns == turns[offset - len(history_turns) : offset]
                assert (
                    tokens(history_turns)
                    <= 45
                    < tokens(turns[offset - len(history_turns) - 1 : offset])
                )
            offset += len(window_turns) - window.n_repeated


@pytest.mark.parametrize(
    ("per_segment", "history"), [(1, 99), (3, 40), (2, 0), (10_000, 40)]
)
def test_windows_match_sequential_reference(spark, monkeypatch, per_segment, history):
    monkeypatch.setattr(chat_module, "BUDGETS_PER_SEGMENT", per_segment)
    sizes = random.Random(history).choices(
        [0, 1, 2, 3, 5, 8, 20, 130], [9] * 6 + [3, 1], k=500
    )
    messages = [
        (("user", "assistant")[n % 2], make_random_text(n, size))
        for n, size in enumerate(sizes)
    ]
    chats = {
        n: [("system", make_random_text(n, n)), *messages[: 500 // n]]
        for n in (1, 18, 60)
    } | {0: messages}
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    result = collect_windows_by_chat(spark, rows[::-1], budget=100, history=history)
    for conv_id, turns in chats.items():
        actual = [
            list(parts)
            for _, parts in groupby(result[conv_id], lambda window: window.position)
        ]
        expected = reference_windows(turns, 100, history)
        for parts, (context, new_turns) in zip(actual, expected, strict=True):
            assert extract_new_turns(parts) == new_turns
            assert all(parse_window(w.text)[: w.n_repeated] == context for w in parts)
            assert all(
                w.n_tokens == len(REFERENCE_TOKENIZER.encode(w.text)) <= 100
                for w in parts
            )


def test_long_answer_is_split_across_windows_with_question_repeated(spark):
    answer = "".join(random.Random(0).choices(FRAGMENTS, k=3000))
    turns = [("system", "Be long."), ("user", "Why?"), ("assistant", answer)]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    windows = collect_windows_by_chat(spark, rows, budget=80, history=30)[1]
    assert (
        extract_new_turns(windows) == turns
        and "".join(extract_loss_targets(windows)) == answer
    )
    assert all(
        parse_window(w.text)[:2] == turns[:2] and w.n_tokens <= 80 for w in windows
    )
    assert sum(window.n_tokens for window in windows) > 70 * len(windows)


def test_digests_span_segments_and_continued_turns(spark, monkeypatch):
    monkeypatch.setattr(chat_module, "BUDGETS_PER_SEGMENT", 1)
    texts = [make_random_text(n, 2000 if n == 7 else 40) for n in range(100)]
    rows = [(1, n, "assistant", text) for n, text in enumerate(texts)] + [
        (2, 0, "user", "")
    ]
    long_chat, short_chat = (
        chat_digests(documents(spark, rows, SCHEMA)).orderBy("conv_id").collect()
    )
    transcript = "".join(f"assistant\n{text}\n" for text in texts)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, "".join(texts))
    ]
    assert [long_chat.n_turns, long_chat.turns_sha256, long_chat.loss_sha256] == [
        100,
        *digests,
    ]
    assert (short_chat.n_turns, short_chat.loss_chars) == (1, 0)


def test_control_strings_inside_texts_and_roles_are_escaped_reversibly(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(8))) for _ in range(300)]
    turns = [
        (texts[-n] if n % 3 else "assistant", text) for n, text in enumerate(texts)
    ]
    windows = collect_windows_by_chat(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)]
    )[1]
    assert extract_new_turns(windows) == turns
    assert extract_loss_targets(windows) == texts[::3]
    assert not any("<|" in window.text for window in windows)


def test_handles_edge_case_rows_and_empty_input(spark):
    sorted_rows = [
        (1, 0, None, None),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "b"),
        (1, 2, "assistant", LONG_TEXT),
        (1, None, "user", ""),
        (None, 5, "user", "no id"),
    ]
    result = collect_windows_by_chat(spark, sorted_rows[::-1])
    expected = [(role or "", text or "") for *_, role, text in sorted_rows]
    assert extract_new_turns(result[1]) + extract_new_turns(result[None]) == expected
    assert extract_loss_targets(result[1][:1]) == ["a", "a", "b"]
    assert "".join(extract_loss_targets(result[1][1:])) == LONG_TEXT
    assert all(window.n_tokens <= 2048 for window in result[1])
    assert collect_windows_by_chat(spark, []) == {}
