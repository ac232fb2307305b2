"""Test patience diff and the removal of duplicate blocks of lines across documents."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm import line_dedup
from linkloom.llm.line_dedup import patience_diff, remove_duplicate_lines
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents, make_random_text
from tests.support import to_multiset


def make_text(pattern):
    """Expand each letter into a long line, `}` into a short line and `_` into an empty line."""
    return "\n".join(
        {"}": "}", "_": ""}.get(char, make_random_text(char, 12)) for char in pattern
    )


def extract_blocks(text, min_chars):
    """Yield every run of non-blank lines with at least `min_chars` characters, and its line range."""
    non_blank_lines = [
        (n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()
    ]
    for start, stop in combinations(range(len(non_blank_lines) + 1), 2):
        line_numbers, lines = zip(*non_blank_lines[start:stop])
        if sum(map(len, lines)) >= min_chars:
            yield lines, range(line_numbers[0], line_numbers[-1] + 1)


@given(st.text("abcdef"), st.text("abcdef"))
def test_diff_matches_equal_items_in_order(earlier, later):
    matches = patience_diff(earlier, later)
    assert all(earlier[i] == later[j] for i, j in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert patience_diff(earlier, earlier) == [(n, n) for n in range(len(earlier))]


def test_diff_anchors_on_unique_items():
    assert patience_diff("xxxa", "axxx") == [(3, 0)]
    assert patience_diff("a}b}c}", "a}c}") == [(0, 0), (1, 1), (4, 2), (5, 3)]


def test_removes_duplicate_blocks_from_later_document(spark):
    cases = [
        ("ab}cd", "ab}cd"),
        ("ab}cd", ""),
        ("eb_}cf", "ef"),
        ("g}h", "g}h"),
        ("ie}jab_", "i}j_"),
        ("kk", "kk"),
        ("fcdl", "l"),
    ]
    rows = [(n, make_text(before)) for n, (before, _) in enumerate(cases)]
    result = (
        remove_duplicate_lines(documents(spark, rows[::-1])).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == [make_text(after) for _, after in cases]
    assert [tuple(block) for block in result[4].removed_blocks] == [
        (1, 1, 2),
        (4, 5, 0),
    ]


def test_removes_moved_and_repeated_blocks(spark):
    rows = [
        (1, make_text("abcde")),
        (2, make_text("dexabc")),
        (3, make_text("abyabzab")),
    ]
    expected = [rows[0], (2, make_text("x")), (3, make_text("yz"))]
    result = remove_duplicate_lines(documents(spark, rows))
    assert to_multiset(result.select("doc_id", "text")) == Counter(expected)


def test_keeps_lines_not_aligned_by_diff(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "patience_diff", lambda earlier, later: [])
    rows = [
        (1, make_text("abcde")),
        (2, make_text("abcde")),
        (3, make_text("dexabcab")),
    ]
    result = remove_duplicate_lines(documents(spark, rows))
    assert to_multiset(result.select("doc_id", "text")) == Counter(rows)


def test_keeps_common_passage_only_in_first_document(spark, as_if_large):
    passage = "\n".join(make_random_text(0, 60).split())
    rows = [
        (
            n,
            f"{make_random_text(n + 1, 9)}\n{passage} \r\n{make_random_text(n + 999, 9)}",
        )
        for n in range(300)
    ]
    expected = rows[:1] + [
        (n, text.replace(f"{passage} \r\n", "")) for n, text in rows[1:]
    ]
    result = remove_duplicate_lines(documents(spark, rows))
    assert to_multiset(result.select("doc_id", "text")) == Counter(expected)


def test_requests_only_source_pages_around_shared_block(spark, monkeypatch):
    page_counts = []
    original_wanted_pages = line_dedup._wanted_pages

    def spy_wanted_pages(repeats):
        page_counts.append(original_wanted_pages(repeats).count())
        return original_wanted_pages(repeats)

    monkeypatch.setattr(line_dedup, "_wanted_pages", spy_wanted_pages)
    source_lines = [make_random_text(n, 3) for n in range(5000)]
    excerpt_rows = [
        (n, "\n".join([f"own {n}", *source_lines[n * 45 : n * 45 + 5]]))
        for n in range(1, 101)
    ]
    result = remove_duplicate_lines(
        documents(spark, [(0, "\n".join(source_lines)), *excerpt_rows])
    )
    expected = [
        (0, "\n".join(source_lines)),
        *((n, f"own {n}") for n, _ in excerpt_rows),
    ]
    assert to_multiset(result.select("doc_id", "text")) == Counter(expected)
    assert page_counts[0] <= 2 * len(excerpt_rows)


def test_removes_block_whose_lines_first_appear_in_separate_documents(spark):
    lines = [make_random_text(n, 3) for n in range(20)]
    block = "\n".join(lines)
    result = remove_duplicate_lines(
        documents(spark, [*enumerate(lines), (100, block), (200, block)])
    )
    expected = [*enumerate(lines), (100, block), (200, "")]
    assert to_multiset(result.select("doc_id", "text")) == Counter(expected)


def test_removes_block_whose_lines_also_appear_on_earlier_source_page(spark):
    a, b = "a" * 25, "b" * 25
    source_lines = [make_random_text(n, 3) for n in range(120)]
    source_lines[0], source_lines[5], source_lines[100:102] = b, a, [a, b]
    rows = [(1, "\n".join(source_lines)), (2, f"own\n{a}\n{b}")]
    result = remove_duplicate_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.text for row in result] == [rows[0][1], "own"]
    assert [tuple(block) for block in result[1].removed_blocks] == [(1, 2, 1)]


def test_fully_removes_many_reordered_blocks(spark):
    blocks = ["\n".join(f"verse {n:03} line {k}" for k in range(3)) for n in range(150)]
    rows = [(1, "\n".join(blocks)), (2, "\n".join(reversed(blocks)))]
    first, second = (
        remove_duplicate_lines(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert (first.text, second.text) == (rows[0][1], "")
    assert list(map(tuple, second.removed_blocks)) == [
        (n, n + 2, 1) for n in range(0, 450, 3)
    ]


@pytest.mark.parametrize("min_chars", [1, 40, 90])
def test_removed_lines_match_brute_force(spark, as_if_large, min_chars):
    rng = random.Random(min_chars)
    line_lengths = [1, 1, 5, 13, 19, 20, 20, 21, 39, 40, 41, 95]
    line_pool = [
        "",
        " ",
        *(letter * length for letter, length in zip("abcdefghijkl", line_lengths)),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(25))) for _ in range(150)]
    result = remove_duplicate_lines(documents(spark, list(enumerate(texts))), min_chars)
    seen = set()
    for text, row in zip(texts, result.orderBy("doc_id").collect(), strict=True):
        lines, blocks = text.split("\n"), list(extract_blocks(text, min_chars))
        removed_indices = {n for block, span in blocks if block in seen for n in span}
        seen.update(block for block, _ in blocks)
        assert row.text == "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        assert [n for a, b, _ in row.removed_blocks for n in range(a, b + 1)] == sorted(
            removed_indices
        )
        for first, last, source_id in row.removed_blocks:
            block_lines = tuple(filter(str.strip, lines[first : last + 1]))
            assert source_id < row.doc_id
            assert not block_lines or block_lines in dict(
                extract_blocks(texts[source_id], 1)
            )


def test_handles_edge_case_rows(spark):
    duplicate_rows = [
        (907, LONG_TEXT + "\nnew"),
        (907, LONG_TEXT + "\nnew"),
        (None, LONG_TEXT),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + duplicate_rows)
    result = remove_duplicate_lines(docs)
    assert result.columns == [*docs.columns, "removed_blocks"]
    expected = EDGE_CASE_ROWS + [(907, "new"), (907, "new"), (None, "")]
    assert to_multiset(result.select("doc_id", "text")) == Counter(expected)
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
