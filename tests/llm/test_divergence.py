"""Test the source audit and k-skyband pruning against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm import divergence, skyband
from linkloom.llm.divergence import TermCounts, audit_sources, overused_terms
from linkloom.session import scoped_settings
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import to_multiset, frame

SCHEMA = "lang STRING, source STRING, text STRING"


def smoothed_term_frequencies(counts, vocab, smoothing):
    total = sum(counts[term] + smoothing for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocab}


def reference_audit(rows, min_documents, smoothing, top_terms):
    counts = defaultdict(dict)
    doc_freqs = defaultdict(Counter)
    expected = Counter()
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        counts[lang].setdefault(source, Counter()).update(terms)
        doc_freqs[lang].update(set(terms))
    for lang, source_counts in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_freqs = smoothed_term_frequencies(
            sum(source_counts.values(), Counter()), vocab, smoothing
        )
        source_freqs = {
            source: smoothed_term_frequencies(term_counts, vocab, smoothing)
            for source, term_counts in source_counts.items()
        }
        for source, p in source_freqs.items():
            other_sources = (
                (other, q) for other, q in source_freqs.items() if other != source
            )
            l1_distances = {
                other: sum(abs(p[t] - q[t]) for t in vocab)
                for other, q in other_sources
            }
            terms = {
                t: p[t] - lang_freqs[t]
                for t in vocab
                if source_counts[source][t] and p[t] > lang_freqs[t]
            }
            for part, values, limit in (
                ("pair", l1_distances, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )
                for rank, item in enumerate(ranked[:limit], 1):
                    expected[lang, source, part, *item, rank] += 1
    return expected


def reference_skyband(points, k):
    return [
        sum(x >= high and y <= low for x, y in points[:n]) < k
        for n, (high, low) in enumerate(points)
    ]


@given(
    st.lists(st.lists(st.tuples(*[st.integers(0, 6)] * 2), min_size=1)),
    st.integers(1, 4),
)
def test_skyband_keeps_points_with_fewer_than_k_dominators(chunks, k):
    band = skyband.Skyband(k)
    admitted = [
        is_member for chunk in chunks for is_member in band.admit(*np.array(chunk).T)
    ]
    assert admitted == reference_skyband(
        [point for chunk in chunks for point in chunk], k
    )


def test_merged_partition_skybands_match_group_skyband(spark):
    rng = random.Random(0)
    skyband_args = (["team"], "high", "low", "name", 3)
    teams = {
        team: [(rng.randrange(50), rng.randrange(50)) for _ in range(900)]
        for team in "ab"
    }
    rows = [
        (team, f"{n:03}", *point)
        for team in teams
        for n, point in enumerate(teams[team])
    ]
    points_df = frame(
        spark, rows, "team STRING, name STRING, high BIGINT, low BIGINT"
    ).repartition(3)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        partial = skyband.partition_skybands(points_df, *skyband_args)
        merged = to_multiset(
            skyband.partition_skybands(partial.repartition("team"), *skyband_args)
        )
    expected_mask = [
        is_member
        for points in teams.values()
        for is_member in reference_skyband(points, 3)
    ]
    assert merged == Counter(
        row for row, is_member in zip(rows, expected_mask) if is_member
    )
    assert len(merged) < partial.count() < len(rows) / 4


@pytest.mark.parametrize(
    ("min_documents", "smoothing", "top_terms"), [(3, 5, 4), (1, 1, 50)]
)
def test_audit_matches_reference_with_small_tiles_and_skewed_source(
    spark, as_if_large, monkeypatch, min_documents, smoothing, top_terms
):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 3)
    monkeypatch.setattr(divergence, "TERMS_PER_TILE", 10)
    monkeypatch.setattr(divergence, "TERMS_PER_MERGE", 30)
    rng = random.Random(min_documents)
    # The last two characters sort in opposite orders in UTF-8 and UTF-16.
    alphabet = [*"aAbzZÉé\xa0", *"  @[`{1\x7f\n", "￮", "\U00010000"]
    sources = ["hot"] * 6 + [None, "", "é", "￮", "\U00010000", "x", "y"]
    rows = [
        (rng.choice(["en", "en", "", None]), rng.choice(sources), "".join(text))
        for text in (rng.choices(alphabet, k=rng.randrange(40)) for _ in range(200))
    ]
    rows += [
        ("en", "silent", None),
        ("en", "mute", "123"),
        ("xx", "p", ""),
        ("xx", "q", "7"),
    ]
    result = audit_sources(
        documents(spark, rows, SCHEMA), min_documents, smoothing, top_terms
    )
    assert to_multiset(result) == reference_audit(
        rows, min_documents, smoothing, top_terms
    )


def test_large_counts_stay_exact_and_ties_break_by_term(spark):
    # At these totals, one occurrence doesn't change a scaled frequency, so `b` ties with `a`.
    counts = {"a": (4 * 10**15, 4 * 10**15 + 2), "b": (4 * 10**15 + 1, 4 * 10**15 + 1)}
    rows = [
        ("en", "s", term, n, *pair) for n, (term, pair) in enumerate(counts.items())
    ]
    key_schema = "lang STRING, source STRING"
    terms = frame(
        spark,
        rows,
        f"{key_schema}, term STRING, term_id LONG, count LONG, lang_count LONG",
    )
    totals = [("en", "s", 9 * 10**15, 3, 7 * 10**16)]
    groups = frame(
        spark, totals, f"{key_schema}, total LONG, n_terms LONG, lang_total LONG"
    )
    top_terms = overused_terms(TermCounts(terms, groups), smoothing=5, k=1)
    assert to_multiset(top_terms) == Counter(
        [("en", "s", "a", 444_444_444 - 57_142_857, 1)]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [("en", f"s{n % 3}", text) for n, (_, text) in enumerate(EDGE_CASE_ROWS)]
    extra_columns_df = documents(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS term", "2 AS count", "3 AS rank"
    )
    assert to_multiset(
        audit_sources(extra_columns_df, min_documents=1)
    ) == reference_audit(rows, 1, 5, 50)
    assert audit_sources(documents(spark, [], SCHEMA)).collect() == []
