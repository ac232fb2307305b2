"""Test PII detection against reference regexes, and PII redaction. All addresses and numbers are fictitious."""

import random
import re
from collections import Counter, defaultdict

import pytest

from linkloom.llm.pii import LEARNED_KIND, find_pii, redact_pii
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import to_multiset, physical_plan


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *" \n.-_+@(),0é\N{GRINNING FACE}",
    *"ann@example.com a@b.c 192.0.2.1 0192.000.2.255 192.0.2.256 99999999999.1.1.1".split(),
    *[
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 555-0100",
        "+4222222222222",
        "to",
    ],
]


def find_seed_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_seed_spans_match_reference_regexes(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=12))) for n in range(400)
    ] + EDGE_CASE_ROWS
    rows += [(None, "ann@example.com"), (7, "a@b.c_d@e.f"), (7, "a@b.c_d@e.f")]
    rows += [(500, "1 " * 20_000), (501, "a@b" + ".c" * 5000), (502, "é a@b.c " * 3000)]
    pii_df = find_pii(documents(spark, rows))
    assert not re.search("Python|Pandas|InArrow", physical_plan(pii_df))
    results = pii_df.collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    for row in results:
        assert [
            tuple(s)[:3] for s in row.pii if s.kind != LEARNED_KIND
        ] == find_seed_matches(row.text)
        assert row.document == "extra"


def test_bootstrap_iteratively_learns_unseen_formats_from_contexts(spark):
    texts = [f"please call +1 202 555 01{n:02}" for n in range(40)]
    local_numbers = [f"555-01{n:02}" for n in range(8)]
    texts += [f"please call {number}" for number in local_numbers]
    texts += [
        f"fax {number}"
        for number in [*local_numbers, *(f"+1 202 555 01{n:02}" for n in range(3))]
    ]
    texts += [f"write to user{n}@example.com" for n in range(9)]
    texts += [
        "fax (030) 555 0199",
        "write to bob [at] example [dot] com",
        "just 555-0101",
    ]
    texts += [f"order number 7000{n:03}" for n in range(30)] + [
        "order number +1 202 555 0100"
    ]
    texts += [
        "please call again",
        "ref 192.0.2.1",
        "ref 192.0.2.1",
        "ref 4711-0815",
    ] * 9
    results = find_pii(documents(spark, list(enumerate(texts)))).collect()
    learned = {
        r.text: r.text[s.start : s.end]
        for r in results
        for s in r.pii
        if s.kind == LEARNED_KIND
    }
    assert set(learned.values()) == {
        *local_numbers,
        "(030) 555 0199",
        "bob [at] example [dot] com",
    }
    assert "just 555-0101" in learned


def reference_bootstrap(values_by_context, seeds):
    """Rescore all contexts until no new value is learned, and return each learned value's confidence."""
    known, previous_size = {value: (1, kind, "") for value, kind in seeds.items()}, 0
    while len(known) > previous_size:
        previous_size, previous = len(known), dict(known)
        for context, values in values_by_context.items():
            support = Counter()
            for confidence, kind, source_context in (
                previous[value] for value in values & previous.keys()
            ):
                support[kind] += confidence * (source_context != context)
            for kind, total in support.items():
                if (confidence := total / (len(values) + 2)) >= 0.6:
                    candidate = (confidence, kind, context)
                    known |= {
                        value: max(known.get(value, candidate), candidate)
                        for value in values
                    }
    return {value: known[value][0] for value in known.keys() - seeds.keys()}


def test_learned_spans_and_confidences_match_reference_bootstrap(spark):
    rng = random.Random(0)
    values_by_context = defaultdict(set)
    seeds = {f"192.0.2.{n}": "ip" for n in range(40)}
    seeds |= {f"user{n}@example.com": "email" for n in range(4)}
    for i, context in enumerate("abcdefghijklmnopqrstuvwx"):
        unknown_values = [f"id-{n:04}" for n in range(2 * i, 2 * i + 10)]
        values_by_context[context].update(rng.sample(list(seeds), rng.randrange(4, 20)))
        values_by_context[context].update(rng.sample(unknown_values, 6))
    texts = [
        f"{context} {value}"
        for context, values in values_by_context.items()
        for value in values
    ]
    results = find_pii(documents(spark, list(enumerate(texts)))).collect()
    actual = {
        r.text: tuple(s)[1:] for r in results for s in r.pii if s.kind == LEARNED_KIND
    }
    learned = reference_bootstrap(values_by_context, seeds)
    expected = {
        t: (2, len(t), pytest.approx(learned[t[2:]])) for t in texts if t[2:] in learned
    }
    assert actual == expected and 20 < len(learned) < len(
        {t[2:] for t in texts} - seeds.keys()
    )


def test_redaction_replaces_only_detected_spans(spark):
    redaction_cases = {
        "\N{GRINNING FACE} ann@example.com, é 192.0.2.1": "\N{GRINNING FACE} [EMAIL], é [IP]",
        "+4222222222222 is both\nend": "[PHONE] is both\nend",
        "x@192.0.2.1.example.com": "[EMAIL]",
    }
    docs = documents(spark, [*enumerate(redaction_cases), *EDGE_CASE_ROWS])
    redacted = redact_pii(docs)
    assert redacted.columns == docs.columns
    expected = [*enumerate(redaction_cases.values()), *EDGE_CASE_ROWS]
    assert to_multiset(redacted.select("doc_id", "text")) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_pii(documents(spark, [])).collect() == []
