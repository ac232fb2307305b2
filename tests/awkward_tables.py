"""A small synthetic crawl dataset covering each kind of data quality issue and key skew."""

import random
from itertools import pairwise

from tests.support import timestamp_at, write_table

NAN, INFINITY = float("nan"), float("inf")
LOWEST, HIGHEST = -(2**63), 2**63 - 1
HUB, AUTHORITY = 1, 2
EDGE_CASE_IDS = [
    "007",
    "7",
    "e\u0301",
    "\u00e9",
    "a b",
    "a#b",
    "[x],",
    '"q"',
    "\U0001f600",
    "\uffee",
]
EDGE_CASE_IDS += ["\u00a0", "x\u2028", "x" * 2000]


def link_edges(rng):
    def random_vertex():
        return rng.randrange(-5, 60)

    pairs = [(rng.randrange(-5, 40), random_vertex()) for _ in range(70)]
    pairs += [(HUB, random_vertex()) for _ in range(90)] + [
        (n % 40, AUTHORITY) for n in range(90)
    ]
    pairs += [(3, 4)] * 80 + [
        (AUTHORITY, HUB),
        (LOWEST, HIGHEST),
        (HIGHEST, LOWEST),
        (500, 500),
    ]
    pairs += [*pairwise([HUB, *range(100, 113)]), (600, 601)]
    pairs += [(None, 700), (701, None), (None, None)]
    weights = [1.0, 1.0, 2.5, 0.25, None, 0.0, -1.0, NAN, INFINITY]
    return [(src, dst, rng.choice(weights)) for src, dst in pairs]


def link_changes(rng, edges):
    links = [edge[:2] for edge in rng.sample(edges, 25)] + [
        (800, 801),
        (None, 1),
        (1, None),
    ]
    ops = ["add", "add", "add", "remove", "remove", "ADD", "touch", "", None]
    minutes = [None, -1, 0, 0.5, 30, 60, 61, 10_079, 10_080, 30_300]
    events = [
        (*rng.choice(links), rng.choice(ops), rng.choice(minutes)) for _ in range(150)
    ]
    events += [(3, 4, rng.choice(ops[:5]), rng.randrange(20) / 4) for _ in range(90)]
    events += [(src, AUTHORITY, "add", 600 + 2 * src) for src in range(28)]
    rows = [
        (
            change_id,
            src,
            dst,
            op,
            None if minute is None else timestamp_at(minute),
            timestamp_at((minute or 0) + delay),
        )
        for change_id, (src, dst, op, minute) in enumerate(events)
        for delay in [rng.choice([-5, 0, 10, 11, 6000])]
    ]
    return rows + rng.choices(rows, k=40)


def random_text_id(rng):
    return rng.choice(EDGE_CASE_IDS) if rng.random() < 0.2 else str(rng.randrange(40))


def edge_lines(rng):
    pairs = [(random_text_id(rng), random_text_id(rng)) for _ in range(80)]
    pairs += [("hub", random_text_id(rng)) for _ in range(70)]
    pairs += [(random_text_id(rng), "hub") for _ in range(70)]
    pairs += pairwise(["hub", *(f"tail{n}" for n in range(12))])
    lines = [rng.choice("\t\t ").join(pair) for pair in pairs]
    return lines + [
        "",
        "8",
        "9\t",
        " 6 7",
        "4  5",
        "\t",
        "3 1 9.5",
        "1\t2\t",
        "# from\tto",
    ]


def saved_state(rng):
    ids = [*map(str, range(20, 50)), *EDGE_CASE_IDS, "", "line\nbreak"]
    ranks = [0.85, 1.25, 12.5, 1e-5, 1e150, 0.0, -2.0, None, NAN, INFINITY]
    rows = [
        (
            vertex,
            rng.choice(ranks),
            [random_text_id(rng) for _ in range(rng.randrange(4))],
        )
        for vertex in ids
    ]
    hub_links = ["21"] * 40 + [None, "", "hub", "7", "007", "22"]
    return rows + [
        ("hub", 3.0, hub_links),
        ("no list", 1.0, None),
        ("gaps", 1.0, [None, ""]),
    ]


def state_lines(rng):
    ranks = [
        "0.85",
        "0.85",
        "11.5",
        "2.5",
        "8.5E-4",
        "1.0E10",
        "NaN",
        "1,25",
        "1",
        "1.0E100",
        "",
    ]
    lines = [
        f"{random_text_id(rng)} {rng.choice(ranks)}\t{random_text_id(rng)}##{random_text_id(rng)}#21"
        for _ in range(70)
    ]
    lines += ["copied 1.5\t1#1"] * 40 + [f"redone 1.{n}\t{n}" for n in range(30)]
    return lines + [
        "",
        "cut 1.",
        " 1.0\t1",
        "lonely 4.0\t",
        "tabs 1.0\ta\tb",
        "hashes 2.0\t##",
    ]


def assign_lines_to_files(lines):
    return [
        (f"file-{index % 3}", index // 3 + 1, line) for index, line in enumerate(lines)
    ]


def write_edge_case_tables(folder):
    """Write all tables and return their folder."""
    rng = random.Random(7)
    edges = link_edges(rng)
    ids = [*range(-3, 55), LOWEST, 999]
    sites = ["big.example"] * 4 + ["Big.example", "a.example", "b.example", "", None]
    ranks = [0.85] * 5 + [1.5, 40.0, 0.0, -1.0, None, NAN, INFINITY]
    tables = {
        "link_edges": edges,
        "link_changes": link_changes(rng, edges),
        "vertex_info": [
            (v, rng.choice(sites), rng.choice([f"/{v}", None])) for v in ids
        ],
        "published_ranks": [(vertex, rng.choice(ranks)) for vertex in ids],
        "blocked_vertices": [
            (4, "gone"),
            (4, "legal"),
            (9, None),
            (None, "abuse"),
            (999, "gone"),
        ],
        "spam_labels": [
            (v, rng.choice([True, False, None]), v % 5 or None) for v in ids
        ],
        "topic_members": [
            ("a", 3),
            ("a", 3),
            ("a", -2),
            ("b", 112),
            ("none", 999),
            (None, 1),
        ],
        "edge_lines": assign_lines_to_files(edge_lines(rng)) + [("clean", 1, "1 2")],
        "saved_state": saved_state(rng),
        "retired_ids": [
            ("21",),
            ("21",),
            ("7",),
            ("\u00e9",),
            ("",),
            ("unknown",),
            (None,),
        ],
        "state_lines": assign_lines_to_files(state_lines(rng)),
        "pages": [
            (1, "http://a.example", "<a href=b><a href>"),
            (2, None, ""),
            (3, "/c", None),
        ],
    }
    for name, rows in tables.items():
        write_table(f"{folder}/{name}.parquet", name, rows)
    return str(folder)
