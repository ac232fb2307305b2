"""Small test corpora for the text operators. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import frame

LONG_TEXT = " ".join(f"w{n * n % 5003}" + "\n" * (n % 17 == 0) for n in range(40_000))
# Null, empty and blank texts, a duplicate row, one ID with two texts, a null ID and a long text.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, "Twice the Same"),
    (904, "Twice the Same"),
    (905, "one id"),
    (905, "two texts \N{GRINNING FACE} Ünï code\x00"),
    (None, "a text without an id"),
    (906, LONG_TEXT),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "document row tag block size ids pii cuts letters copied language score piece".split()


def documents(spark, rows, schema="doc_id BIGINT, text STRING"):
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    return frame(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def sample_rows(data_dir, table="documents", columns=("doc_id", "text")):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def split_words(text, lower=False):
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]


def make_random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )
