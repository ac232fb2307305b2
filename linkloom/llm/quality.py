"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Labelled documents are split into tuning and holdout sets. The tuning set defines a grid of cutoffs
per stratum, from loose to strict. Exact binomial tests run on the holdout in that order until one
fails, each at a Bonferroni-corrected level ("Learn then Test", Angelopoulos et al., 2021).
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from linkloom.llm.arrays import (
    as_numpy,
    as_structs,
    row_indices,
    positions_in_row,
    row_sums,
    run_starts,
    unpack,
)
from linkloom.llm.corpus import repartition_if_small, text_or_empty, unused_name
from linkloom.llm.words import (
    Words,
    extend_hashes,
    split_words,
    text_blocks,
    window_hashes,
)
from linkloom.plans.scratch import keeps_only_result, save
from linkloom.plans.skew import lookup

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    "n_upper_words",
    "n_letterless_words",
)
BASE_FAILURE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
# Each rule is a (numerator, denominator) pair. A higher ratio means a lower-quality document.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "echoes": ("n_echo_words", "n_words"),
    "upper_case": ("n_upper_words", "n_words"),
    "letterless": ("n_letterless_words", "n_words"),
    "long_words": ("word_chars - n_words", "word_chars"),
    "short_words": ("n_words", "word_chars"),
}
MIN_SPREAD = 10
# Candidate cutoffs in standard deviations above the mean of good documents, loosest first.
CUTOFF_GRID = [2 ** (step / 4) for step in range(28, -1, -1)]
TUNING_PERCENT = 30


def measure_quality(docs: DataFrame, stratum: Column | str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, the full-text `COUNTS` and `base_failed` for each input row.

    Words are split on ASCII whitespace. Null or empty text has no words and fails the base rules. A
    null stratum is treated as an empty string. Other columns are ignored.
    """

    @arrow_udf(", ".join(f"{name} BIGINT" for name in COUNTS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_count_block, text_blocks(batches))

    texts = docs.select("doc_id", "text", concat_ws("", stratum).alias("stratum"))
    with_counts = repartition_if_small(texts).select(
        "doc_id", "stratum", compute_counts(text_or_empty()).alias("counts")
    )
    flattened = with_counts.select("doc_id", "stratum", "counts.*")
    return flattened.withColumn("base_failed", expr(BASE_FAILURE))


@keeps_only_result
def calibrate_cutoffs(
    measured: DataFrame, labels: DataFrame, risk: float = 0.05, doubt: float = 0.05
) -> DataFrame:
    """Return per-mille rule `cutoffs`, `holdout_good` and `holdout_rejected` for each `stratum`.

    With probability `1 - doubt`, jointly across all strata, the cutoffs reject at most a fraction
    `risk` of the good documents that pass the base rules. The certified cutoffs with the fewest
    holdout errors are selected. Strata with too few labels to certify any cutoff are omitted.

    `labels` contains `doc_id` and `quality` (1 is good, 0 is bad). Null and conflicting labels are
    ignored, and each ID is counted once.
    """
    if not (0 < risk < 1 and 0 < doubt < 0.5):
        raise ValueError("risk must lie between 0 and 1, and doubt between 0 and 0.5")
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    base_passed = measured.where("NOT base_failed")
    examples = save(
        lookup(base_passed, mean_labels.where("quality IN (0, 1)"), "doc_id")
        .groupBy("doc_id", "stratum", expr("quality = 1 AS good"))
        .agg(*(F.max(_rule_per_mille(rule)).alias(rule) for rule in RULES))
        .withColumn("tuning", pmod(xxhash64("doc_id"), lit(100)) < TUNING_PERCENT)
    )
    rule_stats = save(
        examples.where("tuning AND good").groupBy("stratum").agg(*_rule_scale_stats())
    )
    level = doubt / max(1, rule_stats.count())
    max_z_score = greatest(*(expr(f"({r} - {r}_mean) / {r}_spread") for r in RULES))
    n_cutoffs_passed = size(
        F.filter(lit(CUTOFF_GRID), lambda cutoff: max_z_score <= cutoff)
    )
    histogram = (
        lookup(examples.where("NOT tuning"), rule_stats, "stratum")
        .groupBy("stratum", n_cutoffs_passed.alias("rungs_passed"))
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    selected = histogram.groupBy("stratum").applyInPandas(
        lambda counts: _select_cutoff_level(counts, risk, level),
        "stratum STRING, rung DOUBLE, holdout_good BIGINT, holdout_rejected BIGINT",
    )
    cutoffs = struct(*(expr(f"{r}_mean + rung * {r}_spread AS {r}") for r in RULES))
    return selected.join(rule_stats, "stratum").select(
        "stratum", cutoffs.alias("cutoffs"), "holdout_good", "holdout_rejected"
    )


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `broken_rules` (comma-separated), `kept`, and whether the stratum is `certified`.

    Strata without cutoffs use only the base rules. A value equal to its cutoff passes. All rows and
    other columns are preserved regardless of column names, and empty input produces empty output.
    """
    cutoffs_col = unused_name(measured, "cutoffs")
    violations = [
        when(_rule_per_mille(rule) > col(cutoffs_col)[rule], rule) for rule in RULES
    ]
    return (
        lookup(
            measured,
            cutoffs.select("stratum", col("cutoffs").alias(cutoffs_col)),
            "stratum",
            "left",
        )
        .withColumn("broken_rules", concat_ws(",", *violations))
        .withColumn("kept", expr("NOT base_failed AND broken_rules = ''"))
        .withColumn("certified", isnotnull(cutoffs_col))
        .drop(cutoffs_col)
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column | str = "lang",
    risk: float = 0.05,
    doubt: float = 0.05,
) -> DataFrame:
    """Measure documents, calibrate on all labels and apply the cutoffs, scanning the text once.

    Returns the columns of `measure_quality` and `apply_cutoffs` for every row, including duplicates.
    Null and empty texts fail, a value equal to its cutoff passes, and null IDs are unlabelled.
    Without labels, only the base rules apply. Empty input produces empty output.
    """
    measured = save(measure_quality(docs, stratum))
    return apply_cutoffs(measured, calibrate_cutoffs(measured, labels, risk, doubt))


def binomial_p_value(failures: int, trials: int, risk: float) -> float:
    """Return the exact lower-tail binomial p-value, or 1 if `failures` is at or above the mean."""
    if failures >= trials * risk:
        return 1.0
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(failures + 1)
        - math.lgamma(trials - failures + 1)
    )
    term = math.exp(
        log_comb + failures * math.log(risk) + (trials - failures) * math.log1p(-risk)
    )
    total = 0.0
    while total + term > total:
        total += term
        term *= failures * (1 - risk) / ((trials - failures + 1) * risk)
        failures -= 1
    return total


def _rule_per_mille(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return expr(f"1000 * ({numerator}) div greatest({denominator}, 1)")


def _rule_scale_stats() -> Iterator[Column]:
    # Use integer sums so that the result does not depend on row order.
    for rule in RULES:
        mean = F.sum(rule) / count("*")
        variance = F.sum(col(rule) * col(rule)) / count("*") - mean * mean
        yield mean.alias(f"{rule}_mean")
        yield sqrt(greatest(variance, lit(MIN_SPREAD**2))).alias(f"{rule}_spread")


def _select_cutoff_level(
    counts: pd.DataFrame, risk: float, level: float
) -> pd.DataFrame:
    cum_good, cum_bad = (
        np.bincount(counts.rungs_passed, counts[label], len(CUTOFF_GRID) + 1)
        .cumsum()
        .astype(int)
        for label in ("good", "bad")
    )
    test_results = [
        binomial_p_value(rejected, cum_good[-1], risk) <= level
        for rejected in cum_good[:-1]
    ]
    n_certified = [*test_results, False].index(False)
    rows = []
    if n_certified:
        errors = (cum_good - cum_bad)[:n_certified]
        best_indices = np.flatnonzero(errors == errors.min())
        index = best_indices[len(best_indices) // 2]
        rows.append(
            (counts.stratum[0], CUTOFF_GRID[index], cum_good[-1], cum_good[index])
        )
    return pd.DataFrame(
        rows, columns=["stratum", "rung", "holdout_good", "holdout_rejected"]
    )


def _count_block(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    vocab_bytes, vocab_offsets = unpack(words.vocabulary, np.uint8)

    def sum_per_doc(per_word: np.ndarray) -> np.ndarray:
        return row_sums(per_word[words.codes], words.offsets)

    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in as_numpy(texts.cast(pa.large_binary()))
    ]
    repeats_previous = ~run_starts(words.codes) & (positions_in_row(words.offsets) > 0)
    return as_structs(
        n_words=np.diff(words.offsets),
        word_chars=sum_per_doc(as_numpy(pc.utf8_length(words.vocabulary))),
        n_symbols=sum_per_doc(
            row_sums(np.isin(vocab_bytes, list(SYMBOLS)), vocab_offsets)
        ),
        n_lines=[len(lines) for lines in lines_by_doc],
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_by_doc],
        n_repeat_words=row_sums(_in_repeated_window(words), words.offsets),
        n_echo_words=row_sums(repeats_previous, words.offsets),
        n_upper_words=sum_per_doc(as_numpy(pc.utf8_is_upper(words.vocabulary))),
        n_letterless_words=sum_per_doc(
            ~as_numpy(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    doc_indices = row_indices(words.offsets)
    starts = np.flatnonzero(
        doc_indices[: 1 - REPEAT_WINDOW] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    doc_word_hashes = extend_hashes(
        doc_indices.astype(np.uint64), words.codes.astype(np.uint64)
    )
    windows = pd.Index(window_hashes(doc_word_hashes, starts, REPEAT_WINDOW))
    covered = np.zeros(len(doc_indices), bool)
    covered[starts[windows.duplicated(keep=False), None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    return covered
