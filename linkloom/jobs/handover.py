"""Jobs that publish ranking runs for external systems and verify delivered rankings."""

from contextlib import suppress
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, size, when

from linkloom.functions.lines import (
    parse_ranking_rank,
    parse_state_links,
    parse_state_rank_text,
)
from linkloom.functions.values import ROUNDING_TOLERANCE, INITIAL_RANK
from linkloom.jobs.publishing import QUARANTINE, admit, job_output
from linkloom.jobs.text_ranking import deduplicate_state_lines, write_run
from linkloom.operators.adjacency import adjacency_to_edges
from linkloom.operators.ranking import rank_vertices
from linkloom.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    DEFAULT_PRUNE_ROUNDS,
    check_ranking_parameters,
    teleport_probability,
)
from linkloom.plans.ordering import union_all
from linkloom.plans.scratch import scratch_scope
from linkloom.sources.deliveries import MANIFEST, Delivery
from linkloom.sources.graph_states import parse_state_lines
from linkloom.sources.outputs import Version
from linkloom.sources.rankings import split_valid_ranking_lines
from linkloom.sources.text import read_lines

MANIFEST_SCHEMA = "suffix STRING, line_count BIGINT, edge_count BIGINT, rank_sum DOUBLE, max_rank DOUBLE"
RANKING_QUARANTINE = "ranking_quarantine"


def publish_ranking_run(
    spark: SparkSession,
    edge_lists: str,
    prefix: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> None:
    """Rank edge lists and publish the results to fixed paths with a manifest.

    Each path is `prefix` plus a suffix: `_cleaning_k` holds the input edges of pruning round k,
    `_result_k` the state after k iterations, `_total` the ranking and `_quarantine` the rejected
    lines. `_manifest.jsonl` exists only while all listed directories are complete and belong to
    the same run.

    A rerun publishes to the same paths. The previous run, including any extra directories, is
    archived under `_runs` and can be restored. An interrupted publish is completed first.
    """
    check_ranking_parameters(None, iterations, damping)
    delivery = Delivery(spark, prefix)
    rounds = range(DEFAULT_PRUNE_ROUNDS)
    manifest_suffixes = {f"edges/round={k}": f"cleaning_{k + 1}" for k in rounds}
    manifest_suffixes |= {
        f"state/iteration={k}": f"result_{k}" for k in range(iterations + 1)
    }
    manifest_suffixes |= {"ranking": "total"}
    all_suffixes = manifest_suffixes | {QUARANTINE: QUARANTINE}
    delivery.check_names(all_suffixes.values())
    # An interrupted run with missing files cannot be published, so this run replaces it.
    with suppress(FileNotFoundError):
        delivery.finish()
    with scratch_scope(), delivery.draft() as staged:
        write_run(edge_lists, staged, iterations, damping, len(rounds), rounds)
        delivery.commit(
            staged, all_suffixes, _build_manifest_entries(staged, manifest_suffixes)
        )
    delivery.finish()


def finish_ranking_run(spark: SparkSession, prefix: str) -> None:
    """Complete an interrupted publish without recomputing ranks. No-op if already complete."""
    Delivery(spark, prefix).finish()


def restore_ranking_run(
    spark: SparkSession, prefix: str, run: str | None = None
) -> None:
    """Restore an archived run to the fixed output paths. Defaults to the previous run."""
    delivery = Delivery(spark, prefix)
    if run is None and len(delivery.runs()) < 2:
        raise FileNotFoundError(f"{prefix} has no earlier run")
    delivery.restore(run or delivery.runs()[-2])


def read_manifest(spark: SparkSession, prefix: str) -> DataFrame:
    """Read a run's manifest: `suffix`, line and edge counts, and rank statistics per directory."""
    return spark.read.schema(MANIFEST_SCHEMA).json(
        Delivery(spark, prefix).path(MANIFEST)
    )


def verify_ranking(
    spark: SparkSession,
    state_files: str,
    ranking_files: str,
    output: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> Version:
    """Recompute ranks from a run's graph-state files and compare them with the delivered ranking.

    Writes a `findings` table with each id's `expected` rank, `claimed` rank and `status`, plus
    `verdict.json`, where `passed` is true only if all ids match and neither input has invalid lines.
    """
    check_ranking_parameters(None, iterations, damping)
    with job_output(spark, output) as version:
        state = parse_state_lines(
            admit(deduplicate_state_lines(read_lines(spark, state_files)), version)
        )
        actual, invalid_lines = split_valid_ranking_lines(
            read_lines(spark, ranking_files)
        )
        version.write(RANKING_QUARANTINE, invalid_lines)
        recomputed = rank_vertices(adjacency_to_edges(state), iterations, damping)
        isolated_rank = teleport_probability(damping) if iterations else INITIAL_RANK
        expected = recomputed.join(state.select("id"), "id", "full").fillna(
            isolated_rank, "rank"
        )
        version.write("findings", _compare_ranks(expected, actual))
        version.write_json("verdict", _summarize_validation(version))
    return version


def _build_manifest_entries(staged: Version, suffixes: dict[str, str]) -> list[dict]:
    """Build a manifest entry for each staged directory by reading them all back in one query.

    Each directory is scanned separately to avoid mapping rows to directories by file path.
    """
    line = col("value")
    null_rank = lit(None).cast("double")
    exprs_by_format = {
        "edges": (F.count("*"), null_rank),
        "state": (
            coalesce(F.sum(size(parse_state_links(line))), lit(0)),
            parse_state_rank_text(line).cast("double"),
        ),
        "ranking": (lit(None).cast("long"), parse_ranking_rank(line)),
    }
    columns = [field.split()[0] for field in MANIFEST_SCHEMA.split(",")]

    def compute_stats(name: str, suffix: str) -> DataFrame:
        edge_count, rank = exprs_by_format[name.partition("/")[0]]
        lines = staged.spark.read.text(staged.folder(name)).withColumn("rank", rank)
        stats = lines.agg(
            lit(f"_{suffix}"), F.count("*"), edge_count, F.sum("rank"), F.max("rank")
        )
        return stats.toDF(*columns)

    entries = {
        row.suffix: row
        for row in union_all(starmap(compute_stats, suffixes.items())).collect()
    }
    return [entries[f"_{suffix}"].asDict() for suffix in suffixes.values()]


def _compare_ranks(expected: DataFrame, actual: DataFrame) -> DataFrame:
    actual_by_id = actual.groupBy("id").agg(
        F.max("rank").alias("claimed"), F.count("*").alias("times")
    )
    status = (
        when(isnull("rank"), "unknown")
        .when(isnull("claimed"), "missing")
        .when(col("times") > 1, "repeated")
        .when(expr("abs(claimed - rank)") <= ROUNDING_TOLERANCE * col("rank"), "match")
        .otherwise("differs")
    )
    joined = expected.join(actual_by_id, "id", "full")
    return joined.select(
        "id", col("rank").alias("expected"), "claimed", status.alias("status")
    )


def _summarize_validation(version: Version) -> dict:
    max_diff = expr("max(abs(claimed - expected))")
    stats = (
        version.read("findings").groupBy("status").agg(F.count("*"), max_diff).collect()
    )
    status_counts = {status: count for status, count, _ in stats}
    invalid_state_total = (
        version.read(QUARANTINE).filter("problem = 'invalid'").agg(F.sum("copies"))
    )
    invalid_count = (invalid_state_total.first()[0] or 0) + version.read(
        RANKING_QUARANTINE
    ).count()
    return {
        "passed": status_counts.keys() <= {"match"} and not invalid_count,
        "statuses": status_counts,
        "largest_difference": max(
            (max_diff for *_, max_diff in stats if max_diff is not None), default=None
        ),
        "invalid_lines": invalid_count,
    }
