"""Data quality checks to run on the input before a long ranking job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_and,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    size,
    when,
)

from linkloom.functions.values import has_endpoints
from linkloom.operators.graph import (
    ENDPOINT_COLUMNS,
    count_parallel_edges,
    explode_endpoints,
)
from linkloom.plans.loops import bounded_tasks
from linkloom.plans.scratch import save
from linkloom.sources.edge_lists import MALFORMED_REASONS, UNSAFE_ID, parse_edge_lines
from linkloom.sources.graph_states import parse_state_lines, split_valid_state_lines


def profile_edge_table(table: DataFrame) -> DataFrame:
    """Return one row of size, data quality and skew metrics for a table with `src` and `dst`."""
    # Treat rows with a null endpoint as self-loops of a null vertex to count them in the same pass.
    pairs = table.select(
        *(when(has_endpoints(), col(name)).alias(name) for name in ENDPOINT_COLUMNS)
    )
    vertex_stats = (
        explode_endpoints(count_parallel_edges(pairs))
        .groupBy("id")
        .agg(
            expr("sum(if(outgoing, copies, 0)) AS out_degree"),
            expr("sum(if(outgoing, 0, copies)) AS in_degree"),
            expr("count_if(outgoing) AS targets"),
            expr("sum(if(outgoing AND src = dst, copies, 0)) AS loops"),
        )
    )
    profile = vertex_stats.selectExpr(
        "sum(out_degree) AS input_rows",
        "sum(out_degree) FILTER (WHERE id IS NULL) AS null_rows",
        "sum(out_degree) FILTER (WHERE id IS NOT NULL) AS edge_count",
        "sum(targets) FILTER (WHERE id IS NOT NULL) AS distinct_edges",
        "sum(loops) AS self_loops",
        "count(id) AS vertex_count",
        "count_if(out_degree = 0) AS dangling",
        "count_if(in_degree = 0) AS unlinked",
        "max(out_degree) FILTER (WHERE id IS NOT NULL) AS max_out_degree",
        "max(in_degree) FILTER (WHERE id IS NOT NULL) AS max_in_degree",
    )
    with bounded_tasks(table.sparkSession, table.count()):
        return save(profile).fillna(0)


def validate_edge_lines(lines: DataFrame) -> DataFrame:
    """Count the lines in each file that would fail a strict load or corrupt a graph state.

    `lines` has `file_name`, `line_no` and `line`. A file is `accepted` if no line is malformed.
    """
    problem = col("problem")
    is_malformed = problem.isNotNull() & (problem != UNSAFE_ID)
    return (
        parse_edge_lines(lines, for_state=True)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            count_if(~is_malformed).alias("well_formed"),
            *(
                count_if(problem == reason).alias(reason)
                for reason in MALFORMED_REASONS
            ),
            count_if(problem == UNSAFE_ID).alias("unsafe_ids"),
            F.min(when(is_malformed, col("line_no"))).alias("first_bad_line"),
            bool_and(~is_malformed).alias("accepted"),
        )
    )


def audit_state_lines(lines: DataFrame) -> DataFrame:
    """Report issues in graph state lines as `problem`, `subject` and `occurrences`.

    `problem` is one of `malformed`, `repeated_id`, `missing_target` or `dead_end`.
    """
    valid, invalid = split_valid_state_lines(lines)
    malformed = invalid.groupBy(lit("malformed"), "line").count()
    id_occurrences = parse_state_lines(valid).select(
        size("links").alias("link_count"),
        posexplode(array_prepend("links", col("id"))).alias("place", "subject"),
    )
    vertex_stats = id_occurrences.groupBy("subject").agg(
        expr("count_if(place = 0) AS lines"),
        expr("count_if(place > 0) AS links_in"),
        expr("max(link_count) FILTER (WHERE place = 0) AS links_out"),
    )
    findings = vertex_stats.selectExpr(
        """stack(3,
            'repeated_id', if(lines > 1, lines, NULL),
            'missing_target', if(lines = 0, links_in, NULL),
            'dead_end', if(links_out = 0, lines, NULL)
        ) AS (problem, occurrences)""",
        "subject",
    )
    return (
        findings.dropna().select("problem", "subject", "occurrences").union(malformed)
    )
