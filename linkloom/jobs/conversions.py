"""Jobs that convert graphs between text files and tables."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.publishing import admit, job_output
from linkloom.operators.audits import audit_state_lines, validate_edge_lines
from linkloom.operators.graph import screen_edges
from linkloom.operators.pages import extract_links, split_valid_pages
from linkloom.plans.scratch import save
from linkloom.sources.edge_lists import (
    read_edge_list,
    split_valid_edge_lines,
    write_edge_list,
)
from linkloom.sources.graph_states import (
    parse_state_lines,
    split_valid_state_lines,
    split_writable_state_rows,
    write_graph_state,
)
from linkloom.sources.outputs import Version
from linkloom.sources.text import read_lines, read_numbered_lines


def ingest_edge_list(
    spark: SparkSession, edge_lists: str, output: str, strict: bool = False
) -> Version:
    """Load edge-list files into the `edges` table.

    In `strict` mode, the job fails on the first malformed line and publishes nothing.
    """
    with job_output(spark, output) as version:
        if strict:
            edges = read_edge_list(spark, edge_lists, on_malformed="fail")
        else:
            edges = admit(
                split_valid_edge_lines(read_lines(spark, edge_lists)), version
            )
        version.write("edges", edges)
    return version


def validate_edge_list(spark: SparkSession, edge_lists: str, output: str) -> Version:
    """Validate edge-list files and write one row per file to the `report` table."""
    with job_output(spark, output) as version:
        version.write(
            "report", validate_edge_lines(read_numbered_lines(spark, edge_lists))
        )
    return version


def export_edge_list(
    table: DataFrame, output: str, src: str = "src", dst: str = "dst"
) -> Version:
    """Export a table's edges as edge-list files in the `edges` directory."""
    with job_output(table.sparkSession, output) as version:
        write_edge_list(
            admit(screen_edges(table, src, dst), version), version.folder("edges")
        )
    return version


def extract_page_links(pages: DataFrame, output: str) -> Version:
    """Extract links from crawled pages into edge-list files under `edges`, one line per link.

    The `links` table has each page's distinct targets: `page_id`, `src`, `dst` and `copies`.
    """
    with job_output(pages.sparkSession, output) as version:
        links = save(extract_links(admit(split_valid_pages(pages), version)))
        write_edge_list(links, version.folder("edges"))
        version.write(
            "links", links.groupBy(links.columns).count().toDF(*links.columns, "copies")
        )
    return version


def load_graph_state(spark: SparkSession, state_files: str, output: str) -> Version:
    """Load graph-state files into the `state` table, one row per valid line."""
    with job_output(spark, output) as version:
        lines = admit(split_valid_state_lines(read_lines(spark, state_files)), version)
        version.write("state", parse_state_lines(lines))
    return version


def audit_graph_state(spark: SparkSession, state_files: str, output: str) -> Version:
    """Audit graph-state files and write one row per finding to the `report` table."""
    with job_output(spark, output) as version:
        version.write("report", audit_state_lines(read_lines(spark, state_files)))
    return version


def save_graph_state(state: DataFrame, output: str) -> Version:
    """Write a state DataFrame as graph-state files under `state`, quarantining unwritable rows."""
    with job_output(state.sparkSession, output) as version:
        write_graph_state(
            admit(split_writable_state_rows(state), version), version.folder("state")
        )
    return version
