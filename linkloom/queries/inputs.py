"""Input readers and output formatting helpers shared by the queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from linkloom.functions.lines import format_links
from linkloom.operators.graph import screen_edges
from linkloom.sources.edge_lists import split_valid_edge_lines
from linkloom.sources.tables import read_table


def read_crawl_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `link_edges`, dropping rows with a null endpoint."""
    return screen_edges(read_table(spark, data_dir, "link_edges")).accepted


def read_edge_list_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse edges from `edge_lines`, skipping malformed lines."""
    return split_valid_edge_lines(read_table(spark, data_dir, "edge_lines")).accepted


def as_text(col_name: str = "links") -> Column:
    """Format an array column as a delimited string, keeping the column name."""
    return format_links(col(col_name)).alias(col_name)


def array_length(col_name: str = "links", alias: str = "link_count") -> Column:
    """Return the length of an array column."""
    return size(col_name).cast("long").alias(alias)
