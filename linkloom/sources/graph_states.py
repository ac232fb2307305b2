"""Graph-state files for resuming a ranking run: one `id rank<TAB>a#b#c` line per vertex."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, lit, raise_error, when

from linkloom.functions.lines import (
    is_valid_state_id,
    is_state_line,
    format_links,
    parse_state_id,
    format_state_line,
    parse_state_links,
    parse_state_rank_text,
)
from linkloom.functions.values import clean_links, rank_or_default
from linkloom.sources.text import ValidationSplit, read_lines, write_lines


def split_valid_state_lines(lines: DataFrame) -> ValidationSplit:
    """Split lines into valid and invalid rows, preserving the raw text."""
    is_valid = is_state_line(col("line"))
    return ValidationSplit(
        lines.filter(is_valid),
        lines.filter(~is_valid).withColumn("problem", lit("invalid")),
    )


def parse_state_lines(lines: DataFrame) -> DataFrame:
    """Parse already validated lines into `id`, `rank` and `links`."""
    line = col("line")
    return lines.select(
        parse_state_id(line).alias("id"),
        parse_state_rank_text(line).try_cast("double").alias("rank"),
        parse_state_links(line).alias("links"),
    )


def read_graph_state(
    spark: SparkSession, path: str, on_malformed: str = "fail"
) -> DataFrame:
    """Read a saved state. Invalid lines fail the job unless `on_malformed` is "drop"."""
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    is_valid = is_state_line(col("line"))
    if on_malformed == "fail":
        parse_error = raise_error(
            format_string("invalid graph-state line: '%s'", "line")
        )
        is_valid = when(is_valid, True).otherwise(parse_error)
    return parse_state_lines(read_lines(spark, path).filter(is_valid))


def split_writable_state_rows(state: DataFrame) -> ValidationSplit:
    """Split state rows by whether they can be serialized as graph-state lines."""
    rejected = state.filter(~_is_writable()).withColumn("problem", lit("unsafe_id"))
    return ValidationSplit(state.filter(_is_writable()), rejected)


def write_graph_state(state: DataFrame, path: str) -> None:
    """Write a state into a new folder. An id that would corrupt its line fails the job."""
    error_message = format_string(
        "the id or a link of '%s' does not fit a graph-state line", "id"
    )
    links = format_links(clean_links(col("links")))
    line = format_state_line(col("id"), rank_or_default(col("rank")), links)
    write_lines(
        state.select(when(_is_writable(), line).otherwise(raise_error(error_message))),
        path,
    )


def _is_writable() -> Column:
    vertex_id = col("id").cast("string")
    all_ids = concat_ws("", vertex_id, col("links").cast("array<string>"))
    return is_valid_state_id(vertex_id) & is_valid_state_id(all_ids)
