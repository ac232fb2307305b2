"""Read and write edge lists: one `src<TAB>dst` or `src dst` per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    inline,
    isnull,
    raise_error,
    when,
)

from linkloom.functions.lines import LINK_SEPARATOR, parse_edge_line, format_edge_line
from linkloom.sources.text import ValidationSplit, read_lines, write_lines

MALFORMED_REASONS = ("blank", "one_field", "empty_id")
UNSAFE_ID = "unsafe_id"


def parse_edge_lines(lines: DataFrame, for_state: bool = False) -> DataFrame:
    """Parse the `line` column, adding `src`, `dst` and `problem` (null for valid lines).

    With `for_state`, also flag ids that would corrupt a graph-state line.
    """
    line = col("line")
    src = col("src")
    dst = col("dst")
    reject_reason = (
        when(line == "", "blank")
        .when(dst.isNull(), "one_field")
        .when((src == "") | (dst == ""), "empty_id")
    )
    if for_state:
        # Parsed ids cannot contain line breaks or tabs, so only two delimiters need checking.
        ids = concat(src, dst)
        reject_reason = reject_reason.when(
            ids.contains(" ") | ids.contains(LINK_SEPARATOR), UNSAFE_ID
        )
    # Use a generator so each line is split once. With plain columns, predicate pushdown would
    # duplicate the split in every condition of a filter on `problem`.
    return lines.select("*", inline(array(parse_edge_line(line)))).withColumn(
        "problem", reject_reason
    )


def split_valid_edge_lines(
    lines: DataFrame, for_state: bool = False
) -> ValidationSplit:
    """Split lines into valid edges (`src`, `dst`) and rejected raw lines with their `problem`."""
    parsed = parse_edge_lines(lines, for_state)
    return ValidationSplit(
        accepted=parsed.filter(col("problem").isNull()).select("src", "dst"),
        rejected=parsed.filter(col("problem").isNotNull()).drop("src", "dst"),
    )


def read_edge_list(
    spark: SparkSession, path: str, on_malformed: str = "fail"
) -> DataFrame:
    """Read edges with string ids. Malformed lines fail the job unless `on_malformed` is "drop"."""
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    lines = read_lines(spark, path)
    if on_malformed == "drop":
        return split_valid_edge_lines(lines).accepted
    parse_error = raise_error(
        format_string("malformed edge line (%s): '%s'", "problem", "line")
    )
    validated = parse_edge_lines(lines).filter(
        when(isnull("problem"), True).otherwise(parse_error)
    )
    return validated.select("src", "dst")


def write_edge_list(edges: DataFrame, path: str) -> None:
    """Write one `src<TAB>dst` line per edge into a new folder."""
    write_lines(edges.select(format_edge_line(col("src"), col("dst"))), path)
