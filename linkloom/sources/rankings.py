"""Ranking files: one `rank<TAB>id` line per vertex, globally sorted across part files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.functions.lines import (
    RANKING_LINE_PATTERN,
    parse_ranking_id,
    format_ranking_line,
    parse_ranking_rank,
)
from linkloom.operators.ranking import sort_by_rank
from linkloom.sources.text import ValidationSplit, read_numbered_lines


def write_ranking(ranks: DataFrame, path: str, as_text: bool = False) -> None:
    """Write ranks into a new folder, sorted ascending across part files in file name order."""
    sorted_ranks = sort_by_rank(ranks, as_text)
    sorted_ranks.select(format_ranking_line(col("rank"), col("id"))).write.text(path)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read ranking files into `position` (1-based), `rank` and `id`."""
    return _with_rank_and_id(read_numbered_lines(spark, path)).select(
        "position", "rank", "id"
    )


def split_valid_ranking_lines(lines: DataFrame) -> ValidationSplit:
    """Split lines into valid rows (`rank`, `id`) and rejected raw lines."""
    is_valid = col("line").rlike(RANKING_LINE_PATTERN)
    rejected = lines.filter(~is_valid).withColumn("problem", lit("invalid"))
    return ValidationSplit(
        _with_rank_and_id(lines.filter(is_valid)).select("rank", "id"), rejected
    )


def _with_rank_and_id(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"rank": parse_ranking_rank(col("line")), "id": parse_ranking_id(col("line"))}
    )
