"""Readers and writers for line-delimited text files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, monotonically_increasing_id, when

from linkloom.plans.ordering import ROW_INDEX_MASK
from linkloom.session import scoped_settings
from linkloom.sources.folders import make_folder
from linkloom.sources.outputs import SNAPSHOT_WRITER_SETTINGS

BYTE_ORDER_MARK = "\ufeff"


class ValidationSplit(NamedTuple):
    """The accepted and rejected rows from a validation step."""

    accepted: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a folder of text files into a `line` column."""
    return spark.read.text(path).select(col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `file_name`, `line_no` within the file, `position` across the files, and `line`.

    Both numbers are 1-based, with files ordered by name. To avoid sorting the lines, each number
    is computed as the line's index in its input split plus the row count of all preceding splits.
    """
    split_keys = ["file_name", "_split_start"]
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_split_start"),
        monotonically_increasing_id().alias("_row"),
        col("value").alias("line"),
    )
    # These windows process only one aggregated row per input split, not individual lines.
    global_window = Window.orderBy(*split_keys)
    file_window = Window.partitionBy("file_name").orderBy("_split_start")
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("_row").alias("last_row"))
        .select(
            *split_keys,
            (F.sum("lines").over(global_window) - col("last_row")).alias(
                "_to_position"
            ),
            (F.sum("lines").over(file_window) - col("last_row")).alias("_to_line_no"),
        )
    )
    return lines.join(offsets, split_keys).select(
        "file_name",
        (col("_row") + col("_to_line_no")).alias("line_no"),
        (col("_row") + col("_to_position")).alias("position"),
        "line",
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as text files in a new folder.

    Readers strip U+FEFF at the start of a file as a byte-order mark (BOM), so it is doubled there.
    """
    line = col("line")
    is_first_line = monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK) == 0
    bom_prefix = when(
        is_first_line & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    lines.toDF("line").select(concat(bom_prefix, line)).write.text(path)


def write_line_snapshots(
    lines: DataFrame, path: str, partition_col: str, partition_values: range
) -> None:
    """Write `line` as partitioned text in one pass, creating folders for empty partitions too."""
    spark = lines.sparkSession
    with scoped_settings(spark, SNAPSHOT_WRITER_SETTINGS):
        lines.select(partition_col, "line").write.partitionBy(partition_col).text(path)
    for value in partition_values:
        make_folder(spark, f"{path}/{partition_col}={value}")
