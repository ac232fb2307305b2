"""Helpers that build small inputs and compare results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.plans.loops import ROWS_PER_TASK_SETTING
from linkloom.session import scoped_settings
from linkloom.sources.tables import SCHEMAS

BASE_WEEK_START = datetime(2025, 3, 3, tzinfo=UTC)


def timestamp_at(minutes):
    """Return the timestamp the given number of minutes after `BASE_WEEK_START`."""
    return BASE_WEEK_START + timedelta(minutes=minutes)


def arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def parse_edge_pairs(text):
    """Parse text such as `"AB CD"` into the edges A -> B and C -> D."""
    return [tuple(edge) for edge in text.split()]


def make_edges_df(spark, pairs):
    """Build an edge DataFrame from text (see `parse_edge_pairs`) or string or integer pairs."""
    pairs = parse_edge_pairs(pairs) if isinstance(pairs, str) else list(pairs)
    id_type = (
        "STRING"
        if any(isinstance(vertex, str) for pair in pairs for vertex in pair)
        else "BIGINT"
    )
    return frame(spark, pairs, f"src {id_type}, dst {id_type}")


def to_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def collect_by_id(df, column="rank"):
    rows = df.select("id", column).collect()
    assert len(rows) == len(dict(rows)), "an id occurs twice"
    return dict(rows)


def write_table(path, table_name, rows):
    """Write rows as one Parquet file with the schema of the named table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, SCHEMAS[table_name]), path)


def write_files(directory, *files):
    """Write each list of lines as one text file, and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for index, lines in enumerate(files, start=len(list(directory.iterdir()))):
        text = "".join(f"{line}\n" for line in lines)
        (directory / f"input-{index:03}.txt").write_text(text, encoding="utf-8")
    return str(directory)


def read_output_lines(directory):
    """Read all lines from a Spark output directory's part files, in filename order."""
    assert Path(directory).is_dir()
    text = "".join(
        file.read_text("utf-8") for file in sorted(Path(directory).glob("part-*"))
    )
    return text.split("\n")[:-1]


def run_sql(sql, data_dir):
    """Run a DuckDB query on the tables in `data_dir` and return a pandas DataFrame."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table().to_pandas(integer_object_nulls=True)


def read_crawl_pairs(data_dir):
    """Return the non-null (src, dst) pairs of the `link_edges` table in `data_dir`."""
    sql = "SELECT src, dst FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL"
    return [tuple(pair) for pair in run_sql(sql, data_dir).to_numpy().tolist()]


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that columns and rows match the SQL result, ignoring row order and float rounding."""
    actual = result_df.toArrow().to_pandas(integer_object_nulls=True)
    expected = run_sql(sql, data_dir)
    assert list(actual.columns) == list(expected.columns)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    actual, expected = (
        pdf.sort_values(sort_columns, ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-10, atol=1e-14
    )
    int_columns = [name for name in actual.columns if actual[name].dtype.kind == "i"]
    assert (
        actual[int_columns].to_numpy().tolist()
        == expected[int_columns].to_numpy().tolist()
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def override_rows_per_task(spark, rows_per_task):
    """Return a context manager that temporarily overrides the number of edge rows per task."""
    return scoped_settings(spark, {ROWS_PER_TASK_SETTING: str(rows_per_task)})
