"""Column expressions and plan helpers shared by the text operators."""

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.plans.skew import fits_size_limit
from linkloom.session import scoped_settings

SMALL_BYTES_PER_CORE = 4 << 20
ROWS_PER_BATCH = 200


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_key() -> Column:
    """Return a key that identifies documents even when ids are duplicated or null.

    The key sorts by id, nulls last. Rows with the same id and text count as one document.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def unused_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_column(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join the column `name` from `results`, which has at most one row per `document` key."""
    join_key = unused_name(docs, "document")
    keyed_results = results.select(col("document").alias(join_key), name)
    return (
        docs.drop(name)
        .withColumn(join_key, document_key())
        .join(keyed_results, join_key, "left")
        .drop(join_key)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if it is too small to be read by many tasks."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if fits_size_limit(df, cores * SMALL_BYTES_PER_CORE)
        else df
    )


def map_rows(
    df: DataFrame, function: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply a generator to each partition's rows, using Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        for output_rows in batched(function(input_rows), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def cache_per_worker[T](
    spark: SparkSession, definition: str, build: Callable[[str], T]
) -> Callable[[], T]:
    """Return a getter that lazily runs `build(definition)` once per Python worker and caches it."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_build() -> T:
        # A worker reuses its copy of a broadcast value across tasks.
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["definition"])
        return cache["built"]

    return get_or_build


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each job ends. Jobs in the block must materialize their results."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with scoped_settings(spark, {setting: "true"}):
        yield
