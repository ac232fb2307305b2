"""Materialize intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from linkloom.session import scoped_settings
from linkloom.sources.folders import remove_owned_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Materialized data needs no shuffle files, which Spark would otherwise keep until garbage collection.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame with truncated lineage and the directory created to store it."""

    frame: DataFrame
    folder: str

    def discard(self) -> None:
        """Delete the backing files. The DataFrame cannot be read afterwards."""
        remove_owned_path(self.frame.sparkSession, self.folder)


_materialized_in_scope: ContextVar[list[MaterializedFrame] | None] = ContextVar(
    "stored_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="linkloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def store_table(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> MaterializedFrame:
    """Write a DataFrame as Parquet, which is compact and gives the optimizer its actual size."""
    return _track(_write_table(rows, options))


def store_checkpoint(rows: DataFrame) -> MaterializedFrame:
    """Write a DataFrame as a reliable checkpoint, which preserves its partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    df = rows.checkpoint()
    return _track(
        MaterializedFrame(df, df._jdf.logicalPlan().rdd().getCheckpointFile().get())
    )


def save(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that it can be reused without recomputation."""
    return store_table(rows).frame


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything materialized in the context on exit. Write final outputs inside it."""
    tracked: list[MaterializedFrame] = []
    token = _materialized_in_scope.set(tracked)
    try:
        yield
    finally:
        _materialized_in_scope.reset(token)
        for item in tracked:
            item.discard()


def keeps_only_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to materialize its result and delete its large intermediate tables."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope():
            result = _write_table(operator(*args, **kwargs))
        return _track(result).frame

    return wrapper


def _write_table(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> MaterializedFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    with scoped_settings(spark, FREE_SHUFFLES):
        rows.write.options(**(options or {})).parquet(path)
    return MaterializedFrame(spark.read.schema(rows.schema).parquet(path), path)


def _track(item: MaterializedFrame) -> MaterializedFrame:
    tracked = _materialized_in_scope.get()
    if tracked is not None:
        tracked.append(item)
    return item
