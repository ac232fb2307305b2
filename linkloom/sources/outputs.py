"""Versioned job outputs with atomic publishing.

Every run writes into a new version folder and then publishes it by creating an empty marker file::

    <root>/v00000003-1f2e3d4c/ranking/part-...
    <root>/v00000003-1f2e3d4c/quarantine/part-...
    <root>/_published/v00000003-1f2e3d4c

Readers use the latest published version. A rerun therefore replaces the previous output, a failed
run leaves it untouched, and files are never overwritten while being read. An output supports only
one writer at a time.
"""

import json
import uuid
from collections.abc import Container, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.session import scoped_settings
from linkloom.sources.folders import (
    list_names,
    read_text_file,
    remove_owned_path,
    write_text_file,
)

PUBLISH_MARKER_DIR = "_published"
SCHEMA_FILE = "_schema.json"
# Concurrent writers keep one file open per snapshot, so tasks can skip sorting rows by snapshot.
SNAPSHOT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class Version:
    """The tables, text folders and metadata files written by one run."""

    spark: SparkSession
    number: int
    path: str

    @property
    def name(self) -> str:
        """The name shared by the version's folder and its publish marker."""
        return self.path.rpartition("/")[2]

    def folder(self, name: str) -> str:
        """Return the path of a dataset or file within this version."""
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Write a Parquet table with a schema file, so it can be read even when empty."""
        with scoped_settings(df.sparkSession, SNAPSHOT_WRITER_SETTINGS):
            df.write.partitionBy(*partition_by).parquet(self.folder(name))
        write_text_file(
            self.spark, f"{self.folder(name)}/{SCHEMA_FILE}", df.schema.json()
        )

    def schema(self, name: str) -> StructType:
        """Return the schema that a table was written with."""
        schema_json = read_text_file(self.spark, f"{self.folder(name)}/{SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json))

    def read(self, name: str) -> DataFrame:
        """Read a table written by `write`."""
        schema = self.schema(name)
        return (
            self.spark.read.schema(schema)
            .parquet(self.folder(name))
            .select(schema.names)
        )

    def write_json(self, name: str, content: dict) -> None:
        """Write metrics or parameters to a JSON file alongside the tables."""
        write_text_file(
            self.spark, self.folder(f"{name}.json"), json.dumps(content, indent=2)
        )

    def read_json(self, name: str) -> dict:
        """Read a JSON file written by `write_json`."""
        return json.loads(read_text_file(self.spark, self.folder(f"{name}.json")))


class Output:
    """A versioned output folder whose latest published version is the current one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_names: dict[int, str] = {}

    def versions(self) -> list[Version]:
        """List the published versions, oldest first."""
        return [
            Version(self.spark, int(name[1:].partition("-")[0]), f"{self.root}/{name}")
            for name in list_names(self.spark, f"{self.root}/{PUBLISH_MARKER_DIR}")
        ]

    def latest(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        versions = self.versions()
        return versions[-1] if versions else None

    def current(self) -> Version:
        """Return the latest published version, raising FileNotFoundError if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return version

    @contextmanager
    def publish(self, version_number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to. Publish it on success, or delete it on error."""
        if version_number is None:
            latest = self.latest()
            version_number = latest.number + 1 if latest else 0
        name = f"v{version_number:08d}-{uuid.uuid4().hex[:8]}"
        try:
            yield Version(self.spark, version_number, f"{self.root}/{name}")
        except Exception:
            remove_owned_path(self.spark, f"{self.root}/{name}")
            raise
        write_text_file(self.spark, f"{self.root}/{PUBLISH_MARKER_DIR}/{name}")
        self._own_names[version_number] = name

    def discard_own_versions(self, before: int, keep: Container[str] = ()) -> None:
        """Delete only versions this instance published that precede `before` and aren't in `keep`."""
        for version_number, name in list(self._own_names.items()):
            if version_number < before and name not in keep:
                del self._own_names[version_number]
                remove_owned_path(
                    self.spark, f"{self.root}/{PUBLISH_MARKER_DIR}/{name}"
                )
                remove_owned_path(self.spark, f"{self.root}/{name}")
