"""Publish a run's output folders together at fixed paths.

    <prefix>_total/ ...                          the active run's folders
    <prefix>_manifest.jsonl                      exists only while all of them are in place
    <prefix>_runs/v00000002-1f2e3d4c/total/ ...  complete archives of all other runs
    <prefix>_runs/_journal/00000003-<run>        the last entry identifies the run to publish

A run is committed by one journal entry, after all its files are written. It is then published by
a series of renames that can be resumed at any step: the previous manifest and folders are
archived, the new folders move to the fixed paths, and the new manifest is moved last.

Other runs' data is never deleted, so any run can be restored. Each folder has an owner marker with
its run id, and unmarked paths are never modified. Only one writer may use a prefix at a time, and
the file system must support atomic folder renames.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from linkloom.sources.folders import (
    is_file,
    list_names,
    make_folder,
    read_text_file,
    remove_owned_path,
    rename_path,
    write_text_file,
)
from linkloom.sources.outputs import Version

MANIFEST = "manifest.jsonl"
OWNER_NOTE = "_run"
CONTENTS_NOTE = "_contents.json"


class Delivery:
    """Manage the fixed output paths and run history for one prefix."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self._prefix = f"{prefix}_"
        self._journal = f"{prefix}_runs/_journal"

    def path(self, name: str) -> str:
        """Return the fixed path of a folder or the manifest."""
        return self._prefix + name

    def runs(self) -> list[str]:
        """List run ids in the order they were committed or restored."""
        return [
            entry.partition("-")[2] for entry in list_names(self.spark, self._journal)
        ]

    def check_names(self, names: Iterable[str]) -> None:
        """Raise FileExistsError if an output path exists but no run of this prefix owns it."""
        owners = self._owners()
        for name in (*names, MANIFEST):
            if name in owners and owners[name] is None:
                raise FileExistsError(
                    f"{self.path(name)} belongs to no run of this prefix"
                )

    @contextmanager
    def draft(self) -> Iterator[Version]:
        """Yield a staging version for a new run, deleting any uncommitted files on exit."""
        staging = Version(
            self.spark, len(self.runs()), self.path(f"draft-{uuid.uuid4().hex}")
        )
        try:
            yield staging
        finally:
            remove_owned_path(self.spark, staging.path)

    def commit(
        self, staging: Version, output_names: Mapping[str, str], manifest: list[dict]
    ) -> None:
        """Commit staged folders under their output names as a new run for `finish` to publish."""
        run = f"v{staging.number:08d}-{uuid.uuid4().hex[:8]}"
        bundle_dir = staging.folder("bundle")
        make_folder(self.spark, bundle_dir)
        for staged_name, name in output_names.items():
            write_text_file(
                self.spark, f"{staging.folder(staged_name)}/{OWNER_NOTE}", run
            )
            rename_path(self.spark, staging.folder(staged_name), f"{bundle_dir}/{name}")
        file_counts = {
            n: len(list_names(self.spark, f"{bundle_dir}/{n}"))
            for n in output_names.values()
        }
        write_text_file(
            self.spark,
            f"{bundle_dir}/{CONTENTS_NOTE}",
            json.dumps(file_counts | {MANIFEST: 1}),
        )
        lines = (json.dumps(entry | {"run": run}) + "\n" for entry in manifest)
        write_text_file(self.spark, f"{bundle_dir}/{MANIFEST}", "".join(lines))
        make_folder(self.spark, self._journal)
        rename_path(self.spark, bundle_dir, self._home(run))
        self._record(run)

    def restore(self, run: str) -> None:
        """Republish an archived run. If files are missing, raise without changing the active run."""
        if run not in self.runs():
            raise FileNotFoundError(
                f"{run} is not among the runs {sorted(set(self.runs()))}"
            )
        self._renames_for(run)
        self._record(run)
        self.finish()

    def finish(self) -> None:
        """Publish the journal's last run at the fixed paths, resuming any interrupted publish."""
        for run in self.runs()[-1:]:
            for source, target in self._renames_for(run):
                rename_path(self.spark, source, target)

    def _renames_for(self, run: str) -> list[tuple[str, str]]:
        """Validate that a run can be published and return its pending (source, target) renames."""
        owners = self._owners()
        if owners.get(MANIFEST) == run:
            return []
        contents_path = f"{self._home(run)}/{CONTENTS_NOTE}"
        if not is_file(self.spark, contents_path):
            raise FileNotFoundError(f"{self._home(run)} is no longer kept")
        file_counts = json.loads(read_text_file(self.spark, contents_path))
        self.check_names(file_counts)
        to_publish = {
            n: f"{self._home(run)}/{n}" for n in file_counts if owners.get(n) != run
        }
        for name, count in file_counts.items():
            if (
                len(list_names(self.spark, to_publish.get(name, self.path(name))))
                != count
            ):
                raise FileNotFoundError(f"{name} of {run} is no longer complete")
        to_archive = [
            name for name, owner in owners.items() if owner not in (None, run)
        ]
        to_archive.sort(key=lambda name: name != MANIFEST)
        return [
            *(
                (self.path(name), f"{self._home(owners[name])}/{name}")
                for name in to_archive
            ),
            *((source, self.path(name)) for name, source in to_publish.items()),
        ]

    def _owners(self) -> dict[str, str | None]:
        """Map each existing name under this prefix to its run, or None if no known run owns it."""
        parent, slash, stem = self._prefix.rpartition("/")
        siblings = list_names(self.spark, parent + slash or ".")
        runs = set(self.runs())
        names = (
            sibling.removeprefix(stem)
            for sibling in siblings
            if sibling.startswith(stem)
        )
        return {
            name: run if (run := self._claimed_by(name)) in runs else None
            for name in names
        }

    def _claimed_by(self, name: str) -> str | None:
        marker_path = (
            self.path(name) if name == MANIFEST else f"{self.path(name)}/{OWNER_NOTE}"
        )
        if not is_file(self.spark, marker_path):
            return None
        try:
            first_line = read_text_file(self.spark, marker_path).partition("\n")[0]
            return (
                str(json.loads(first_line)["run"]) if name == MANIFEST else first_line
            )
        except (ValueError, LookupError, TypeError):
            return None

    def _home(self, run: str) -> str:
        return self.path(f"runs/{run}")

    def _record(self, run: str) -> None:
        entries = list_names(self.spark, self._journal)
        sequence_number = int(entries[-1].partition("-")[0]) + 1 if entries else 0
        write_text_file(self.spark, f"{self._journal}/{sequence_number:08d}-{run}")
