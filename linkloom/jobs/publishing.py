"""Shared helpers for publishing job output and quarantining rejected rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans.scratch import scratch_scope
from linkloom.sources.outputs import Output, Version
from linkloom.sources.text import ValidationSplit

QUARANTINE = "quarantine"


@contextmanager
def job_output(spark: SparkSession, output: str) -> Iterator[Version]:
    """Yield a new output version and publish it on success. Scratch data is always cleaned up."""
    with scratch_scope(), Output(spark, output).publish() as version:
        yield version


def admit(split: ValidationSplit, version: Version) -> DataFrame:
    """Quarantine the rejected rows and return the accepted ones."""
    version.write(QUARANTINE, split.rejected)
    return split.accepted
