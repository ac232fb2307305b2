"""Command-line interface with one subcommand per batch or streaming job, built from its signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import (
    conversions,
    handover,
    models,
    restartable,
    tables,
    text_ranking,
    upserts,
)
from linkloom.jobs.publishing import job_output
from linkloom.queries.catalog import all_queries
from linkloom.session import build_session
from linkloom.sources.outputs import Output, Version
from linkloom.sources.tables import stream_folder
from linkloom.sources.text import read_lines
from linkloom.streaming import crawl, links, monitors

STREAMED_TABLES = {"edges": "link_edges", "changes": "link_changes"}


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> Version:
    """Run a predefined query on a directory of tables and write the `result` table."""
    with job_output(spark, output) as version:
        version.write("result", all_queries()[name](spark, data_dir))
    return version


def current(spark: SparkSession, output: str) -> Version:
    """Look up the directory of an output's current version."""
    return Output(spark, output).current()


JOBS = (
    text_ranking.rank_edge_list,
    text_ranking.clean_edge_list,
    text_ranking.build_graph_state,
    text_ranking.resume_ranking,
    text_ranking.export_ranking,
    handover.publish_ranking_run,
    handover.finish_ranking_run,
    handover.restore_ranking_run,
    handover.verify_ranking,
    tables.rank_edge_table,
    restartable.rank_restartably,
    tables.snapshot_pruning,
    tables.snapshot_ranks,
    tables.backfill_weekly_ranks,
    tables.index_backlinks,
    tables.encode_vertex_ids,
    tables.partition_graph,
    tables.sample_graph,
    conversions.extract_page_links,
    conversions.ingest_edge_list,
    conversions.validate_edge_list,
    conversions.export_edge_list,
    conversions.load_graph_state,
    conversions.audit_graph_state,
    conversions.save_graph_state,
    upserts.merge_link_changes,
    upserts.upsert_published_ranks,
    upserts.refresh_graph_state,
    models.learn_spam,
    models.learn_ranks,
    models.apply_spam_model,
    models.apply_rank_model,
    query,
    current,
)
STREAMS = (
    crawl.ingest_edges,
    crawl.track_dangling,
    links.track_links,
    links.refresh_ranks,
    monitors.track_churn,
    monitors.track_bursts,
    monitors.track_short_lived_links,
    monitors.alert_blocked_links,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Batch jobs print their published output path for use by downstream jobs."""
    kwargs = vars(build_parser().parse_args(argv))
    command = kwargs.pop("command")
    spark = SparkSession.getActiveSession() or build_session()
    for name, parameter in inspect.signature(command).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = spark
        elif _accepts_type(parameter, DataFrame) and kwargs[name] is not None:
            kwargs[name] = _read_input(
                spark, name, kwargs[name], streamed=command in STREAMS
            )
    result = command(**kwargs)
    if command in STREAMS:
        result.awaitTermination()
    elif result is not None:
        print(result.path)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Link analysis on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*JOBS, *STREAMS):
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_argument(subparser, command, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, command: Callable, parameter: inspect.Parameter
) -> None:
    name, help_parts, options = parameter.name, [], {}
    if _accepts_type(parameter, DataFrame):
        help_parts.append("text files" if name == "lines" else "Parquet files")
    elif name == "prune_rounds" and _accepts_type(parameter, type(None)):
        options["type"] = _number_or_all
        help_parts.append("a number, or 'all' to prune until no dead end is left")
    elif command is query and name == "name":
        options.update(choices=sorted(all_queries()), metavar=name)
        help_parts.append("one of %(choices)s")
    else:
        options["type"] = next(
            arg_type
            for arg_type in (int, float, str, bool)
            if _accepts_type(parameter, arg_type)
        )
    if options.get("type") is bool:
        options = {"action": "store_true"}
    if parameter.default is not parameter.empty:
        name, options["default"] = f"--{name.replace('_', '-')}", parameter.default
        help_parts.append("default: %(default)s")
    parser.add_argument(name, help="; ".join(help_parts), **options)


def _accepts_type(parameter: inspect.Parameter, arg_type: type) -> bool:
    return arg_type in (parameter.annotation, *get_args(parameter.annotation))


def _number_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def _read_input(spark: SparkSession, name: str, path: str, streamed: bool) -> DataFrame:
    if name == "lines":
        return crawl.stream_lines(spark, path) if streamed else read_lines(spark, path)
    if streamed and name in STREAMED_TABLES:
        return stream_folder(spark, path, STREAMED_TABLES[name])
    return spark.read.parquet(path)
