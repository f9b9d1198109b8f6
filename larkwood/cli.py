"""The command line: run a job on files, a named query on tables, or a streaming job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larkwood.jobs import cover, music, music_dump
from larkwood.plans import (
    artists,
    baselines,
    cells,
    classifier,
    listening,
    recommender,
    text_lines,
)
from larkwood.plans.shared import read_aliases
from larkwood.session import start_session
from larkwood.sources.literals import create_dataframe
from larkwood.sources.stored import save_table
from larkwood.sources.tables import read_table
from larkwood.streaming.cells import CellScoringStream
from larkwood.streaming.corrections import CorrectionStream
from larkwood.streaming.feed import Feed, await_queries
from larkwood.streaming.play_files import PlayFileStream
from larkwood.streaming.submissions import DailyPlayStream, PlayCountStream

_DUMP_INPUTS = ("plays", "artists", "aliases")

# Maps each command to its job and the input path arguments that precede the output directory.
_JOBS = {
    "load-dump": (music_dump.load_dump, _DUMP_INPUTS),
    "spot-check": (music.spot_check_from_files, _DUMP_INPUTS),
    "tune-recommender": (music.tune_from_files, ("plays", "aliases")),
    "recommend": (music.recommend_from_files, _DUMP_INPUTS),
    "publish": (music.publish_from_files, _DUMP_INPUTS),
    "load-cells": (cover.load_cells, ("cells",)),
    "infer-cells": (cover.load_inferred_cells, ("cells",)),
    "first-tree": (cover.assess_first_tree, ("cells",)),
    "tune-categories": (cover.tune_on_categories, ("cells",)),
    "classify": (cover.classify_from_file, ("cells",)),
    "release": (cover.release_from_file, ("cells", "survey")),
}

# CLI options for the jobs and queries that accept a parameter of the same name.
_OPTIONS = {
    "users": {"type": int, "nargs": "+", "help": "ids of the users to serve"},
    "strict": {
        "action": "store_true",
        "help": "fail on a malformed line instead of skipping it",
    },
    "recall": {
        "type": float,
        "help": "find only about this share of the best artists, faster",
    },
}

_STREAMS = {
    "follow-play-files": PlayFileStream,
    "follow-play-counts": PlayCountStream,
    "follow-daily-plays": DailyPlayStream,
    "follow-corrections": CorrectionStream,
    "follow-cells": CellScoringStream,
}

# Static inputs a streaming job may need, as (help text, function that loads the input from a path).
_STATIC_INPUTS = {
    "aliases": ("folder that holds artist_aliases.parquet", read_aliases),
    "plays": (
        "folder that holds plays.parquet",
        lambda spark, path: read_table(spark, path, "plays"),
    ),
    "model_path": ("folder of a stored model", lambda _, path: path),
}

_MAX_DISPLAY_ROWS = 50


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in `larkwood.plans`, keyed by name."""
    return {
        name: function
        for module in (
            text_lines,
            artists,
            listening,
            baselines,
            recommender,
            cells,
            classifier,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = argparse.ArgumentParser(prog="larkwood", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, inputs) in _JOBS.items():
        _configure_job_parser(
            subparsers.add_parser(name, help=_get_docstring_summary(job)), job, inputs
        )
    for name, stream_cls in _STREAMS.items():
        _configure_stream_parser(
            subparsers.add_parser(name, help=_get_docstring_summary(stream_cls)),
            stream_cls,
        )
    _configure_query_parser(
        subparsers.add_parser("query", help="Run a named query on Parquet tables.")
    )

    args = parser.parse_args(argv)
    args.run(start_session(f"larkwood {args.command}"), args).show(_MAX_DISPLAY_ROWS)


def _get_docstring_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _accepts_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _get_provided_options(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    options = {name: getattr(args, name, None) for name in _OPTIONS}
    if options["users"]:
        options["users"] = create_dataframe(spark, zip(options["users"]), "user_id int")
    return {name: value for name, value in options.items() if value is not None}


def _configure_job_parser(
    parser: argparse.ArgumentParser, job: Callable, inputs: Sequence[str]
) -> None:
    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        paths = [getattr(args, name) for name in (*inputs, "output")]
        return job(spark, *paths, **_get_provided_options(spark, args))

    parser.description = inspect.getdoc(job)
    for name in inputs:
        parser.add_argument(name, help=f"file, or folder of files, with the {name}")
    parser.add_argument("output", help="folder for the job's tables")
    for name, option_kwargs in _OPTIONS.items():
        if _accepts_parameter(job, name):
            parser.add_argument(f"--{name}", default=None, **option_kwargs)
    parser.set_defaults(run=run)


def _configure_stream_parser(parser: argparse.ArgumentParser, stream_cls: type) -> None:
    required_inputs = {
        name: spec
        for name, spec in _STATIC_INPUTS.items()
        if _accepts_parameter(stream_cls, name)
    }

    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        static_inputs = {
            name: load(spark, getattr(args, name))
            for name, (_, load) in required_inputs.items()
        }
        job = stream_cls(spark, args.output, **static_inputs)
        await_queries(job.start(Feed(args.landing, interval=args.interval)))
        return job.read()

    parser.description = inspect.getdoc(stream_cls)
    parser.add_argument("landing", help="folder in which new files land")
    for name, (help_text, _) in required_inputs.items():
        parser.add_argument(name, help=help_text)
    parser.add_argument("output", help="folder for the job's tables and checkpoint")
    parser.add_argument(
        "--interval", help="keep running at this pace, such as '1 minute'"
    )
    parser.set_defaults(run=run)


def _configure_query_parser(parser: argparse.ArgumentParser) -> None:
    queries = get_query_registry()

    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        query = partial(queries[args.name], **_get_provided_options(spark, args))
        if args.recall is not None and not _accepts_parameter(query.func, "recall"):
            parser.error(f"{args.name} takes no --recall")
        if not args.output:
            return query(spark, args.tables)
        output_kwargs = (
            {"output": f"{args.output}/stored"}
            if _accepts_parameter(query, "output")
            else {}
        )
        return save_table(
            query(spark, args.tables, **output_kwargs), args.output, args.format
        )

    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}: {_get_docstring_summary(query)}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument("tables", help="folder that holds <table>.parquet")
    parser.add_argument(
        "--output",
        help="store the whole result here; a query's own tables and progress go to stored/ within",
    )
    parser.add_argument("--recall", **_OPTIONS["recall"])
    parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    parser.set_defaults(run=run)
