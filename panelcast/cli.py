"""Command-line interface for the jobs and predefined queries."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs import correct, full_run, merge, predict, prepare, train
from panelcast.models.settings import DEFAULT_TRIALS
from panelcast.plans.duplicates import Fallback
from panelcast.plans.histories import GradeFill
from panelcast.plans.merging import REPAIR_YEAR
from panelcast.queries import (
    baselines,
    cleaning,
    corrections,
    features,
    files,
    forecasts,
    histories,
    merging,
    reports,
    streams,
)
from panelcast.queries.inputs import Study
from panelcast.schema import YearRange
from panelcast.session import build_session
from panelcast.sources.releases import FILE_FORMATS, Release, publish
from panelcast.sources.tables import is_table_path, read_with_schema, stream_with_schema
from panelcast.streaming.workbooks import land_new_files, land_workbooks, watch_tree

QUERIES = {
    name: query
    for module in (
        files,
        merging,
        cleaning,
        histories,
        features,
        baselines,
        forecasts,
        reports,
        corrections,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_RAW_HELP = "a folder tree of <year>_attendance_data.xlsx files, or a .parquet table that packs one"
_TABLES_HELP = "the output folder of prepare"
_OUT_HELP = "the folder to publish in"


def _read_excluded_years(spark: SparkSession, given: Namespace) -> DataFrame | None:
    return (
        read_with_schema(spark, given.exclude, "excluded_years")
        if given.exclude
        else None
    )


def _ingest(spark: SparkSession, given: Namespace) -> Release:
    """Load raw workbooks into one typed table without cleaning them."""
    return merge.ingest_workbooks(spark, given.raw, given.out)


def _land(spark: SparkSession, given: Namespace) -> Release:
    """Incrementally load new workbooks and track the processed files in a ledger."""
    if is_table_path(given.raw):
        land_workbooks(
            stream_with_schema(spark, given.raw, "workbooks"), given.out, given.every
        ).awaitTermination()
    elif given.every:
        watch_tree(spark, given.raw, given.out, given.every).awaitTermination()
    else:
        land_new_files(spark, given.raw, given.out)
    return Release(spark, given.out)


def _merge(spark: SparkSession, given: Namespace) -> Release:
    """Merge raw workbooks into one table of records."""
    exclusions = spark.read.parquet(given.exclude) if given.exclude else None
    return merge.merge_workbooks(
        spark,
        given.raw,
        given.out,
        exclusions,
        given.repair_year,
        given.fallback,
        given.format,
    )


def _prepare(spark: SparkSession, given: Namespace) -> Release:
    """Clean merged records into the long, wide and short tables."""
    options = {
        "exclusions": _read_excluded_years(spark, given),
        "file_format": given.format,
        "grade_fill": given.grade_fill,
    }
    if Release(spark, given.merged).number:
        return prepare.prepare_merged(
            spark, given.merged, given.out, given.years, **options
        )
    if given.years is None:
        raise SystemExit(
            f"{given.merged} holds no output of merge; to read it as CSV, give --years"
        )
    return prepare.prepare_csv(spark, given.merged, given.years, given.out, **options)


def _train(spark: SparkSession, given: Namespace) -> Release:
    """Fit, evaluate and save the model."""
    return train.train(
        spark, given.tables, given.out, given.settings, given.tune, given.trials
    )


def _predict(spark: SparkSession, given: Namespace) -> Release:
    """Publish predictions and alerts."""
    return predict.predict(spark, given.model, given.tables, given.out)


def _run(spark: SparkSession, given: Namespace) -> Release:
    """Merge, prepare, train and predict, skipping jobs that are up to date."""
    return full_run.run_all(
        spark, given.raw, given.out, given.settings, given.tune, given.trials
    )


def _store(spark: SparkSession, given: Namespace) -> Release:
    """Store enrolment records and their clean panel, ready for corrections."""
    records = read_with_schema(spark, given.records, "enrolments")
    return correct.store_panel(
        records, given.years, given.out, _read_excluded_years(spark, given)
    )


def _correct(spark: SparkSession, given: Namespace) -> Release:
    """Merge corrections into stored records and refresh the panel for the affected students."""
    return correct.refresh_panel(
        read_with_schema(spark, given.changes, "resubmissions"), given.store
    )


def _compact(spark: SparkSession, given: Namespace) -> Release:
    """Compact upserts and appends into the affected partitions so that other tools can read the folders."""
    with publish(spark, given.folder, carry_over=True) as out:
        for name in out.names:
            out.compact(name)
    return out


def _query(spark: SparkSession, given: Namespace) -> Release:
    """Publish the result of a predefined query."""
    query = QUERIES[given.name]
    settings = given.settings and train.read_settings(spark, given.settings)
    options = {"years": given.years, "settings": settings, "trials": given.trials}
    if overrides := {
        name: value for name, value in options.items() if value is not None
    }:
        if "study" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{given.name} covers all years and fits no model, so it takes no --{min(overrides)}"
            )
        query = partial(query, study=Study(**overrides))
    with publish(spark, given.out, carry_over=True) as out:
        out.write(given.name, query(spark, given.data), file_format=given.format)
    return out


def _year_range(text: str) -> YearRange:
    try:
        first, last = map(int, text.split("-"))
        return YearRange(first, last)
    except ValueError:
        raise ArgumentTypeError(
            f"{text!r} is not a range of years such as 2019-2024"
        ) from None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="panelcast",
        description="Clean attendance records and forecast next year's rates.",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str,
        action: Callable[[SparkSession, Namespace], Release],
        **path_args: str,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name, help_text in path_args.items():
            subparser.add_argument(arg_name, help=help_text)

    def add_option(
        flag: str, commands: Sequence[str], help_text: str, **kwargs: object
    ) -> None:
        for name in commands:
            subparsers.choices[name].add_argument(flag, help=help_text, **kwargs)

    add_command("run", _run, raw=_RAW_HELP, out=_OUT_HELP)
    add_command("merge", _merge, raw=_RAW_HELP, out=_OUT_HELP)
    add_command(
        "prepare",
        _prepare,
        merged="the output folder of merge, or a stacked CSV file",
        out=_OUT_HELP,
    )
    add_command("train", _train, tables=_TABLES_HELP, out=_OUT_HELP)
    add_command(
        "predict",
        _predict,
        model="the output folder of train",
        tables=_TABLES_HELP,
        out=_OUT_HELP,
    )
    add_command("ingest", _ingest, raw=_RAW_HELP, out=_OUT_HELP)
    add_command("land", _land, raw=_RAW_HELP, out=_OUT_HELP)
    add_command(
        "store", _store, records="a Parquet table of enrolment records", out=_OUT_HELP
    )
    add_command(
        "correct",
        _correct,
        changes="a Parquet table of resubmissions",
        store="the output folder of store",
    )
    add_command("compact", _compact, folder="the output folder of any job")
    add_command("query", _query)

    add_option(
        "name", ["query"], "one of %(choices)s", choices=sorted(QUERIES), metavar="name"
    )
    add_option("data", ["query"], "a folder of input tables")
    add_option("out", ["query"], _OUT_HELP)
    add_option(
        "--format",
        ["merge", "prepare", "query"],
        "default %(default)s",
        choices=FILE_FORMATS,
        default="csv",
    )
    add_option(
        "--exclude",
        ["merge"],
        "a table of file_path and sheet_row to leave out",
        metavar="PARQUET",
    )
    add_option(
        "--repair-year",
        ["merge"],
        "the extract to repair (default %(default)s)",
        type=int,
        default=REPAIR_YEAR,
    )
    add_option(
        "--fallback",
        ["merge"],
        "who keeps their highest wrong grade",
        choices=get_args(Fallback),
        default="always",
    )
    add_option(
        "--years",
        ["prepare"],
        "required for a CSV file",
        type=_year_range,
        metavar="FIRST-LAST",
    )
    add_option(
        "--years",
        ["store"],
        "the school years to keep",
        type=_year_range,
        metavar="FIRST-LAST",
        required=True,
    )
    add_option(
        "--exclude",
        ["prepare", "store"],
        "a table of student-years to leave out",
        metavar="PARQUET",
    )
    add_option(
        "--grade-fill",
        ["prepare"],
        "how a missing grade is filled",
        choices=get_args(GradeFill),
        default="step",
    )
    add_option(
        "--settings",
        ["train", "run"],
        "model settings; the default is the full-size model",
        metavar="JSON",
    )
    add_option(
        "--tune",
        ["train", "run"],
        "search for better settings first",
        action="store_true",
    )
    add_option(
        "--trials",
        ["train", "run"],
        "settings to try (default %(default)s)",
        type=int,
        default=DEFAULT_TRIALS,
    )
    add_option(
        "--years",
        ["query"],
        "the years to cover (default 2019-2024)",
        type=_year_range,
        metavar="FIRST-LAST",
    )
    add_option(
        "--settings",
        ["query"],
        "model settings; the default is a small model",
        metavar="JSON",
    )
    add_option(
        "--trials",
        ["query"],
        f"settings that a search tries (default {Study.trials})",
        type=int,
    )
    add_option(
        "--every",
        ["land"],
        "keep running, and look for new files this often, such as '5 minutes'",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and print a JSON summary of its release: notes, table locations and tables needing compaction."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    release = args.action(build_session(), args)
    tables = {name: release.locations(name) for name in sorted(release.names)}
    to_compact = list(filter(release.has_upserts, tables))
    print(
        json.dumps(
            {"notes": release.notes, "tables": tables, "to_compact": to_compact},
            indent=2,
        )
    )
