"""Run a KPI or segmentation job from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight import plans, streaming
from tillsight.session import build_session
from tillsight.settings import KpiSettings, SegmentSettings
from tillsight.sources.loads import build_load_windows
from tillsight.sources.tables import Sources

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}


def _parse_datetime(text: str) -> datetime:
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


def _add_source_options(options: argparse.ArgumentParser) -> None:
    add = options.add_argument
    add("sales", help="folder, or catalog database, of all tables not placed otherwise")
    add(
        "--master-data",
        dest="master",
        help="place of the calendar, store and item tables",
    )
    add("--segmentation", help="place of the kpi_export and start_centres tables")
    add(
        "--export-files", help="CSV file, folder or glob to read in place of kpi_export"
    )
    add(
        "--export-records",
        help="typed table of a load or intake, in place of kpi_export",
    )
    add(
        "--tables",
        type=json.loads,
        help="JSON map from a table to its own path or full name",
    )
    add(
        "--column-names",
        type=json.loads,
        help="JSON map from table.column to the source's name",
    )
    add(
        "--in-catalog",
        action="store_true",
        help="the places are databases, not folders",
    )
    add("--max-batch-bytes", type=int, help="largest micro-batch of a stream")


def _add_kpi_options(options: argparse.ArgumentParser) -> None:
    add = options.add_argument
    add("--start-date", type=date.fromisoformat, help="first day of sales that counts")
    add("--end-date", type=date.fromisoformat, help="last day of sales that counts")
    add(
        "--run-time",
        type=_parse_datetime,
        help="the moment that periods count back from, or 'now'",
    )
    add("--excluded-items", type=int, nargs="*", help="ids of items that are no goods")
    add(
        "--ignore-case", action="store_true", help="compare text without regard to case"
    )


def _add_segment_options(options: argparse.ArgumentParser) -> None:
    add = options.add_argument
    add("--features", nargs="+", help="the KPI columns to segment on")
    add("--k", type=int, help="number of segments")
    add("--seed", type=int, help="seed of the fit and of samples")
    add("--max-k", type=int, help="end of the elbow curve")
    add(
        "--model-dir",
        help="output folder of an earlier fit, to use in place of start_centres",
    )


def _add_load_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--cuts", type=_parse_datetime, nargs="+", help="the times at which loads end"
    )


def _add_run_times_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--run-times", type=_parse_datetime, nargs="+", help="runs to make, or 'now'"
    )


def _add_redo_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--redo", type=date.fromisoformat, nargs="+", help="month ends to redo"
    )


def _add_output_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--output-dir", help="folder for the job's tables and checkpoints"
    )


# Maps each job parameter to the function that registers its CLI options.
_OPTIONS = {
    "sources": _add_source_options,
    "kpi": _add_kpi_options,
    "segments": _add_segment_options,
    "loads": _add_load_options,
    "run_times": _add_run_times_option,
    "redo": _add_redo_option,
    "output_dir": _add_output_option,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options use the job's defaults."""
    parser = argparse.ArgumentParser(prog="tillsight", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                _OPTIONS[parameter.name](job_parser)
            elif isinstance(default := parameter.default, int | float):
                flag = "--" + parameter.name.replace("_", "-")
                job_parser.add_argument(
                    flag, type=type(default), help=f"default: {default}"
                )
        job_parser.add_argument(
            "--save", help="new Parquet folder for the result; else it is shown"
        )
    return parser


def run(spark: SparkSession, args: dict) -> DataFrame:
    """Run the job specified by the parsed CLI arguments."""

    def build_settings(cls: type):
        values = {
            field.name: args[field.name] for field in fields(cls) if field.name in args
        }
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in values.items()}
        )

    job_kwargs = args | {
        "sources": build_settings(Sources),
        "kpi": build_settings(KpiSettings),
        "segments": build_settings(SegmentSettings),
    }
    if "cuts" in args:
        job_kwargs["loads"] = build_load_windows(*args["cuts"], with_rest=False)
    job = JOBS[args["job"]]
    parameters = inspect.signature(job).parameters
    return job(
        spark,
        **{name: value for name, value in job_kwargs.items() if name in parameters},
    )


def round_for_display(df: DataFrame, decimals: int = 3) -> DataFrame:
    """Round double columns for display. Saved tables keep full precision."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: F.round(name, decimals) for name in double_cols})


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    result_df = run(SparkSession.getActiveSession() or build_session(), args)
    if "save" in args:
        result_df.write.parquet(args["save"])
    else:
        round_for_display(result_df).show(100, truncate=40)
