"""Turn point-of-sale receipt logs into product segments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from shelfspark import schemas
from shelfspark.plans import stages
from shelfspark.plans.audit import audit_logs
from shelfspark.plans.full_run import STAGES, PipelineRun
from shelfspark.plans.incremental import FeatureStore, ItemStore
from shelfspark.plans.recommendations import write_action_plan, profile_sales
from shelfspark.plans.scoring import score_products
from shelfspark.queries import (
    cleaning,
    clustering,
    lines,
    logs,
    merchandising,
    products,
    stored_segments,
    streams,
)
from shelfspark.session import create_session
from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.exports import FORMATS, OutputFolder, read_input
from shelfspark.sources.live_tables import LiveFolder
from shelfspark.sources.logs import read_all_files, read_logs, stream_logs
from shelfspark.sources.tables import read_parquet, stream_parquet
from shelfspark.streaming import line_jobs, log_jobs

log = logging.getLogger("shelfspark")

Command = Callable[[SparkSession, argparse.Namespace], None]

_QUERY_MODULES = (
    logs,
    cleaning,
    lines,
    products,
    clustering,
    stored_segments,
    merchandising,
    streams,
)
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Input schema and optional columns for each stage.
_STAGE_INPUTS = {
    "clean": (schemas.TEXT_LINES, schemas.PROVENANCE_COLUMNS),
    "features": (schemas.EXPORTED_LINES, schemas.PROVENANCE_COLUMNS),
    "cluster": (schemas.PRODUCTS, ()),
    "report": (schemas.CLUSTERED_PRODUCTS, ("segment_group",)),
}

_STAGE_FUNCTIONS = {
    "parse": stages.parse,
    "clean": stages.clean,
    "features": stages.build_features,
    "cluster": stages.cluster,
    "report": stages.report,
}

# Job class and source schema for each streaming job.
_STREAMS = {
    "parse": (log_jobs.ParseLogs, schemas.LOG_FILES),
    "uploads": (log_jobs.FollowUploads, schemas.LOG_UPLOADS),
    "segments": (log_jobs.SegmentLogs, schemas.LOG_FILES),
    "clean": (line_jobs.CleanLines, schemas.TEXT_LINES),
    "features": (line_jobs.ProductFeatures, schemas.LINES),
    "assignments": (line_jobs.AssignSegments, schemas.LINES),
    "daily-sales": (line_jobs.DailySegmentSales, schemas.LINES),
}
_STREAMS_REQUIRING_SEGMENTS = ("assignments", "daily-sales")


def _build_settings(args: argparse.Namespace) -> Settings:
    values = {field.name: getattr(args, field.name) for field in fields(Settings)}
    return Settings(**{**values, "features": tuple(args.features)})


def _get_output_folder(spark: SparkSession, args: argparse.Namespace) -> OutputFolder:
    return OutputFolder(spark, args.output, args.format)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all five stages, from logs to chart tables."""
    run = PipelineRun(args.logs, _get_output_folder(spark, args), _build_settings(args))
    if args.resume:
        run.resume(args.stop_after)
    else:
        run.start(args.stop_after)


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    input_df = (
        read_input(spark, args.input, *_STAGE_INPUTS[args.command])
        if args.input
        else None
    )
    PipelineRun(
        args.logs, _get_output_folder(spark, args), _build_settings(args)
    ).run_stage(args.command, input_df)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report ignored, missing and duplicate logs, and data lost during parsing."""
    audit_logs(
        read_all_files(spark, args.logs),
        _get_output_folder(spark, args),
        _build_settings(args),
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Assign products to the segments of an earlier run, without refitting the model."""
    products_df = read_input(spark, args.input, schemas.PRODUCTS)
    score_products(
        products_df,
        OutputFolder(spark, args.model),
        _get_output_folder(spark, args),
        _build_settings(args),
    )


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a per-product action plan for stock, shelving, promotion, bundling and delisting."""
    sales_df = read_input(spark, args.input, *_STAGE_INPUTS["features"])
    clustered_df = read_input(spark, args.segments, schemas.CLUSTERED_PRODUCTS)
    lead_times_df = read_input(spark, args.lead_times, schemas.LEAD_TIMES)
    write_action_plan(
        sales_df, clustered_df, lead_times_df, _get_output_folder(spark, args)
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile existing cluster labels against other sales data, given as a CSV of clean lines."""
    labels_df = read_input(spark, args.segments, schemas.LABELS)
    profile_sales(args.input, labels_df, _get_output_folder(spark, args))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialise the item or feature store from logs, or incrementally merge uploads into it."""
    folder = LiveFolder(spark, args.output)
    store = (
        ItemStore(folder)
        if args.table == "items"
        else FeatureStore(folder, _build_settings(args))
    )
    if args.logs:
        store.load(read_logs(spark, args.logs))
    else:
        store.merge(read_parquet(spark, args.uploads, schemas.LOG_UPLOADS))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates stored tables as files arrive."""
    job_class, schema = _STREAMS[args.job]
    options = {"root": args.output, "settings": _build_settings(args)}
    if args.job in _STREAMS_REQUIRING_SEGMENTS:
        if not args.segments:
            raise ValueError(f"The {args.job} job needs --segments.")
        options["clustered"] = read_input(
            spark, args.segments, schemas.CLUSTERED_PRODUCTS
        )
    if schema is schemas.LOG_FILES:
        source_df = stream_logs(spark, args.input, args.files_per_batch)
    else:
        source_df = stream_parquet(spark, args.input, schema, args.files_per_batch)
    job_class(spark, **options).start(source_df, args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query over a folder of Parquet tables and write its result."""
    query = QUERIES[args.name]
    output = _get_output_folder(spark, args)
    options = {
        "output_dir": args.output,
        "settings": _build_settings(args),
        "year": args.year,
    }
    supported_params = options.keys() & inspect.signature(query).parameters.keys()
    result_df = query(
        spark, args.data, **{name: options[name] for name in supported_params}
    )
    log.info("Wrote %s", output.write("result", result_df))


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parser.add_argument(
        "--format", choices=FORMATS, default="csv", help="of batch output"
    )
    group = parser.add_argument_group("analysis settings")
    for field in fields(Settings):
        flag = f"--{field.name.replace('_', '-')}"
        default = getattr(DEFAULTS, field.name)
        if isinstance(default, bool):
            arg_options = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, tuple):
            arg_options = {"nargs": "+", "metavar": "COLUMN"}
        else:
            arg_options = {"type": type(default), "metavar": "VALUE"}
        group.add_argument(
            flag, default=default, help="default: %(default)s", **arg_options
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    common_parser = _build_common_parser()

    def add_command(
        name: str, action: Command, doc_source: object = None
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(doc_source or action).splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=summary
        )
        subparser.set_defaults(action=action, logs=None, input=None)
        return subparser

    logs_help = "folder of log files, or a .parquet table of them"
    run_parser = add_command("run", _run)
    run_parser.add_argument("--logs", required=True, help=logs_help)
    run_parser.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    run_parser.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])

    for name, function in _STAGE_FUNCTIONS.items():
        stage_parser = add_command(name, _stage, function)
        if name in _STAGE_INPUTS:
            stage_parser.add_argument(
                "--input", help="CSV or .parquet; default: the stage before's table"
            )
        else:
            stage_parser.add_argument("--logs", required=True, help=logs_help)

    add_command("audit", _audit).add_argument("--logs", required=True, help=logs_help)

    score_parser = add_command("score", _score)
    score_parser.add_argument(
        "--model", required=True, help="output folder of an earlier cluster stage"
    )
    score_parser.add_argument(
        "--input", required=True, help="product table, as CSV or .parquet"
    )

    plan_parser = add_command("plan", _plan)
    plan_parser.add_argument(
        "--input", required=True, help="clean lines, as CSV or .parquet"
    )
    plan_parser.add_argument("--segments", required=True, help="clustered products")
    plan_parser.add_argument(
        "--lead-times", required=True, help="delivery times quoted by suppliers"
    )

    profile_parser = add_command("profile", _profile)
    profile_parser.add_argument("--input", required=True, help="clean lines, as CSV")
    profile_parser.add_argument(
        "--segments", required=True, help="product codes with their cluster"
    )

    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument("table", choices=("items", "features"))
    source_group = merge_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--logs", help=f"{logs_help}, for the first load")
    source_group.add_argument("--uploads", help="Parquet table of uploads")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--input", required=True, help="folder where logs or Parquet files arrive"
    )
    stream_parser.add_argument(
        "--segments", help="clustered products, for assignments and daily-sales"
    )
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; default: catch up, then stop"
    )
    stream_parser.add_argument("--files-per-batch", type=int, metavar="N")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    query_parser.add_argument("--data", required=True, help="folder of Parquet tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(create_session(), args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
