"""Clean, forecast and score the daily cash demand of a fleet of cash machines.

Inputs may be CSV files, Parquet files, or the output of another command.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillcast.functions.calendar import DEFAULT_WEEKEND
from tillcast.logs import log
from tillcast.models.catalog import BASELINES, SES
from tillcast.operators.evaluation import Grid
from tillcast.operators.standardize import (
    MissingColumnsError,
    normalize_headers,
    parse_dates,
)
from tillcast.plans import cash, cleaning, ingest, prediction, scoring, training
from tillcast.queries.catalog import all_queries
from tillcast.session import build_session
from tillcast.sources.deliveries import sound_records
from tillcast.sources.exports import HeaderMismatchError
from tillcast.sources.files import ColumnTypeError, read_table, write_table
from tillcast.sources.inbox import inbox_records
from tillcast.sources.model_store import load_model, load_models
from tillcast.streaming import intake, models, runner, serving, totals
from tillcast.streaming.cash import track_cash

_FEED_STREAMS = {
    "distinct-reports": intake.drop_resends,
    "daily-totals": totals.daily_totals,
    "spells": totals.reporting_spells,
    "baselines": models.baseline_models,
    "smoothing": models.smoothing_models,
    "features": models.next_day_features,
}
# The streams with a second input, and what --with names for each.
_TWO_INPUT_STREAMS = {
    "region-totals": "the register",
    "serve": "a smoothing model",
    "errors": "the forecasts' inbox",
}
_INPUT_SCHEMAS = {
    "loads": {
        "seq": "bigint",
        "atm_id": "string",
        "load_dt": "date",
        "loaded_kwd": "double",
    },
    "cassettes": {"atm_id": "string", "capacity_kwd": "double", "recycles": "boolean"},
    "register": {"atm_id": "string", "decommissioned_date": "date"},
}
_USER_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    HeaderMismatchError,
    MissingColumnsError,
    ColumnTypeError,
    cleaning.EmptyPanelError,
)


def _apply_day_format(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    return (
        parse_dates(normalize_headers(rows), times=(), day_format=args.day_format)
        if args.day_format
        else rows
    )


def _read(spark: SparkSession, args: argparse.Namespace, option: str) -> DataFrame:
    """The input that an option names. Its overlong records go beside the command's output, if it has one."""
    if option in _INPUT_SCHEMAS:
        return read_table(
            spark, getattr(args, option), _INPUT_SCHEMAS[option], raw_text=False
        )
    output = getattr(args, "output", None) or getattr(args, "out_clean", None)
    quarantine = output and f"{output.rstrip('/')}_overlong_{option}"
    return _apply_day_format(
        read_table(spark, getattr(args, option), quarantine=quarantine), args
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder's new CSV files into a typed table, quarantining what cannot be used."""
    ingest.ingest(spark, args.inbox, args.output)


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write what the cleaner would make of each column of a folder's CSV files, and warn of ignored ones."""
    write_table(ingest.profile_inbox(spark, args.inbox), args.output)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the clean daily panel and, if asked, the feature matrix."""
    if args.mixed_headers:
        feed = _apply_day_format(
            sound_records(ingest.audit_records(inbox_records(spark, args.input))), args
        )
    else:
        feed = _read(spark, args, "input")
    options = {"file_format": args.format, "run_id": args.run_id, "allow_empty": False}
    if args.out_features:
        options |= {"weekend": args.weekend, "impute": not args.no_impute}
        cleaning.clean_and_featurize(feed, args.out_clean, args.out_features, **options)
    else:
        cleaning.clean(feed, args.out_clean, **options)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write panel, features and the three models, or with --model just that model."""
    feed = _read(spark, args, "input")
    if args.model:
        training.train_models(
            feed,
            f"{args.output}/models",
            [BASELINES[args.model]],
            args.format,
            args.run_id,
        )
    else:
        training.run_training(
            feed,
            args.output,
            args.weekend,
            args.on_clean_panel,
            args.format,
            args.run_id,
        )


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer requests with the saved models, and publish the smoothing model's answer as final."""
    if not args.model:
        saved = load_models(spark, args.models)
    else:
        path = (
            args.models
            if args.models.endswith((".csv", ".parquet"))
            else f"{args.models}/{args.model}"
        )
        saved = {args.model: load_model(spark, path, BASELINES[args.model])}
    requests = _read(spark, args, "requests")
    prediction.run_prediction(requests, saved, args.output, run_id=args.run_id)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish written forecasts with just the four forecast columns."""
    prediction.publish(spark, args.forecasts, args.output, args.run_id)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score forecasts against actuals."""
    actuals = _read(spark, args, "actuals")
    forecasts = _read(spark, args, "forecasts")
    scoring.score_forecasts(actuals, {"given": forecasts}, args.grid).drop(
        "model"
    ).show(truncate=False)


def _cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, predict and score in one restartable run."""
    inputs = (_read(spark, args, option) for option in ("input", "requests", "actuals"))
    scoring.run_cycle(*inputs, args.output, args.run_id).show(truncate=False)


def _stockouts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the days on which machines ran empty as stockouts, and all others as a history to train on."""
    inputs = (_read(spark, args, option) for option in ("input", "loads", "cassettes"))
    write_table(
        cash.separate_stockouts(*inputs, f"{args.output}/history"),
        f"{args.output}/stockouts",
    )


def _net_cash(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the cash needed on each requested day, net of recycled deposits."""
    inputs = (
        _read(spark, args, option) for option in ("input", "requests", "cassettes")
    )
    cash.forecast_net_cash(*inputs, f"{args.output}/model", f"{args.output}/needs")


def _refills(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a schedule of refill days and loads."""
    inputs = (
        _read(spark, args, option)
        for option in ("input", "loads", "cassettes", "register")
    )
    cash.schedule_refills(*inputs, args.first_day, args.output, args.days)


def _run_streaming_job(
    spark: SparkSession,
    args: argparse.Namespace,
    job: DataStreamWriter,
    *chores: Callable[[], None],
) -> None:
    if args.every:
        runner.run(spark, job.trigger(processingTime=args.every), *chores)
    else:
        runner.catch_up(spark, job, *chores)


def _cash_positions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep each machine's cash and its days until empty current, from reports and refills arriving as Parquet."""
    feed = runner.watch(spark, args.inbox, runner.FEED_SCHEMA)
    loads = runner.watch(spark, args.loads_inbox, runner.LOADS_SCHEMA)
    cassettes = _read(spark, args, "cassettes")
    levels = load_model(spark, args.smoothing_model, SES)
    _run_streaming_job(
        spark, args, track_cash(feed, loads, cassettes, levels, args.output)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep tables current from the files arriving in a folder: CSV for the job 'files', else Parquet."""
    chores = []
    if args.job == "files":
        files = intake.FileIntake(spark, args.inbox, args.output)
        job, chores = files.stream(), [files.sweep]
    elif args.job == "serve":
        requests = runner.watch(spark, args.inbox, runner.REQUESTS_SCHEMA)
        job = serving.serve_requests(
            requests, load_model(spark, args.second, SES), args.output
        )
    elif args.job == "errors":
        actuals = runner.watch(spark, args.inbox, runner.ACTUALS_SCHEMA)
        job = serving.monitor_error(
            actuals,
            runner.watch(spark, args.second, runner.SUBMISSIONS_SCHEMA),
            args.output,
        )
    elif args.job == "region-totals":
        feed = runner.watch(spark, args.inbox, runner.FEED_SCHEMA)
        job = totals.region_sliding_totals(
            feed, read_table(spark, args.second, raw_text=False), args.output
        )
    else:
        job = _FEED_STREAMS[args.job](
            runner.watch(spark, args.inbox, runner.FEED_SCHEMA), args.output
        )
    _run_streaming_job(spark, args, job, *chores)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder, and show or write its result."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        write_table(result, args.output, args.format)
    else:
        result.show(truncate=False)


def _weekend(text: str) -> Sequence[int]:
    try:
        return [int(part) for part in text.split(",") if part.strip()]
    except ValueError:
        log.warning(
            "--weekend %r is not a list of day numbers; using %s", text, DEFAULT_WEEKEND
        )
        return DEFAULT_WEEKEND


_OPTIONS = {
    "format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "file format of the outputs",
    },
    "run-id": {
        "help": "name this run; started again under that name, it skips the outputs that it finished"
    },
    "weekend": {
        "type": _weekend,
        "default": DEFAULT_WEEKEND,
        "help": "weekend days, Monday being 0 (default: 4,5)",
    },
    "model": {
        "choices": BASELINES,
        "help": "use only this model; --models may then be its parameter file",
    },
    "grid": {
        "type": Grid,
        "choices": Grid,
        "default": Grid.IF_SHORT,
        "help": "when omitted forecasts are scored as 0",
    },
    "no-impute": {
        "action": "store_true",
        "help": "leave features null where they lack values",
    },
    "on-clean-panel": {
        "action": "store_true",
        "help": "train on the clean panel instead of the raw feed",
    },
    "mixed-headers": {
        "action": "store_true",
        "help": "the input is a folder of CSV files with differing headers",
    },
    "day-format": {
        "help": "Spark pattern of the dt column if it is not ISO, such as dd/MM/yyyy"
    },
    "every": {
        "help": "keep running at this interval, such as '5 minutes' (default: catch up, stop)"
    },
}
_WRITE_OPTIONS = ("format", "run-id")
_READ_OPTIONS = ("day-format",)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(prog="tillcast", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, paths: Sequence[str], options: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.set_defaults(run=run)
        for name in paths:
            sub.add_argument(f"--{name}", required=True, metavar="PATH")
        for name in options:
            sub.add_argument(f"--{name}", **_OPTIONS[name])
        return sub

    command(_ingest, ["inbox", "output"])
    command(_profile, ["inbox", "output"])
    cleaner = command(
        _clean,
        ["input", "out-clean"],
        ["weekend", "no-impute", "mixed-headers", *_WRITE_OPTIONS, *_READ_OPTIONS],
    )
    cleaner.add_argument("--out-features", metavar="PATH")
    command(
        _train,
        ["input", "output"],
        ["model", "weekend", "on-clean-panel", *_WRITE_OPTIONS, *_READ_OPTIONS],
    )
    command(
        _predict, ["requests", "models", "output"], ["model", "run-id", *_READ_OPTIONS]
    )
    command(_publish, ["forecasts", "output"], ["run-id"])
    command(_evaluate, ["actuals", "forecasts"], ["grid", *_READ_OPTIONS])
    command(
        _cycle, ["input", "requests", "actuals", "output"], ["run-id", *_READ_OPTIONS]
    )
    command(_stockouts, ["input", "loads", "cassettes", "output"], _READ_OPTIONS)
    command(_net_cash, ["input", "requests", "cassettes", "output"], _READ_OPTIONS)
    refills = command(
        _refills, ["input", "loads", "cassettes", "register", "output"], _READ_OPTIONS
    )
    refills.add_argument(
        "--first-day", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    refills.add_argument("--days", type=int, default=14)

    command(
        _cash_positions,
        ["inbox", "loads-inbox", "cassettes", "smoothing-model", "output"],
        ["every"],
    )
    stream = command(_stream, ["inbox", "output"], ["every"])
    stream.add_argument("job", choices=["files", *_FEED_STREAMS, *_TWO_INPUT_STREAMS])
    second_inputs = "; ".join(
        f"{what} for {job}" for job, what in _TWO_INPUT_STREAMS.items()
    )
    stream.add_argument("--with", dest="second", metavar="PATH", help=second_inputs)

    query = command(_query, ["data"], ["format"])
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--output", metavar="PATH")
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1, with a one-line message, if an input or the output path is unfit."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    if args.command == "stream" and args.job in _TWO_INPUT_STREAMS and not args.second:
        parser.error(f"stream {args.job} needs --with: {_TWO_INPUT_STREAMS[args.job]}")

    try:
        args.run(build_session(), args)
    except _USER_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
