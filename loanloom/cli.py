"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from loanloom.catalogue import QUERIES
from loanloom.functions.risk import LOSS_GIVEN_DEFAULT
from loanloom.plans.features.stored import refresh_features
from loanloom.plans.ingest import raw_load
from loanloom.plans.modelling import training
from loanloom.plans.modelling.fitting import FitSettings
from loanloom.plans.portfolio import dashboard, publishing, scheduled
from loanloom.plans.warehouse.backfill import backfill
from loanloom.plans.warehouse.incremental import build_from_raw
from loanloom.plans.warehouse.migrate import import_tables
from loanloom.plans.warehouse.typed_rows import (
    TypingRules,
    typed_applications,
    typed_payments,
)
from loanloom.schemas import (
    APPLICATION_FEED,
    PAYMENT_FEED,
    SCORE_REQUESTS,
    SCORE_UPLOADS,
    SCORES,
)
from loanloom.session import build_session
from loanloom.sources.database import Database
from loanloom.sources.extract import Extract
from loanloom.sources.warehouse import PREFIX_SETTING, Warehouse
from loanloom.streaming import intake, payments, scores
from loanloom.streaming.runner import StreamRunner

# Maps each stream name to its job and input feeds.
_STREAM_JOBS = {
    "loans": (intake.book_loans, [APPLICATION_FEED]),
    "payments": (payments.load_payments, [PAYMENT_FEED]),
    "features": (payments.track_features, [PAYMENT_FEED]),
    "days": (payments.track_days, [PAYMENT_FEED]),
    "matching": (payments.match_payments, [APPLICATION_FEED, PAYMENT_FEED]),
    "requests": (scores.answer_requests, [SCORE_REQUESTS]),
    "scores": (scores.upsert_scores, [SCORE_UPLOADS]),
}

_OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "folder of the warehouse; created if absent",
    },
    "--adopt": {
        "help": "folder of Parquet tables that new warehouse tables start from"
    },
    "--landing": {
        "required": True,
        "help": "folder of deliveries, or a Parquet archive of them",
    },
    "--feeds": {"required": True, "help": "folder with the feeds as Parquet tables"},
    "--run-id": {"required": True, "help": "name of this run; give it again to resume"},
    "--probe-headers": {
        "action": BooleanOptionalAction,
        "default": True,
        "help": "give a new raw table the columns of its first sound file, not the standard ones",
    },
    "--whole-floats": {
        "action": "store_true",
        "help": "read day offsets written like -412.0",
    },
    "--collation": {
        "help": "compare texts under this collation, such as UTF8_LCASE_RTRIM"
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse a load instead of quarantining rows",
    },
    "--missing-category": {
        "help": "encode null categories under this name, not as the mode"
    },
    "--lgd": {
        "type": float,
        "default": LOSS_GIVEN_DEFAULT,
        "help": "loss given default",
    },
    "--refresh-export": {
        "action": "store_true",
        "help": "export anew after each published run",
    },
    "--interval": {
        "help": "keep running, such as '1 minute'; otherwise stop when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work a backlog off in steps of this many files",
    },
    "--table": {"default": SCORES.name, "help": "name of the table in the database"},
    "--schema": {"default": "dwh", "help": "schema of the tables in the database"},
    "--data": {"required": True, "help": "folder of Parquet tables, or a warehouse"},
    "--output": {
        "help": "new folder for the whole result as Parquet; otherwise show 20 rows"
    },
    "stream": {"choices": list(_STREAM_JOBS), "help": "the stream to run"},
    "query": {
        "choices": list(QUERIES),
        "metavar": "QUERY",
        "help": "see the command 'list'",
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "nargs": "?",
        "help": "explain this one",
    },
}


def _run(args: Namespace) -> None:
    """Load the deliveries, build the warehouse, train, and publish the scores."""
    scheduled.run_pipeline(
        args.landing,
        _warehouse(args),
        args.run_id,
        _get_typing_rules(args),
        args.probe_headers,
        args.lgd,
    )


def _load_raw(args: Namespace) -> None:
    """Append newly delivered CSV files to the raw tables."""
    report = raw_load.load_raw(args.landing, _warehouse(args), args.probe_headers)
    _print_rows(report.groupBy("dataset", "status").count())
    _print_rows(report.filter("status != 'loaded'").orderBy("folder"))


def _build(args: Namespace) -> None:
    """Cast new raw rows, load them into clients, loans and payments, and create the views."""
    build_from_raw(
        _warehouse(args), args.run_id, _get_typing_rules(args), args.strict, args.lgd
    )


def _backfill(args: Namespace) -> None:
    """Backfill the warehouse from the feeds in batch order."""
    applications = typed_applications(
        _get_feed_extract(args).read(APPLICATION_FEED), _get_typing_rules(args)
    )
    repayments = typed_payments(
        _get_feed_extract(args).read(PAYMENT_FEED), _get_typing_rules(args)
    )
    _print_rows(
        backfill(_warehouse(args), applications, repayments).orderBy("batch_no")
    )


def _refresh_features(args: Namespace) -> None:
    """Merge new payments into the stored features used by training and reports."""
    refresh_features(_warehouse(args))


def _train(args: Namespace) -> None:
    """Fit, evaluate and save the default-risk model, and publish its scores."""
    training.train(
        _warehouse(args), FitSettings(missing_category=args.missing_category)
    )


def _score_new(args: Namespace) -> None:
    """Use the saved model to score the loans inserted by a given build."""
    scheduled.score_new_loans(_warehouse(args), args.run_id, args.lgd).show()


def _publish(args: Namespace) -> None:
    """Overwrite the staged scores with each valid external scoring run in order."""
    warehouse = _warehouse(args)
    uploads = _get_feed_extract(args).read(SCORE_UPLOADS)
    if args.refresh_export:
        _print_rows(
            dashboard.refresh_export_per_run(
                warehouse, uploads, training.get_dataset_export(warehouse)
            )
        )
    else:
        publishing.publish_runs(warehouse, uploads)


def _sync_scores(args: Namespace) -> None:
    """Copy the staged scores to the database at spark.loanloom.database.url."""
    Database.from_settings(_get_spark()).replace_scores(
        _warehouse(args).read(SCORES), args.table
    )


def _import_database(args: Namespace) -> None:
    """Import clients, loans and payments from the database at spark.loanloom.database.url."""
    import_tables(Database.from_settings(_get_spark()), args.schema, _warehouse(args))


def _watch(args: Namespace) -> None:
    """Ingest CSV files as they arrive in the landing directory."""
    intake.ingest_files(StreamRunner(_warehouse(args), args.interval), args.landing)


def _stream(args: Namespace) -> None:
    """Run a streaming job that updates a table from the feeds."""
    job, specs = _STREAM_JOBS[args.stream]
    streams = [
        _get_feed_extract(args).stream(spec, args.files_per_batch) for spec in specs
    ]
    job(StreamRunner(_warehouse(args), args.interval), *streams)


def _list(args: Namespace) -> None:
    """List the built-in queries, or describe one of them."""
    if args.name:
        print(inspect.getdoc(QUERIES[args.name]))
        return
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _query(args: Namespace) -> None:
    """Run a report, or dry-run a job without modifying its input."""
    result = QUERIES[args.query](_get_spark(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


_WAREHOUSE_OPTIONS = ("--warehouse", "--adopt")
_TYPING_OPTIONS = ("--whole-floats", "--collation")
_COMMANDS: dict[str, tuple[Callable[[Namespace], None], Sequence[str]]] = {
    "run": (
        _run,
        (
            *_WAREHOUSE_OPTIONS,
            "--landing",
            "--run-id",
            "--probe-headers",
            *_TYPING_OPTIONS,
            "--lgd",
        ),
    ),
    "load-raw": (_load_raw, (*_WAREHOUSE_OPTIONS, "--landing", "--probe-headers")),
    "build": (
        _build,
        (*_WAREHOUSE_OPTIONS, "--run-id", *_TYPING_OPTIONS, "--strict", "--lgd"),
    ),
    "backfill": (_backfill, (*_WAREHOUSE_OPTIONS, "--feeds", *_TYPING_OPTIONS)),
    "refresh-features": (_refresh_features, _WAREHOUSE_OPTIONS),
    "train": (_train, (*_WAREHOUSE_OPTIONS, "--missing-category")),
    "score-new": (_score_new, (*_WAREHOUSE_OPTIONS, "--run-id", "--lgd")),
    "publish": (_publish, (*_WAREHOUSE_OPTIONS, "--feeds", "--refresh-export")),
    "sync-scores": (_sync_scores, (*_WAREHOUSE_OPTIONS, "--table")),
    "import-database": (_import_database, (*_WAREHOUSE_OPTIONS, "--schema")),
    "watch": (_watch, (*_WAREHOUSE_OPTIONS, "--landing", "--interval")),
    "stream": (
        _stream,
        ("stream", *_WAREHOUSE_OPTIONS, "--feeds", "--interval", "--files-per-batch"),
    ),
    "list": (_list, ("name",)),
    "query": (_query, ("query", "--data", "--output")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    parser = ArgumentParser(
        prog="loanloom", description="Retail-loan default risk on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    args.handler(args)


def _print_rows(df: DataFrame) -> None:
    """Print the header and all rows as tab-separated lines, fetching one partition at a time."""
    for row in chain([df.columns], df.toLocalIterator()):
        print(*row, sep="\t")


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _warehouse(args: Namespace) -> Warehouse:
    spark = _get_spark()
    seed_extract = Extract(spark, args.adopt) if args.adopt else None
    return Warehouse(
        spark, args.warehouse, spark.conf.get(PREFIX_SETTING, ""), seed_extract
    )


def _get_feed_extract(args: Namespace) -> Extract:
    return Extract(_get_spark(), args.feeds)


def _get_typing_rules(args: Namespace) -> TypingRules:
    return TypingRules(args.whole_floats, args.collation)
