"""The command line. `stormledger --help` lists what it can do."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stormledger import catalog
from stormledger.models.boosting import BoostingSettings
from stormledger.models.forest import ForestSettings
from stormledger.plans.cleaning.refresh import apply_event_batch
from stormledger.plans.cleaning.stage import CleaningSettings
from stormledger.plans.ingest import updates
from stormledger.plans.ingest.load import BINDINGS, RAW_TABLE, quarantine_lines
from stormledger.plans.stages import STAGES, run_stages
from stormledger.plans.tables import SCHEMAS
from stormledger.plans.training.stage import TrainingSettings
from stormledger.plans.triage import scoring
from stormledger.plans.triage.retraining import promote_better_scorer
from stormledger.session import build_session
from stormledger.sources.csv_lines import read_numbered_lines
from stormledger.sources.files import require_path
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming import (
    cases,
    exports,
    inspections,
    intake,
    matching,
    worklist,
)
from stormledger.streaming.deliveries import BATCH_BYTES, batched_stream_reader
from stormledger.streaming.sinks import drain

log = logging.getLogger("stormledger")

# Each streaming job, and the feeds that it reads from Parquet inboxes. The first reads one folder of CSV files.
STREAMS = {
    "exports": (exports.ingest_exports, [None]),
    "daily-intake": (intake.count_daily_intake, ["intake_events"]),
    "applications": (intake.track_applications, ["intake_events"]),
    "scores": (intake.score_applications, ["intake_events"]),
    "inspections": (inspections.clean_inspections, ["inspection_events"]),
    "repair-rates": (inspections.track_repair_rates, ["inspection_events"]),
    "matches": (matching.match_visits, ["intake_events", "inspection_events"]),
    "worklist": (worklist.maintain_worklist, ["intake_events", "inspection_events"]),
    "triage-queue": (cases.maintain_triage_queue, ["scored_cases"]),
    "monitor": (cases.monitor_model, ["scored_cases"]),
}

# The results that streaming jobs store batch by batch, and how each is put together.
STREAMED_TABLES = {
    "ingested_registrations": lambda warehouse: exports.ingested_record_log(
        warehouse
    ).read(),
    "ingest_ledger": lambda warehouse: exports.ingest_ledger(warehouse).read(),
    "current_applications": lambda warehouse: intake.current_applications(
        warehouse
    ).read(),
    "intake_scores": intake.stored_scores,
    "clean_inspections": inspections.clean_reports,
    "quarantined_inspections": inspections.quarantined_reports,
    "visit_matches": matching.current_matches,
    "worklist": worklist.current_worklist,
}

# Per feed: the stored table that it updates, how that table is first made, and how the feed is applied.
MERGES = {
    "intake_events": (
        updates.APPLICATIONS,
        updates.store_applications,
        updates.apply_intake,
    ),
    "inspection_events": (
        updates.INSPECTION_STATUS,
        updates.store_inspection_status,
        updates.apply_inspections,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A missing input ends it with a message and status 1."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.WARNING if options.quiet else logging.INFO)
    try:
        options.command(options)
    except argparse.ArgumentError as misuse:
        parser.error(str(misuse))
    except FileNotFoundError as missing:
        log.error("%s", missing)
        return 1
    return 0


def _run(options: argparse.Namespace) -> None:
    """Take CSV exports through loading, cleaning, analysis and training, or through some of these stages."""
    if "load" in options.stages and options.input is None:
        raise argparse.ArgumentError(None, "The load stage needs --input.")
    cleaning = CleaningSettings(options.buckets, options.median_rank_error)
    run_stages(
        _warehouse(options),
        options.stages,
        options.input,
        cleaning,
        _build_training_settings(options),
        options.bind,
    )


def _quarantine(options: argparse.Namespace) -> None:
    """Store the CSV lines that the load skips, with file, line number and reason."""
    warehouse = _warehouse(options)
    quarantine_lines(read_numbered_lines(warehouse.spark, options.input), warehouse)


def _merge(options: argparse.Namespace) -> None:
    """Apply a Parquet feed to its stored table, which starts as a copy of the raw table's columns."""
    warehouse = _warehouse(options)
    table, start, apply = MERGES[options.feed]
    messages = _read_feed(warehouse, options.feed, options.input)
    if not warehouse.has(table):
        start(warehouse.read(RAW_TABLE), warehouse)
    apply(messages, warehouse)


def _triage(options: argparse.Namespace) -> None:
    """Train and publish the application scorer from the stored raw table, and queue the uninspected households."""
    warehouse = _warehouse(options)
    raw = warehouse.read(RAW_TABLE)
    scoring.train_scorer(raw, warehouse, _build_training_settings(options))
    scoring.queue_uninspected(raw, warehouse)


def _score(options: argparse.Namespace) -> None:
    """Score a Parquet table of intake messages with the published scorer."""
    warehouse = _warehouse(options)
    scoring.score_intake(
        _read_feed(warehouse, "intake_events", options.input), warehouse
    )


def _refresh(options: argparse.Namespace) -> None:
    """Apply a delivery of both feeds to the stored raw table, and bring the clean tables up to date."""
    warehouse = _warehouse(options)
    apply_event_batch(*_read_feeds(warehouse, options), warehouse)


def _retrain(options: argparse.Namespace) -> None:
    """Retrain the repair scorer with the feeds' visits, and serve it if it beats one that knows the raw table only."""
    warehouse = _warehouse(options)
    promote_better_scorer(
        warehouse.read(RAW_TABLE),
        *_read_feeds(warehouse, options),
        warehouse,
        _build_training_settings(options),
    )


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on what has arrived in its inboxes, once or at an interval."""
    job, feeds = STREAMS[options.name]
    if len(options.inbox) != len(feeds):
        raise argparse.ArgumentError(
            None,
            f"{options.name} reads {len(feeds)} inbox(es); got {len(options.inbox)}.",
        )
    warehouse = _warehouse(options)
    spark = warehouse.spark
    inboxes = [require_path(spark, inbox) for inbox in options.inbox]
    if feeds == [None]:
        writer = job(*inboxes, warehouse, options.batch_bytes)
    else:
        readers = [
            batched_stream_reader(spark, options.batch_bytes).schema(SCHEMAS[feed])
            for feed in feeds
        ]
        writer = job(
            *(reader.parquet(inbox) for reader, inbox in zip(readers, inboxes)),
            warehouse,
        )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        drain(writer)


def _show(options: argparse.Namespace) -> None:
    """Print the first rows of a stored table or report."""
    warehouse = _warehouse(options)
    name = options.table
    table = (
        STREAMED_TABLES[name](warehouse)
        if name in STREAMED_TABLES
        else warehouse.read(name)
    )
    table.show(options.rows, truncate=False)


def _job(options: argparse.Namespace) -> None:
    """Run one job on a folder of Parquet tables, and print its first rows or write all of them."""
    result = catalog.discover_jobs()[options.name](
        _create_session(options), options.data
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _list(_options: argparse.Namespace) -> None:
    """List the jobs that the job command can run."""
    purposes = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in catalog.discover_jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name:38}{purpose}\n" for name, purpose in purposes.items())
    )


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master)


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        _create_session(options), options.warehouse, getattr(options, "run_id", None)
    )


def _read_feed(warehouse: Warehouse, feed: str, path: str) -> DataFrame:
    return warehouse.spark.read.schema(SCHEMAS[feed]).parquet(
        require_path(warehouse.spark, path)
    )


def _read_feeds(warehouse: Warehouse, options: argparse.Namespace) -> list[DataFrame]:
    paths = {"intake_events": options.applications, "inspection_events": options.visits}
    return [_read_feed(warehouse, feed, path) for feed, path in paths.items()]


def _build_training_settings(options: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(
        ForestSettings(trees=options.trees), BoostingSettings(trees=options.trees)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stormledger")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--quiet",
        action="store_true",
        help="store reports without showing them in the log",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[argparse.Namespace], None], stores: bool = True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        if stores:
            added.add_argument(
                "--warehouse", required=True, help="the folder that holds all results"
            )
        return added

    run = add(_run)
    run.add_argument("--input", help="a CSV export or a folder of them")
    run.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    run.add_argument(
        "--run-id",
        help="give the id of a run that stopped to keep the tables that it completed",
    )
    run.add_argument(
        "--buckets",
        type=int,
        help="store the clean tables in this many buckets by id, for faster joins",
    )
    run.add_argument(
        "--median-rank-error",
        type=float,
        help="estimate the income medians to this share of the ranks",
    )
    run.add_argument(
        "--bind",
        choices=BINDINGS,
        default=BINDINGS[0],
        help="how fields find their columns",
    )

    add(_quarantine).add_argument(
        "--input", required=True, help="a CSV export or a folder of them"
    )
    merge = add(_merge)
    merge.add_argument("feed", choices=MERGES)
    merge.add_argument("--input", required=True, help="the feed's messages, in Parquet")
    retrain = add(_retrain)
    for fed in (add(_refresh), retrain):
        fed.add_argument(
            "--applications", required=True, help="intake messages, in Parquet"
        )
        fed.add_argument(
            "--visits", required=True, help="inspection messages, in Parquet"
        )
    for training in (run, add(_triage), retrain):
        training.add_argument(
            "--trees",
            type=int,
            default=ForestSettings.trees,
            help="the trees in each model",
        )
    add(_score).add_argument(
        "--input", required=True, help="intake messages, in Parquet"
    )

    stream = add(_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        nargs="+",
        required=True,
        help="one folder per feed, applications first",
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="take a backlog in batches of this size",
    )

    show = add(_show)
    show.add_argument(
        "table",
        help=f"such as clean_base or reports/validation; also {', '.join(STREAMED_TABLES)}",
    )
    job = add(_job, stores=False)
    job.add_argument("name", choices=catalog.discover_jobs(), metavar="name")
    job.add_argument(
        "--data", required=True, help="the folder with one <table>.parquet per table"
    )
    job.add_argument("--output", help="a new folder for the result, in Parquet")
    for printing in (show, job):
        printing.add_argument("--rows", type=int, default=50)
    add(_list, stores=False)
    return parser
