"""The ``wiredesk`` CLI, with one subcommand per standalone job."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wiredesk import schemas
from wiredesk.jobs import compaction, silver
from wiredesk.jobs.gateway import Gateway, Publisher
from wiredesk.jobs.retention import dated_bronze, expire
from wiredesk.jobs.takedown import delete_from_archive, delete_from_table
from wiredesk.learning import sentiment_model
from wiredesk.learning.language_model import (
    FINANCIAL_MODEL,
    create_language_model_scorer,
)
from wiredesk.operators.decode import decode_records
from wiredesk.operators.profile import build_ordered_profile, split_reports
from wiredesk.operators.sentiment import LexiconScorer, Scorer
from wiredesk.plans.catalog import all_plans
from wiredesk.session import build_session
from wiredesk.sinks.table import stored
from wiredesk.sources.inputs import stream_parquet
from wiredesk.sources.json_lines import EventFolder, read_archive, stream_archive
from wiredesk.sources.topic import BOOTSTRAP_SERVERS_ENV_VAR, open_topic
from wiredesk.streaming import bronze, counts
from wiredesk.streaming.archive import archive_topic
from wiredesk.streaming.gateway import StreamingGateway
from wiredesk.streaming.job import StreamJob, attach_jobs, run_concurrently
from wiredesk.streaming.sentiment import sentiment_by_source

# A command handler returns a report to print, or None.
Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name:34}{_get_doc_summary(plan)}")
        return
    report_df = args.run(spark or build_session(f"wiredesk-{args.command}"), args)
    if report_df is not None:
        report_df.show(args.show, truncate=False)


def _gateway(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process stored requests, publish accepted events and print the counters."""
    requests_df = spark.read.schema(schemas.REQUEST).parquet(args.requests)
    gateway = Gateway(spark, args.state, _output(spark, args)).ingest(requests_df)
    return (
        gateway.replies().orderBy("request_id") if args.replies else gateway.counters()
    )


def _live_gateway(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process request files as they arrive, publish accepted events and update the counters."""
    requests_df = stream_parquet(spark, args.requests, schemas.REQUEST)
    gateway = StreamingGateway(requests_df, _output(spark, args), args.state)
    _run_stream_jobs(args, gateway.job)
    return (
        gateway.replies().orderBy("request_id") if args.replies else gateway.counters()
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the topic as JSON Lines in OUT/lines, deduplicated by id."""
    _run_stream_jobs(
        args, archive_topic(open_topic(spark, args.topic).stream(), args.out)
    )


def _bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest all topic records into a bronze table."""
    ingest_args = (args.bronze, args.progress, args.format, args.added_fields)
    _consume_topic(
        spark,
        args,
        lambda records_df: [bronze.ingest_to_bronze(records_df, *ingest_args)],
    )


def _load_archive(spark: SparkSession, args: Namespace) -> None:
    """Load JSON Lines files into OUT/bronze as they arrive."""
    _run_stream_jobs(
        args, bronze.load_archive(stream_archive(spark, args.archive), args.out)
    )


def _sentiment(spark: SparkSession, args: Namespace) -> None:
    """Classify the topic's headlines, then update and print counts by source and sentiment."""
    scorer = _scorer(spark, args)

    def make_jobs(records_df: DataFrame) -> list[StreamJob]:
        return [
            _with_console_output(
                sentiment_by_source(records_df, scorer, args.out), args
            )
        ]

    _consume_topic(spark, args, make_jobs)


def _counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain counts per source in OUT/sources and per closed hourly window in OUT/windows."""

    def make_jobs(records_df: DataFrame) -> list[StreamJob]:
        source_counts_job, window_counts_job = counts.source_and_window_counts(
            decode_records(records_df), args.out
        )
        return [_with_console_output(source_counts_job, args), window_counts_job]

    _consume_topic(spark, args, make_jobs)


def _silver(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new bronze rows into the silver and quarantine tables."""
    silver.transform(spark, args.bronze, args.silver, args.quarantine, args.format)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the given silver date partitions from bronze."""
    target_table = silver.silver_table(spark, args.silver, args.format)
    silver.backfill(spark.read.load(args.bronze, args.format), target_table, args.dates)


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy silver to OUT, deduplicated by id, and print the number of rows removed per date."""
    silver_df = silver.silver_table(spark, args.silver, args.format).read()
    target_table = silver.silver_table(spark, args.out, args.format)
    return silver.repair(silver_df, target_table).orderBy("event_date")


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a date range from silver as JSON Lines."""
    table = silver.silver_table(spark, args.silver, args.format)
    silver.export_range(table, args.out, args.first, args.last)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact new bronze rows into the table OUT, partitioned by ingestion date."""
    compaction.compact(
        spark.read.load(args.bronze, args.format), args.out, args.file_mb << 20
    )


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Delete rows older than DAYS from date-partitioned bronze, except those pending for silver."""
    cutoff = datetime.now(UTC) - timedelta(days=args.days)
    silver_df = silver.silver_table(spark, args.silver, args.format).read()
    expire(
        dated_bronze(spark, args.bronze, args.format),
        silver_df,
        args.quarantine,
        cutoff,
    )


def _takedown(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete an outlet's events from one store, and print deletion counts per date or file."""
    if args.store == "archive":
        return delete_from_archive(spark, args.path, args.outlet).orderBy("unit")
    open_table = dated_bronze if args.store == "bronze" else silver.silver_table
    table = open_table(spark, args.path, args.format)
    return delete_from_table(table, args.outlet).orderBy("unit")


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Profile a JSON Lines archive and print its sources, hours, duplicate ids and top keywords."""
    for report_df in split_reports(
        build_ordered_profile(read_archive(spark, args.archive))
    ).values():
        report_df.drop("position").show(args.show, truncate=False)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a sentiment model on human labels, and print its accuracy on the holdout set."""
    labelled_df = spark.read.schema(schemas.LABELED_HEADLINE).parquet(args.labels)
    sentiment_model.train(labelled_df, args.out)
    scorer = sentiment_model.LearnedScorer(args.out)
    return sentiment_model.accuracy(sentiment_model.score_holdout(labelled_df, scorer))


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in plan on a directory of input tables."""
    result_df = all_plans()[args.plan](spark, args.data)
    return stored(result_df, args.out) if args.out else result_df


def _output(spark: SparkSession, args: Namespace) -> Publisher:
    return (
        EventFolder(spark, args.json_lines)
        if args.json_lines
        else open_topic(spark, args.topic)
    )


def _scorer(spark: SparkSession, args: Namespace) -> Scorer:
    if args.lexicon:
        return LexiconScorer(spark.read.schema(schemas.LEXICON).parquet(args.lexicon))
    if args.trained_model:
        return sentiment_model.LearnedScorer(args.trained_model)
    return create_language_model_scorer(args.language_model)


def _consume_topic(
    spark: SparkSession,
    args: Namespace,
    make_jobs: Callable[[DataFrame], list[StreamJob]],
) -> None:
    _run_stream_jobs(
        args,
        *attach_jobs(
            open_topic(spark, args.topic).stream(), make_jobs, args.from_latest
        ),
    )


def _run_stream_jobs(args: Namespace, *jobs: StreamJob) -> None:
    trigger = (
        {"availableNow": True}
        if args.once
        else {"processingTime": f"{args.every} seconds"}
    )
    run_concurrently(*jobs, **trigger)


def _with_console_output(job: StreamJob, args: Namespace) -> StreamJob:
    """Wrap the job's sink to print the top counts after each micro-batch."""

    def write_and_show(batch_id: int, batch_df: DataFrame) -> None:
        job.sink(batch_id, batch_df)
        job.result().orderBy("count", ascending=False).show(args.show, truncate=False)

    return replace(job, sink=write_and_show)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "wiredesk", description="Jobs for a feed of financial news events."
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, path_options: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _get_doc_summary(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        for option in path_options.split():
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    topic_opts, output_opts, stream_opts, offset_opts, table_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    topic_opts.add_argument(
        "--topic",
        help=f"kafka://SERVERS/NAME or a folder; by default on ${BOOTSTRAP_SERVERS_ENV_VAR}",
    )
    output_opts.add_argument(
        "--json-lines", metavar="FOLDER", help="publish here, not to the topic"
    )
    output_opts.add_argument(
        "--replies", action="store_true", help="print replies, not counters"
    )
    offset_opts.add_argument(
        "--from-latest",
        action="store_true",
        help="skip what is on the topic at the first start",
    )
    stream_opts.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    stream_opts.add_argument(
        "--every", type=int, default=0, metavar="SECONDS", help="batch interval"
    )
    table_opts.add_argument(
        "--format", default="parquet", help="table format, such as parquet or delta"
    )

    add_command("gateway", _gateway, "requests state", topic_opts, output_opts)
    add_command(
        "live-gateway",
        _live_gateway,
        "requests state",
        topic_opts,
        output_opts,
        stream_opts,
    )
    add_command("archive", _archive, "out", topic_opts, stream_opts)
    add_command(
        "bronze",
        _bronze,
        "bronze progress",
        topic_opts,
        stream_opts,
        offset_opts,
        table_opts,
    ).add_argument(
        "--added-fields",
        metavar="DDL",
        help="more payload fields, such as 'lang string'",
    )
    add_command("load-archive", _load_archive, "archive out", stream_opts)
    sentiment_parser = add_command(
        "sentiment", _sentiment, "out", topic_opts, stream_opts, offset_opts
    )
    scorer_group = sentiment_parser.add_mutually_exclusive_group()
    scorer_group.add_argument("--lexicon", help="a table of terms and weights")
    scorer_group.add_argument(
        "--trained-model", help="a model saved by the train command"
    )
    scorer_group.add_argument(
        "--language-model", default=FINANCIAL_MODEL, help="a name or .onnx file"
    )
    add_command("counts", _counts, "out", topic_opts, stream_opts, offset_opts)
    add_command("silver", _silver, "bronze silver quarantine", table_opts)
    add_command("backfill", _backfill, "bronze silver", table_opts).add_argument(
        "dates", nargs="+", type=date.fromisoformat
    )
    add_command("repair", _repair, "silver out", table_opts)
    export_parser = add_command("export", _export, "silver out", table_opts)
    export_parser.add_argument("first", type=date.fromisoformat)
    export_parser.add_argument("last", type=date.fromisoformat)
    add_command("compact", _compact, "bronze out", table_opts).add_argument(
        "--file-mb",
        type=int,
        default=compaction.TARGET_FILE_BYTES >> 20,
        help="target size of a file",
    )
    add_command("expire", _expire, "bronze silver quarantine", table_opts).add_argument(
        "days", type=int
    )
    takedown_parser = add_command("takedown", _takedown, "path", table_opts)
    takedown_parser.add_argument("store", choices=["bronze", "silver", "archive"])
    takedown_parser.add_argument("outlet")
    add_command("profile", _profile, "archive")
    add_command("train", _train, "labels out")
    run_parser = add_command("run", _run, "data")
    run_parser.add_argument("plan", choices=all_plans(), metavar="PLAN")
    run_parser.add_argument(
        "--out", help="a new folder in which to store the whole result"
    )
    subparsers.add_parser("plans", help="List the ready-made plans.")
    return parser
