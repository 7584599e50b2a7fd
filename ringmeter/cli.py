"""Command-line interface: one subcommand per job, each taking its input and output locations."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringmeter.functions import clock
from ringmeter.jobs import (
    analyser,
    bootstrap,
    daily,
    dashboard,
    history,
    models,
    restore,
    roster,
)
from ringmeter.plans import integrity
from ringmeter.plans.intake import calls_to_messages
from ringmeter.queries.catalogue import QUERIES
from ringmeter.schemas import RESTORED_TABLES, INPUT_TABLES
from ringmeter.session import build_session
from ringmeter.settings import DEFAULT_LIVE, DEFAULT_RUNS, LiveSettings, RunSettings
from ringmeter.sources.files import FileSystem
from ringmeter.sources.inputs import Inputs
from ringmeter.sources.readers import read_files, stream_files
from ringmeter.sources.store import REQUIRED_TABLES, TABLES, Store
from ringmeter.sources.table import REPLACED_FOLDER
from ringmeter.sources.topic import open_topic
from ringmeter.streaming import (
    alerts,
    intake,
    live,
    schedule,
    services,
    sessions,
    windows,
)
from ringmeter.streaming.history import start_ingest

# A handler either runs to completion or returns a streaming query for ``main`` to await.
CommandHandler = Callable[[SparkSession, Namespace], StreamingQuery | None]


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_table_location(text: str) -> tuple[str, str]:
    name, location = text.split("=", 1)
    return name, location


_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
    "model": {"choices": models.MODELS, "help": "what to predict"},
    "--model-folder": {
        "required": True,
        "help": "folder of the saved model; a new one for training",
    },
    "--store": {"required": True, "help": "root folder of the store"},
    "--table": {
        "type": _parse_table_location,
        "action": "append",
        "metavar": "NAME=FOLDER",
        "help": "a table that lies outside the store's root",
    },
    "--data": {"required": True, "help": "folder of <table>.parquet, or a store"},
    "--load": {"help": "folder of <table>.parquet with the rows to start from"},
    "--input": {"required": True, "help": "file or folder to read"},
    "--format": {
        "default": "parquet",
        "choices": ["parquet", "orc", "json"],
        "help": "file format",
    },
    "--topic": {"required": True, "help": "folder, or kafka://host:port/name"},
    "--output": {"required": True, "help": "folder to write to"},
    "--save": {
        "help": "new folder for the result; without it the first rows are shown"
    },
    "--feed": {
        "help": "folder to which newly stored calls are also published, for other streams"
    },
    "--checkpoint": {"required": True, "help": "folder for the restart state"},
    "--every": {
        "type": _parse_seconds,
        "help": "seconds between micro-batches; without it, catch up and stop",
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog of files in arrival order in steps",
    },
    "--at": {"type": _parse_timestamp, "help": "ISO time, in UTC unless it has a zone"},
    "--day": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "a day to write; by default all",
    },
    "--through": {
        "type": date.fromisoformat,
        "help": "last day of storing to take; by default all",
    },
    "--beat": {
        "type": _parse_seconds,
        "default": DEFAULT_RUNS.beat,
        "help": "seconds between metric runs",
    },
    "--retention": {
        "type": _parse_seconds,
        "default": DEFAULT_RUNS.retention,
        "help": "seconds to keep runs",
    },
    "--total-agents": {
        "type": int,
        "default": DEFAULT_LIVE.total_agents,
        "help": "agents on duty",
    },
    "--time-divisor": {
        "type": int,
        "default": DEFAULT_LIVE.time_divisor,
        "help": "shortens busy times",
    },
    "--history": {
        "type": int,
        "default": DEFAULT_LIVE.history,
        "help": "live snapshots to keep",
    },
}
_STORE_OPTIONS = ("--store", "--table")
_INPUT_OPTIONS = ("--input", "--format")
_FILE_STREAM_OPTIONS = (*_INPUT_OPTIONS, "--files-per-batch")
_STREAM_OPTIONS = ("--checkpoint", "--every")
_RUN_OPTIONS = ("--beat", "--retention")
_LIVE_OPTIONS = ("--total-agents", "--time-divisor", "--history")

_COMMANDS: dict[str, tuple[CommandHandler, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, dict(args.table or ()))


def _read_store_table(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return _open_store(spark, args).table(table_name).read()


def _read_input(spark: SparkSession, args: Namespace, table_name: str) -> DataFrame:
    return read_files(spark, args.input, INPUT_TABLES[table_name], args.format)


def _read_input_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return stream_files(
        spark, args.input, INPUT_TABLES[table_name], args.format, args.files_per_batch
    )


def _build_run_settings(args: Namespace) -> RunSettings:
    return RunSettings(beat=args.beat, retention=args.retention)


def _build_live_settings(args: Namespace) -> LiveSettings:
    return LiveSettings(
        total_agents=args.total_agents,
        time_divisor=args.time_divisor,
        history=args.history,
    )


def _build_deployment(spark: SparkSession, args: Namespace) -> services.Deployment:
    requests = _read_input_stream(spark, args, "intake_requests")
    topic = open_topic(spark, args.topic)
    store = _open_store(spark, args)
    return services.Deployment(
        requests,
        topic,
        store,
        args.checkpoint,
        _build_run_settings(args),
        _build_live_settings(args),
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.save(args.save, args.format)
    else:
        df.show(100, truncate=60)


@_command("bootstrap", *_STORE_OPTIONS, "--load")
def _bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Create any required tables that are missing from the store."""
    seed_data = {
        name: Inputs(spark, args.load).read(name)
        for name in REQUIRED_TABLES
        if args.load
    }
    bootstrap.create_missing_tables(_open_store(spark, args), seed_data)


@_command("check", *_STORE_OPTIONS)
def _check(spark: SparkSession, args: Namespace) -> None:
    """Show which required tables exist in the store, and their sizes."""
    bootstrap.inspect_tables(_open_store(spark, args)).show()


@_command("verify", *_STORE_OPTIONS)
def _verify(spark: SparkSession, args: Namespace) -> None:
    """Check key, referential and value constraints on the required tables, and fail on any violation."""
    report = integrity.violations(
        {name: _read_store_table(spark, args, name) for name in REQUIRED_TABLES}
    )
    if failures := report.filter("violations > 0").collect():
        lines = [
            f"{row.table_name}.{row.column_name}: {row.rule} in {row.violations} rows"
            for row in failures
        ]
        raise SystemExit("\n".join(sorted(lines)))


@_command("restore", "--data", *_STORE_OPTIONS)
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the valid rows of a backup into an empty store, and show row counts by outcome."""
    backups = {
        name: Inputs(spark, args.data).read(backup_name)
        for name, backup_name in RESTORED_TABLES.items()
    }
    outcomes = restore.restore(_open_store(spark, args), backups)
    outcomes.groupBy("table_name", "outcome").count().orderBy(
        "table_name", "outcome"
    ).show()


@_command("upsert-agents", *_INPUT_OPTIONS, *_STORE_OPTIONS)
def _upsert_agents(spark: SparkSession, args: Namespace) -> None:
    """Upsert a roster feed into the agents table."""
    roster.upsert_agents(
        _open_store(spark, args), _read_input(spark, args, "agent_feed")
    )


@_command("insert-queues", *_INPUT_OPTIONS, *_STORE_OPTIONS)
def _insert_queues(spark: SparkSession, args: Namespace) -> None:
    """Insert new queues from a queue feed."""
    roster.insert_queues(
        _open_store(spark, args), _read_input(spark, args, "queue_feed")
    )


@_command("roster-history", *_INPUT_OPTIONS, *_STORE_OPTIONS, "--output")
def _roster_history(spark: SparkSession, args: Namespace) -> None:
    """Update the roster history with the new versions in a feed."""
    roster.write_roster_history(
        _read_store_table(spark, args, "agents"),
        _read_input(spark, args, "agent_feed"),
        args.output,
    )


@_command("intake", *_FILE_STREAM_OPTIONS, "--topic", *_STORE_OPTIONS, *_STREAM_OPTIONS)
def _intake(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish events from a request log to the topic."""
    requests = _read_input_stream(spark, args, "intake_requests")
    topic = open_topic(spark, args.topic)
    return intake.start_publishing(
        requests, topic, _open_store(spark, args), args.checkpoint, args.every
    )


@_command("ingest", "--topic", *_STORE_OPTIONS, *_STREAM_OPTIONS, "--feed")
def _ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate calls from the topic and write them to the call history."""
    messages = open_topic(spark, args.topic).stream()
    return start_ingest(
        messages, _open_store(spark, args), args.checkpoint, args.every, args.feed
    )


@_command("bulk-load", *_INPUT_OPTIONS, *_STORE_OPTIONS)
def _bulk_load(spark: SparkSession, args: Namespace) -> None:
    """Load a backlog of decoded events into the call history."""
    history.bulk_load(_open_store(spark, args), _read_input(spark, args, "call_events"))


@_command("replay-quarantine", *_STORE_OPTIONS)
def _replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Ingest quarantined events that now pass validation."""
    print(
        f"{history.replay_quarantine(_open_store(spark, args)).count()} calls recovered"
    )


@_command("republish", *_STORE_OPTIONS, "--topic")
def _republish(spark: SparkSession, args: Namespace) -> None:
    """Republish the full call history to a topic."""
    calls_table = _open_store(spark, args).table("calls")
    open_topic(spark, args.topic).publish(
        calls_to_messages(calls_table.read()), f"history-{calls_table.version}"
    )


@_command("analyse", *_STORE_OPTIONS, "--at", *_RUN_OPTIONS)
def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Compute metrics once, by default as of the latest call's ingestion time."""
    analyser.run_once(_open_store(spark, args), args.at, _build_run_settings(args))


@_command(
    "schedule", *_FILE_STREAM_OPTIONS, *_STORE_OPTIONS, *_STREAM_OPTIONS, *_RUN_OPTIONS
)
def _schedule(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Compute metrics at a fixed interval (--beat) over a stream of ingested calls."""
    calls = _read_input_stream(spark, args, "calls")
    store = _open_store(spark, args)
    return schedule.start_schedule(
        calls, store, args.checkpoint, _build_run_settings(args), args.every
    )


@_command("backfill", *_STORE_OPTIONS, "--output", "--day", *_RUN_OPTIONS)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill metric runs for the full call history or for selected days."""
    analyser.backfill(
        _read_store_table(spark, args, "calls"),
        args.output,
        _build_run_settings(args),
        args.day,
    )


@_command("clean-up", *_STORE_OPTIONS, "--at", *_RUN_OPTIONS)
def _clean_up(spark: SparkSession, args: Namespace) -> None:
    """Delete metric rows older than the retention period."""
    analyser.delete_expired_metrics(
        _open_store(spark, args), args.at, _build_run_settings(args)
    )


@_command("dashboard", *_STORE_OPTIONS, "--output")
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's JSON documents: latest KPIs, directories and recent metrics."""
    dashboard.refresh_all(_open_store(spark, args), args.output)


@_command("live", "--topic", "--output", *_STREAM_OPTIONS, *_LIVE_OPTIONS)
def _live_snapshot(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain the live snapshot from the topic, using wall-clock time if --every is set."""
    messages = open_topic(spark, args.topic).stream()
    now_fn = clock.now if args.every else None
    return live.start_snapshot(
        messages,
        args.output,
        args.checkpoint,
        _build_live_settings(args),
        args.every,
        now_fn,
    )


@_command("live-feed", "--topic", "--output", *_STREAM_OPTIONS, *_LIVE_OPTIONS)
def _live_feed(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish one live snapshot per second, based on the topic's message timestamps."""
    messages = open_topic(spark, args.topic).stream()
    return live.start_feed(
        messages, args.output, args.checkpoint, _build_live_settings(args), args.every
    )


@_command("snapshot", "--input")
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Print the live snapshot as JSON, or null if it has expired."""
    snapshot = (
        live.read_snapshot(spark, args.input).selectExpr("to_json(struct(*))").first()
    )
    print(snapshot[0] if snapshot else "null")


@_command(
    "agent-states", *_FILE_STREAM_OPTIONS, "--output", *_STREAM_OPTIONS, *_LIVE_OPTIONS
)
def _agent_states(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track each agent's state from a stream of events."""
    events = _read_input_stream(spark, args, "call_events")
    return live.start_agent_states(
        events, args.output, args.checkpoint, _build_live_settings(args), args.every
    )


@_command("intake-counters", *_FILE_STREAM_OPTIONS, "--output", *_STREAM_OPTIONS)
def _intake_counters(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain per-minute counters from a stream of requests."""
    requests = _read_input_stream(spark, args, "intake_requests")
    return intake.start_counters(requests, args.output, args.checkpoint, args.every)


@_command("queue-windows", *_FILE_STREAM_OPTIONS, "--output", *_STREAM_OPTIONS)
def _queue_windows(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain sliding-window metrics per queue from a stream of calls."""
    calls = _read_input_stream(spark, args, "calls")
    return windows.start_queue_windows(
        calls, args.output, args.checkpoint, every=args.every
    )


@_command(
    "leaderboards", *_FILE_STREAM_OPTIONS, *_STORE_OPTIONS, "--output", *_STREAM_OPTIONS
)
def _leaderboards(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Rank the busiest agents per window from a stream of calls."""
    calls = _read_input_stream(spark, args, "calls")
    agents_table = _open_store(spark, args).table("agents")
    return windows.start_leaderboards(
        calls, agents_table, args.output, args.checkpoint, every=args.every
    )


@_command(
    "closed-intervals",
    *_FILE_STREAM_OPTIONS,
    *_STORE_OPTIONS,
    "--output",
    *_STREAM_OPTIONS,
)
def _closed_intervals(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish final metrics for each two-minute window from a stream of events."""
    events = _read_input_stream(spark, args, "call_events")
    dimension_tables = map(_open_store(spark, args).table, ("agents", "queues"))
    return windows.start_closed_intervals(
        events, *dimension_tables, args.output, args.checkpoint, every=args.every
    )


@_command("caller-sessions", *_FILE_STREAM_OPTIONS, "--output", *_STREAM_OPTIONS)
def _caller_sessions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Group a stream of calls into per-customer contact sessions."""
    calls = _read_input_stream(spark, args, "calls")
    return sessions.start_caller_sessions(
        calls, args.output, args.checkpoint, every=args.every
    )


@_command("band-alerts", *_FILE_STREAM_OPTIONS, "--output", *_STREAM_OPTIONS)
def _band_alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Monitor a stream of events and alert when a queue's SLA band changes."""
    events = _read_input_stream(spark, args, "call_events")
    return alerts.start_band_alerts(
        events, args.output, args.checkpoint, every=args.every
    )


@_command("overdue-callbacks", *_FILE_STREAM_OPTIONS, "--output", *_STREAM_OPTIONS)
def _overdue_callbacks(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Monitor a stream of events and alert on abandoned calls with no follow-up contact by the deadline."""
    events = _read_input_stream(spark, args, "call_events")
    return alerts.start_overdue_callbacks(
        events, args.output, args.checkpoint, every=args.every
    )


@_command(
    "catch-up",
    *_FILE_STREAM_OPTIONS,
    "--topic",
    *_STORE_OPTIONS,
    "--checkpoint",
    *_RUN_OPTIONS,
    *_LIVE_OPTIONS,
)
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Publish pending requests to the topic, ingest them into the call history, and compute metrics once."""
    _build_deployment(spark, args).catch_up()


@_command(
    "services",
    *_FILE_STREAM_OPTIONS,
    "--topic",
    *_STORE_OPTIONS,
    "--checkpoint",
    *_RUN_OPTIONS,
    *_LIVE_OPTIONS,
)
def _services(spark: SparkSession, args: Namespace) -> None:
    """Run the intake, history, live snapshot, metrics and dashboard services until interrupted."""
    services.supervise_services(_build_deployment(spark, args).services())


@_command("daily-totals", *_STORE_OPTIONS, "--output", "--through")
def _daily_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge newly ingested calls into the daily totals."""
    daily.merge_daily_totals(
        _read_store_table(spark, args, "calls"), args.output, args.through
    )


@_command("archive", *_STORE_OPTIONS, "--output", "--day")
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the call history by day, and show the manifest for the archived days."""
    daily.archive_calls(
        _read_store_table(spark, args, "calls"), args.output, args.day
    ).orderBy("day").show(366)


@_command("compact", *_STORE_OPTIONS)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files from past days, and list the folders of replaced files left by earlier runs."""
    store = _open_store(spark, args)
    daily.compact(store, before=clock.now())
    for folder in (f"{store.table(name).path}/{REPLACED_FOLDER}" for name in TABLES):
        if FileSystem(spark, folder).exists(folder):
            print(folder)


@_command("train", "model", *_STORE_OPTIONS, "--model-folder")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on the call history and save it."""
    models.train(args.model, _read_store_table(spark, args, "calls"), args.model_folder)


@_command(
    "score", "model", "--model-folder", *_INPUT_OPTIONS, *_STORE_OPTIONS, "--save"
)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score calls with a saved model."""
    calls = _read_input(spark, args, "calls")
    call_history = _read_store_table(spark, args, "calls")
    _save_or_show(
        models.score(args.model, args.model_folder, calls, call_history), args
    )


@_command("query", "name", "--data", "--save", "--format")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query or report."""
    _save_or_show(QUERIES[args.name](spark, args.data), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ringmeter", description="Call-event ingest, metrics and reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    queries_parser = subparsers.add_parser(
        "queries", help="List the named queries and reports, or describe one."
    )
    queries_parser.add_argument("name", nargs="?", **_OPTIONS["name"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        summaries = [
            f"{name:32}{query.__doc__.splitlines()[0]}"
            for name, query in QUERIES.items()
        ]
        print(inspect.getdoc(QUERIES[args.name]) if args.name else "\n".join(summaries))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ringmeter").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    if streaming_query := handler(
        SparkSession.getActiveSession() or build_session(), args
    ):
        streaming_query.awaitTermination()
