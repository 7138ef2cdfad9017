"""Command-line interface with one subcommand per job. Run it with `python -m mentionlake` or spark-submit."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mentionlake import feeds
from mentionlake.functions.times import utc_now
from mentionlake.jobs import (
    application,
    catalog,
    crawl,
    export,
    ingest,
    migrate,
    recovery,
    snapshots,
    upkeep,
)
from mentionlake.operators.sentiment import CORE_RULES, RuleSet
from mentionlake.operators.sentiment_phrases import FULL_RULES, listed_rules
from mentionlake.queries import all_queries
from mentionlake.schemas import CHANNELS, RESPONSES, SOCIAL_STAGING
from mentionlake.scratch import scratch_scope
from mentionlake.session import build_session
from mentionlake.sources.config import ConfigError, read_topics
from mentionlake.sources.database import Database
from mentionlake.sources.jdbc import JdbcSource
from mentionlake.sources.landed import scan_table
from mentionlake.sources.lexicon import read_lexicon
from mentionlake.sources.messages import MessageLog, open_log
from mentionlake.sources.table import Table
from mentionlake.streaming.downstream import LIVE_JOBS, edition, build_live_job
from mentionlake.streaming.ingest import QuietSpellSnapshots, ingest_new_messages
from mentionlake.streaming.service import drain, run_stream, small_state, stop_signal

Handler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _parse_utc_time(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key.strip(), value.strip()


_OPTIONS = {
    "--database": dict(required=True, help="folder of the database"),
    "--coins": dict(required=True, help="JSON file that lists the coins"),
    "--sources": dict(required=True, help="JSON file that lists the sources"),
    "--responses": dict(required=True, help="Parquet table of landed responses"),
    "--log": dict(required=True, help="message log: a folder, or kafka://HOST:PORT"),
    "--log-option": dict(
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for the log's reader",
    ),
    "--lexicon": dict(required=True, help="sentiment lexicon: Parquet, .tsv or .txt"),
    "--full-rules": dict(
        action="store_true", help="score idioms and special phrases too"
    ),
    "--on-error": dict(
        choices=(ingest.SKIP_ROW, ingest.ABORT_MESSAGE),
        default=ingest.SKIP_ROW,
        help="whether a bad or duplicate item also loses the rest of its page",
    ),
    "--social-site": dict(
        required=True, help="the site that permalinks are relative to, with its scheme"
    ),
    "--wire-desk": dict(action="store_true", help="ingest the WireDesk feed too"),
    "--load": dict(
        help="name of this load; a second run under the same name does nothing"
    ),
    "--channel": dict(required=True, choices=CHANNELS),
    "--staged": dict(
        required=True, help="Parquet table of rows with page_id and item_pos"
    ),
    "--checkpoint": dict(
        required=True, help="folder in which the stream keeps its progress"
    ),
    "--drain": dict(
        action="store_true", help="stop when the input has been read to its end"
    ),
    "--interval": dict(
        type=float, default=10, help="seconds between looks for new input"
    ),
    "--first-day": dict(
        type=date.fromisoformat, help="start of the period to report on"
    ),
    "--as-of": dict(type=_parse_utc_time, help="moment to report on, in UTC"),
    "--hours": dict(type=int, default=24, help="length of a snapshot's window"),
    "--first": dict(
        required=True, type=_parse_utc_time, help="end of the first snapshot"
    ),
    "--last": dict(
        required=True, type=_parse_utc_time, help="end of the last snapshot"
    ),
    "--every-hours": dict(type=int, default=12, help="time between snapshots"),
    "--corrected": dict(
        action="store_true", help="true figures instead of the inflated ones"
    ),
    "--output": dict(required=True, help="folder to write to"),
    "--jdbc-url": dict(required=True, help="JDBC url of the existing database"),
    "--jdbc-properties": dict(
        help="local file of KEY=VALUE lines, such as user and password"
    ),
    "name": dict(
        choices=sorted(all_queries()), metavar="NAME", help="one of: %(choices)s"
    ),
    "table": dict(choices=LIVE_JOBS, help="the table to maintain"),
    "statement": dict(help="Spark SQL over the database's tables"),
    "--batch": dict(
        required=True, help="name of the batch, which is applied only once"
    ),
    "--data": dict(required=True, help="folder of landed tables, or a database"),
    "--save": dict(
        help="new folder for the result as Parquet; otherwise its start is shown"
    ),
}
_LOG_OPTIONS = ("--log", "--log-option")
_INGEST_OPTIONS = (
    "--lexicon",
    "--full-rules",
    "--on-error",
    "--social-site",
    "--wire-desk",
)

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _load_scoring_config(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, RuleSet]:
    lexicon = read_lexicon(spark, args.lexicon)
    if not args.full_rules:
        return lexicon, CORE_RULES
    return lexicon, (
        FULL_RULES
        if lexicon.filter("kind IN ('idiom', 'mark')").isEmpty()
        else listed_rules(lexicon)
    )


def _open_message_log(args: argparse.Namespace) -> MessageLog:
    return open_log(args.log, dict(args.log_option))


def _build_ingest_options(
    spark: SparkSession, args: argparse.Namespace
) -> ingest.IngestOptions:
    enabled_feeds = [feeds.NYT, feeds.GUARDIAN, feeds.social_feed(args.social_site)]
    if args.wire_desk:
        enabled_feeds.append(feeds.WIRE_DESK)
    return ingest.IngestOptions(
        *_load_scoring_config(spark, args), enabled_feeds, args.on_error
    )


def _build_jdbc_source(args: argparse.Namespace) -> JdbcSource:
    lines = (
        Path(args.jdbc_properties).read_text().splitlines()
        if args.jdbc_properties
        else []
    )
    return JdbcSource(
        args.jdbc_url, dict(_parse_key_value(line) for line in lines if "=" in line)
    )


def _load_report(
    database: Database, load_ids: Sequence[str], args: argparse.Namespace
) -> DataFrame:
    print("\n".join(f"load {load_id}" for load_id in load_ids) or "nothing new")
    if args.on_error == ingest.ABORT_MESSAGE:
        ingest.find_abort_causes(database, *load_ids).drop("record").show(truncate=60)
    return ingest.load_report(database, *load_ids)


@_register_command("setup", "--database", "--coins")
def _setup(spark, args):
    """Create the missing tables and seed a new catalog."""
    catalog.setup_database(Database(spark, args.database), args.coins)


@_register_command("merge-catalog", "--database", "--coins")
def _merge_catalog(spark, args):
    """Sync the catalog with the config file, keeping all mentions."""
    return (
        catalog.merge_catalog(Database(spark, args.database), args.coins)
        .groupBy("action")
        .count()
    )


@_register_command("reset", "--database", "--coins")
def _reset(spark, args):
    """Truncate the mention, metrics and derived tables and reload the catalog."""
    return catalog.reset_catalog(Database(spark, args.database), args.coins)


@_register_command("import", "--database", "--jdbc-url", "--jdbc-properties")
def _import(spark, args):
    """Import the catalog, mentions and metrics history from a relational database."""
    for table, row_count in migrate.import_database(
        _build_jdbc_source(args), Database(spark, args.database)
    ).items():
        print(f"{table}: {row_count} rows")


@_register_command(
    "take-over",
    "--database",
    "--jdbc-url",
    "--jdbc-properties",
    *_LOG_OPTIONS,
    *_INGEST_OPTIONS,
    "--as-of",
)
def _migrate_deployment(spark, args):
    """Import a running deployment, ingest its message log and append a snapshot."""
    imported_counts = migrate.take_over(
        _build_jdbc_source(args),
        Database(spark, args.database),
        _open_message_log(args),
        _build_ingest_options(spark, args),
        args.social_site,
        args.as_of or utc_now(),
    )
    for table, row_count in imported_counts.items():
        print(f"{table}: {row_count} rows")


@_register_command("manifest", "--sources", "--coins", "--output")
def _write_manifest(spark, args):
    """Write the manifest of search requests for the next crawl."""
    return (
        crawl.write_manifest(spark, args.sources, args.coins, args.output)
        .groupBy("topic")
        .count()
    )


@_register_command("publish", "--responses", *_LOG_OPTIONS)
def _publish(spark, args):
    """Tag landed responses with their coin and publish them."""
    result = crawl.publish_responses(
        scan_table(spark, args.responses, RESPONSES), _open_message_log(args)
    )
    print(f"published {result.published}, skipped {result.skipped}")
    return result.skipped_responses if result.skipped else None


@_register_command("ingest", "--database", *_LOG_OPTIONS, *_INGEST_OPTIONS)
def _ingest(spark, args):
    """Ingest mentions from messages added to the log since the last ingest or run."""
    database = Database(spark, args.database)
    load_ids = ingest_new_messages(
        database, _open_message_log(args), _build_ingest_options(spark, args)
    )
    return _load_report(database, load_ids, args)


@_register_command("replay", "--database", "--lexicon", "--full-rules")
def _replay(spark, args):
    """Reprocess items rejected for an unknown coin that has since been added to the catalog."""
    database = Database(spark, args.database)
    recovery.replay_rejects(
        database, ingest.IngestOptions(*_load_scoring_config(spark, args))
    )
    return (
        recovery.reject_outcomes(database)
        .filter("reason = 'unknown_coin'")
        .groupBy("outcome")
        .count()
    )


@_register_command("validate", "--database", "--channel", "--staged", "--output")
def _validate(spark, args):
    """Split flattened rows into accepted and rejected sets without loading them."""
    coins = Database(spark, args.database).catalog.read()
    staged = spark.read.parquet(args.staged)
    return (
        ingest.validate_staged(staged, args.channel, coins, args.output)
        .rejected.groupBy("problem")
        .count()
    )


@_register_command(
    "load", "--database", "--channel", "--staged", "--on-error", "--load"
)
def _load(spark, args):
    """Bulk-load flattened rows into a mention table."""
    database = Database(spark, args.database)
    staged = spark.read.parquet(args.staged)
    options = ingest.IngestOptions(on_error=args.on_error)
    load_id = ingest.append_mentions(
        database, args.channel, staged, options=options, load=args.load
    )
    return _load_report(database, [load_id], args)


@_register_command(
    "stream",
    "--database",
    "--sources",
    *_LOG_OPTIONS,
    *_INGEST_OPTIONS,
    "--checkpoint",
    "--drain",
    "--interval",
)
def _stream(spark, args):
    """Ingest continuously, with a snapshot for each idle period. SIGTERM stops it cleanly."""
    messages = _open_message_log(args).subscribe(
        spark, read_topics(spark, args.sources)
    )
    idle_snapshots = QuietSpellSnapshots(Database(spark, args.database))
    writer = idle_snapshots.stream_metrics(
        messages, _build_ingest_options(spark, args), args.checkpoint
    )
    if args.drain:
        drain(writer)
        idle_snapshots.take_due(silent_until=datetime.max)
    else:
        with stop_signal() as stop:
            run_stream(writer, stop, args.interval, on_idle=idle_snapshots.take_due)


@_register_command(
    "live", "table", "--database", "--checkpoint", "--drain", "--interval"
)
def _stream_live_table(spark, args):
    """Keep a live table or an alerts table up to date as mentions are stored, rescored or reset."""
    job_args = (args.table, Database(spark, args.database))
    with small_state(spark):
        if args.drain:
            return drain(build_live_job(*job_args, args.checkpoint))
        with stop_signal() as stop:
            while not stop.is_set():
                start_version = edition(*job_args)
                run_stream(
                    build_live_job(*job_args, args.checkpoint),
                    stop,
                    args.interval,
                    outdated=lambda: edition(*job_args) != start_version,
                )


@_register_command(
    "dashboard",
    "--database",
    "--output",
    "--as-of",
    "--corrected",
    "--drain",
    "--interval",
)
def _refresh_dashboard(spark, args):
    """Refresh the JSON panels at every interval, by default as of the current time; with --drain, only once."""
    database = Database(spark, args.database)
    with stop_signal() as stop:
        while True:
            export.refresh_dashboard(
                database, args.output, args.as_of, not args.corrected
            )
            print(export.get_current_refresh_dir(spark, args.output))
            if args.drain or stop.wait(args.interval):
                break


@_register_command("snapshot", "--database", "--as-of", "--hours", "--corrected")
def _snapshot(spark, args):
    """Append a metrics snapshot, by default as of now."""
    database = Database(spark, args.database)
    as_of = args.as_of or utc_now()
    snapshots.append_metrics(
        database.metrics, database.state(), as_of, args.hours, not args.corrected
    )


@_register_command(
    "backfill",
    "--database",
    "--first",
    "--last",
    "--every-hours",
    "--hours",
    "--corrected",
)
def _backfill(spark, args):
    """Rebuild a range of metrics snapshots."""
    database = Database(spark, args.database)
    snapshots.backfill_metrics(
        database.metrics,
        database.state(),
        args.first,
        args.last,
        every=timedelta(hours=args.every_hours),
        hours=args.hours,
        compat=not args.corrected,
    )


@_register_command("export", "--database", "--output", "--as-of", "--corrected")
def _export(spark, args):
    """Write the seven dashboard panels as JSON, by default as of now."""
    tables = Database(spark, args.database).state()
    export.export_dashboard(
        tables, args.as_of or utc_now(), args.output, not args.corrected
    )
    print(export.get_current_refresh_dir(spark, args.output))


@_register_command("old-refreshes", "--output")
def _list_old_refreshes(spark, args):
    """List the dashboard refresh directories that are no longer served."""
    for directory in export.list_superseded_refresh_dirs(spark, args.output):
        print(directory)


@_register_command("rescore", "--database", "--lexicon", "--full-rules")
def _rescore(spark, args):
    """Recompute sentiment scores for all stored mentions."""
    database = Database(spark, args.database)
    return upkeep.rescore_mentions(
        database, *_load_scoring_config(spark, args)
    ).orderBy("channel", "fetch_day")


@_register_command("engagement", "--database", "--staged", "--batch")
def _upsert_engagement(spark, args):
    """Upsert re-crawled scores and comment counts into the engagement table."""
    database = Database(spark, args.database)
    upkeep.seed_engagement(database, database.social.read())
    upkeep.upsert_engagement(
        database, scan_table(spark, args.staged, SOCIAL_STAGING), args.batch
    )


@_register_command("rollup", "--database", "--batch")
def _rollup(spark, args):
    """Merge mentions from the load named by --batch into the daily rollup."""
    database = Database(spark, args.database)
    if not any(table.has_load(args.batch) for table in database.mentions.values()):
        raise ConfigError(f"no mention table has a load named {args.batch}")
    new_mentions = (
        table.read_load(args.batch) for table in (database.news, database.social)
    )
    upkeep.merge_daily_rollup(database, *new_mentions, args.batch)


@_register_command("compact", "--database")
def _compact(spark, args):
    """Compact each table's loads and list the obsolete directories."""
    for directory in upkeep.compact_database(Database(spark, args.database)):
        print(directory)


@_register_command(
    "run", "--database", "--responses", *_LOG_OPTIONS, *_INGEST_OPTIONS, "--as-of"
)
def _run(spark, args):
    """Publish, ingest, snapshot and show the coin overview."""
    return application.run_pipeline(
        Database(spark, args.database),
        scan_table(spark, args.responses, RESPONSES),
        _open_message_log(args),
        _build_ingest_options(spark, args),
        args.as_of or utc_now(),
    ).orderBy("position")


@_register_command("query", "name", "--data", "--first-day", "--as-of", "--save")
def _query(spark, args):
    """Run a predefined query without modifying the data directory. On a database, --as-of defaults to now."""
    query = all_queries()[args.name]
    period_kwargs = {
        name: getattr(args, name)
        for name in ("first_day", "as_of")
        if getattr(args, name)
    }
    query_params = inspect.signature(query).parameters.keys()
    if unsupported_params := period_kwargs.keys() - query_params:
        raise ConfigError(
            f"{args.name} does not depend on {' or '.join(sorted(unsupported_params))}"
        )
    if Table.exists_at(spark, Database(spark, args.data).catalog.path):
        as_of = args.as_of or utc_now()
        defaults = {"as_of": as_of, "first_day": as_of.date() - timedelta(days=30)}
        period_kwargs = {
            name: defaults[name] for name in defaults.keys() & query_params
        } | period_kwargs
    result = query(spark, args.data, **period_kwargs)
    return result.write.parquet(args.save) if args.save else result


@_register_command("sql", "statement", "--database", "--save")
def _sql(spark, args):
    """Run a SQL query on the current state of the database."""
    upkeep.register_views(Database(spark, args.database))
    result = spark.sql(args.statement)
    return result.write.parquet(args.save) if args.save else result


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mentionlake", description="Ingest, score and report on mentions of coins."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            report = args.handler(spark, args)
            if report is not None:
                report.show(100, truncate=60)
    except (ConfigError, FileNotFoundError) as exc:
        print(f"mentionlake: {exc}", file=sys.stderr)
        return 1
    return 0
