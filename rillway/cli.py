"""CLI with one subcommand per job, plus ``plan`` to run any job or report on a folder of recorded tables.

Options are generated from each job's signature, so the two stay in sync. DataFrame parameters become
options that specify the input source.
"""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import rillway
from rillway.jobs import (
    change_feeds,
    compaction,
    enrichment,
    ingest,
    query_health,
    registration_counts,
    registration_streams,
    sales_and_signups,
    sales_totals,
    stored_counts,
    topics,
    trailing_counts,
    user_folder,
    user_table,
)
from rillway.plans.catalog import get_all_plans
from rillway.schemas import USER, USER_CORRECTION
from rillway.session import build_session
from rillway.sinks.console import PREVIEW_ROWS, show
from rillway.sources.change_feeds import ChangeFeed
from rillway.sources.files import read_folder, read_table
from rillway.sources.topics import Subscription, read_archive, stream_topics
from rillway.streaming.monitoring import exporting_progress, stream_progress_log

JOBS = (
    topics.tail_topic,
    topics.archive_topics,
    compaction.compact_archive,
    topics.keep_latest_values,
    topics.track_positions,
    ingest.ingest_registrations,
    ingest.ingest_sales,
    ingest.store_rejects,
    user_folder.explore_users,
    user_folder.split_on_missing,
    user_folder.replay_user_files,
    user_folder.load_user_files,
    user_table.merge_corrections,
    user_table.merge_deliveries,
    user_table.upsert_registrations,
    user_table.keep_registered_users,
    registration_counts.count_recent,
    registration_counts.maintain_country_table,
    registration_counts.count_daily,
    registration_counts.count_sliding,
    registration_counts.serve_counts,
    registration_counts.estimate_daily,
    trailing_counts.publish_trailing_counts,
    trailing_counts.maintain_trailing_table,
    trailing_counts.count_by_wall_clock,
    registration_streams.publish_first_registrations,
    registration_streams.publish_new_ids,
    registration_streams.publish_once_per_period,
    registration_streams.divert_late,
    enrichment.enrich_sales,
    enrichment.enrich_from_growing_folder,
    enrichment.summarize_known_ids,
    enrichment.screen_unknown_users,
    sales_totals.keep_user_totals,
    sales_totals.publish_closed_hours,
    sales_totals.keep_visits,
    sales_totals.keep_revenue_by_country,
    sales_totals.restate_revenue,
    sales_totals.summarize_buyers,
    sales_and_signups.match_early_sales,
    sales_and_signups.retry_unknown_users,
    change_feeds.follow_changes,
    change_feeds.join_feed,
    change_feeds.replicate,
    change_feeds.count_users_from_changes,
    change_feeds.write_history,
    change_feeds.dump_table,
    stored_counts.recount_all_days,
    stored_counts.backfill_days,
    stored_counts.fold_in_totals,
    query_health.watch_progress,
)

# Maps each message stream parameter to its CLI option prefix.
_TOPIC_INPUTS = {"messages": "", "sale_messages": "sale-", "user_messages": "user-"}
_TOPIC_OPTION_NAMES = ("source", "topic", "pattern", "since", "batch_size", "charset")

# Maps each path-based input parameter to its CLI option and reader function.
_PATH_INPUTS: dict[str, tuple[str, Callable[[SparkSession, str], object]]] = {
    "archived": ("--archive", read_archive),
    "feed": ("--feed", ChangeFeed.open),
    "progress_events": ("--progress-log", stream_progress_log),
    "updates": (
        "--updates",
        lambda spark, path: read_table(spark, path, USER_CORRECTION),
    ),
    "user_rows": ("--user-folder", lambda spark, path: read_folder(spark, path, USER)),
}

_HELP = {
    "checkpoint": "restart location; one per job, on shared storage",
    "clock": "a fixed time, in ISO 8601, to use instead of the wall clock",
    "files": "number of files to write; by default one per task",
    "files_per_batch": "most files in one batch",
    "folder": "folder of user files",
    "keys": "key columns of the table",
    "lateness": "how far behind the newest event one may be, such as 24h",
    "output": "path of the table to write",
    "period": "a length of time, such as 90m or 24h",
    "show_rows": "rows to preview per batch; without a number all are printed uncut",
    "table": "path of the table",
    "trigger": "interval between batches, such as '10 seconds', or 'available-now' to catch up and exit",
}
_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``30m``, ``24h`` or ``7d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if match is None:
        raise argparse.ArgumentTypeError(
            f"expected a number followed by s, m, h or d, not {text!r}"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


_OPTION_TYPES: dict[str, dict[str, Any]] = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": argparse.BooleanOptionalAction},
    "timedelta": {"type": duration},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rillway", description=rillway.__doc__)
    parser.add_argument(
        "--log-level", default="WARN", help="Spark's log level (default: %(default)s)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "`")
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
        )
        job_parser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_options(job_parser, parameter)

    plan_parser = subparsers.add_parser(
        "plan", help="Run a job or report over a folder of recorded tables."
    )
    plan_parser.add_argument(
        "name", choices=get_all_plans(), metavar="NAME", help="one of: %(choices)s"
    )
    plan_parser.add_argument(
        "--data", required=True, help="folder of the recorded tables"
    )
    plan_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the result is shown",
    )
    plan_parser.add_argument("--show-rows", type=int, default=PREVIEW_ROWS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark_conf = {"spark.log.level": args.log_level}
    spark = SparkSession.getActiveSession() or build_session(
        f"rillway {args.command}", spark_conf
    )
    with exporting_progress(spark):
        if args.command == "plan":
            _run_plan(spark, args)
        else:
            _run_job(spark, args)


def _get_job_parameters(job: Callable[..., object]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    if name in _TOPIC_INPUTS:
        prefix = f"--{_TOPIC_INPUTS[name]}"
        parser.add_argument(
            f"{prefix}source",
            required=True,
            help="kafka://host:port, or an archive's path",
        )
        topic_group = parser.add_mutually_exclusive_group()
        topic_group.add_argument(
            f"{prefix}topic", nargs="+", default=(), help="names of the topics to read"
        )
        topic_group.add_argument(
            f"{prefix}pattern",
            help="regular expression for the names of the topics to read",
        )
        parser.add_argument(
            f"{prefix}since", type=datetime.fromisoformat, help="start at this time"
        )
        parser.add_argument(
            f"{prefix}batch-size",
            type=int,
            help="most messages (archive: bytes) per batch",
        )
        parser.add_argument(
            f"{prefix}charset",
            nargs="+",
            default=(),
            help="charsets to try on each payload",
        )
    elif name in _PATH_INPUTS:
        parser.add_argument(
            _PATH_INPUTS[name][0], dest=name, required=True, metavar="PATH"
        )
    elif name != "spark":
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            help=_HELP.get(name, "") + ("" if required else " (default: %(default)s)"),
            **_OPTION_TYPES[parameter.annotation.removesuffix(" | None")],
        )


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> object:
    if name == "spark":
        return spark
    if name in _TOPIC_INPUTS:
        prefix = _TOPIC_INPUTS[name].replace("-", "_")
        source, *subscription_args = (
            getattr(args, prefix + option) for option in _TOPIC_OPTION_NAMES
        )
        return stream_topics(
            spark, source, Subscription(*subscription_args), f"{args.checkpoint}/{name}"
        )
    value = getattr(args, name)
    return _PATH_INPUTS[name][1](spark, value) if name in _PATH_INPUTS else value


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.job(
        *[_resolve_argument(spark, args, p.name) for p in _get_job_parameters(args.job)]
    )
    if isinstance(result, StreamingQuery):
        try:
            result.awaitTermination()
        finally:
            result.stop()


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df: DataFrame = get_all_plans()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        show(result_df, args.name, args.show_rows)
