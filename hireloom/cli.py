"""Command-line interface to run a batch job, stream or query, or inspect a stored table."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hireloom.plans import (
    applicants,
    bulk,
    campaigns,
    daily_run,
    feed,
    intake,
    learning,
    maintenance,
    monitor,
    posting,
    privacy,
    reports,
    resume_folder,
    vacancies,
)
from hireloom.queries import catalog
from hireloom.queries.common import EXAMPLE
from hireloom.session import build_session
from hireloom.settings import Settings
from hireloom.sources.scratch import scratch_scope
from hireloom.sources.warehouse import Warehouse
from hireloom.streaming import applications as application_streams
from hireloom.streaming import campaigns as campaign_streams
from hireloom.streaming import postings as posting_streams
from hireloom.streaming.runner import TriggerConfig

# Read secrets from environment variables to keep them out of files and process listings.
WEBHOOK_SECRET_ENV_VAR = "HIRELOOM_WEBHOOK_SECRET"
FORMER_SECRETS_ENV_VAR = "HIRELOOM_FORMER_SECRETS"
EXPORT_KEY_ENV_VAR = "HIRELOOM_EXPORT_KEY"

JOBS: dict[str, Callable[..., Any]] = {
    "daily-run": daily_run.run_day,
    "daily-monitor": monitor.run_daily_monitor,
    "merge-job-changes": vacancies.merge_job_changes,
    "import-jobs": vacancies.import_jobs_csv,
    "status-history": vacancies.build_status_history,
    "audit-trail": vacancies.build_audit_trail,
    "post-jobs": posting.post_jobs,
    "queue-requests": posting.queue_requests,
    "sync-statuses": posting.sync_statuses,
    "expire-postings": posting.expire_closed_postings,
    "enrich-postings": posting.enrich_postings,
    "backfill-board-ids": posting.backfill_board_ids,
    "rebuild-feed": feed.rebuild_feed,
    "deliver-feed": feed.deliver_as_one_document,
    "audit-served-feed": feed.audit_served_feed,
    "validate-feeds": feed.validate_fetched_feeds,
    "read-feeds": feed.read_fetched_feeds,
    "intake": intake.take_in_applications,
    "replay-rejected": intake.replay_rejected_events,
    "store-resume-files": resume_folder.store_resume_files,
    "import-applications": intake.import_applications,
    "decode-applications": intake.decode_applications,
    "catalog-resumes": intake.catalog_resumes,
    "notify-hr": intake.notify_hr,
    "ensure-sources": intake.ensure_sources,
    "bulk-requests": bulk.run_requests,
    "start-campaigns": campaigns.start_campaigns,
    "launch-campaigns": campaigns.launch_campaigns,
    "evaluate-campaigns": campaigns.evaluate_campaigns,
    "clone-winners": campaigns.clone_winners,
    "roll-out-winners": campaigns.roll_out_winners,
    "suggest-wording": campaigns.suggest_wording,
    "store-applicants": applicants.store_by_day,
    "remove-duplicates": applicants.remove_duplicates,
    "expire-personal-data": privacy.expire_personal_data,
    "locate-candidate-data": privacy.locate_candidate_data,
    "export-candidate-data": privacy.export_candidate_data,
    "erase-candidate-data": privacy.erase_candidate_data,
    "export-pseudonymized": privacy.export_pseudonymized,
    "analytics-report": reports.write_analytics_report,
    "posting-dashboard": reports.write_posting_dashboard,
    "integration-stats": reports.write_integration_stats,
    "application-cube": reports.write_application_cube,
    "export-report": reports.export_integration_report,
    "train-candidate-score": learning.train_candidate_score,
    "train-job-demand": learning.train_job_demand,
    "train-job-category": learning.train_job_category,
    "score-applicants": learning.score_applicants,
    "predict-demand": learning.predict_demand,
    "classify-jobs": learning.classify_jobs,
    "cluster-deliveries": maintenance.cluster_deliveries,
    "merge-small-files": maintenance.merge_small_files,
    "compact": maintenance.compact_table,
    "list-superseded": maintenance.list_superseded,
}

STREAMS: dict[str, Callable[..., Any]] = {
    "applications": application_streams.take_in_applications,
    "application-counts": application_streams.count_applications,
    "attach-resumes": application_streams.attach_resumes,
    "job-postings": posting_streams.post_saved_jobs,
    "settle-postings": posting_streams.settle_postings,
    "failure-alerts": posting_streams.alert_on_failures,
    "api-publishing": posting_streams.publish_by_api,
    "live-feed": posting_streams.keep_feed_live,
    "campaign-transitions": campaign_streams.follow_transitions,
    "campaign-lifecycle": campaign_streams.run_lifecycle,
}


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_FILTERS = ("company", "department", "status", "job_id", "source")
# Options forwarded to the parameter of the same name, as (type, help text).
_FORWARDED_OPTIONS = {
    **{name: (str, f"only rows with this {name}") for name in _FILTERS},
    "limit": (int, "how many jobs to pick"),
    "path": (str, "the files to load or import"),
    "downloads": (str, "the folder into which the downloader has put resumes"),
    "cutoff": (_parse_timestamp, "use only what was known before this time"),
    "table": (str, "the table to compact, or whose small files to merge"),
    "held_out_days": (int, "train without this many of the latest days"),
}
# Options that load a Parquet table into the parameter of the same name, as (schema, help text).
_TABLE_OPTIONS = {
    "selection": ("job_id string", "whose job_id column names the jobs to work on"),
    "emails": (
        "email string",
        "whose email column names the candidates to export or erase",
    ),
    "listing": (
        resume_folder.LISTING_SCHEMA,
        "that lists the downloads, each with its file",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="hireloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, choices: Mapping[str, Callable]
    ) -> Callable[..., Any]:
        epilog_lines = (
            f"  {key:28} {func.__doc__.splitlines()[0]}"
            for key, func in choices.items()
        )
        add_arg = subparsers.add_parser(
            name,
            help=help_text,
            epilog="\n".join(epilog_lines),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        ).add_argument
        add_arg("name", choices=choices or None, metavar="NAME")
        add_arg("--input", required=True, help="the folder of the input tables")
        add_arg(
            "--warehouse",
            required=name != "query",
            help="the folder for all that jobs write",
        )
        add_arg("--master", help="the Spark master, unless spark-submit sets it")
        if name != "stream":
            add_arg(
                "--output",
                help="a new Parquet folder for the result, instead of showing it",
            )
        if name in ("run", "stream"):
            add_arg(
                "--site",
                help="the folder that the careers site serves, to keep the feed in",
            )
        if name != "show":
            add_arg(
                "--settings",
                type=Path,
                required=name != "query",
                help="a TOML file of settings",
            )
            add_arg(
                "--as-of",
                type=_parse_timestamp,
                help="the run's time; else the file's, else now",
            )
        if name == "query":
            add_arg(
                "--example",
                action="store_true",
                help="use the example data's settings and keys",
            )
        return add_arg

    add_run_arg = add_command("run", "run a batch job and publish its changes", JOBS)
    for name, (_, help_text) in _TABLE_OPTIONS.items():
        add_run_arg(f"--{name}", help=f"a Parquet table {help_text}")
    add_run_arg(
        "--validate",
        action="store_true",
        help="check a rebuilt feed before publishing it",
    )
    for add_arg in (
        add_run_arg,
        add_command("query", "answer a query without changing anything", catalog()),
    ):
        add_arg(
            "--from",
            dest="first",
            type=date.fromisoformat,
            help="the first day to cover",
        )
        add_arg(
            "--to", dest="last", type=date.fromisoformat, help="the last day to cover"
        )
        for name, (arg_type, help_text) in _FORWARDED_OPTIONS.items():
            add_arg(f"--{name.replace('_', '-')}", type=arg_type, help=help_text)
    add_stream_arg = add_command("stream", "run a stream", STREAMS)
    add_stream_arg(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    add_stream_arg(
        "--files-per-batch", type=int, help="the most files of one input in a batch"
    )
    add_stream_arg(
        "--with-counts",
        action="store_true",
        help="keep the application counts current too",
    )
    add_command(
        "show",
        "read a stored table, or list the folders of a feed, export or model",
        {},
    )
    return parser


def load_settings(path: Path, as_of: datetime | None) -> Settings:
    """Load settings from a TOML file, filling in secrets from environment variables."""
    config = tomllib.loads(path.read_text(encoding="utf-8"))
    config["as_of"] = as_of or config.get("as_of") or datetime.now(timezone.utc)
    config.setdefault("webhook_secret", os.environ.get(WEBHOOK_SECRET_ENV_VAR))
    config.setdefault(
        "former_secrets", os.environ.get(FORMER_SECRETS_ENV_VAR, "").split()
    )
    config.setdefault("export_key", os.environ.get(EXPORT_KEY_ENV_VAR))
    return Settings(**config)


def _resolve_settings(options: Mapping[str, Any]) -> Settings:
    """Resolve run settings. The example secrets and `as_of` time are opt-in, never a fallback."""
    if options["settings"]:
        return load_settings(options["settings"], options["as_of"])
    if options.get("example"):
        return replace(EXAMPLE, as_of=options["as_of"] or EXAMPLE.as_of)
    raise SystemExit(
        f"{options['name']} needs --settings, or --example for the example data"
    )


def _build_job_kwargs(
    spark: SparkSession, func: Callable, options: Mapping[str, Any]
) -> dict[str, Any]:
    """Map CLI options to keyword arguments for `func`. Exit on unsupported or missing options."""
    parameters = inspect.signature(func).parameters
    has_date_range = options.get("first") or options.get("last")
    needs_settings = (
        has_date_range or options["command"] != "query" or "settings" in parameters
    )
    settings = _resolve_settings(options) if needs_settings else None
    # Set omitted filters to None so that a query's example defaults don't apply.
    kwargs = dict.fromkeys(parameters.keys() & {*_FILTERS, "created"})
    kwargs |= {
        name: options[name]
        for name in _FORWARDED_OPTIONS
        if options.get(name) is not None
    }
    if "settings" in parameters:
        kwargs["settings"] = settings
    if "pace" in parameters:
        kwargs["pace"] = TriggerConfig(options["every"], options["files_per_batch"])
    kwargs |= {name: True for name in ("validate", "with_counts") if options.get(name)}
    if "site" in parameters and options["site"]:
        kwargs["site"] = options["site"]
    for name, (schema, _) in _TABLE_OPTIONS.items():
        if options.get(name):
            kwargs[name] = spark.read.schema(schema).parquet(options[name])

    required = {
        name for name, param in parameters.items() if param.default is param.empty
    }
    if "created" in required or has_date_range:
        kwargs["created"] = settings.report_range(options["first"], options["last"])
    if unsupported := kwargs.keys() - parameters.keys():
        raise SystemExit(
            f"{options['name']} has no use for: {', '.join(sorted(unsupported))}"
        )
    if (
        missing := (required & {*_FORWARDED_OPTIONS, *_TABLE_OPTIONS, "site"})
        - kwargs.keys()
    ):
        raise SystemExit(f"{options['name']} needs --{', --'.join(sorted(missing))}")
    return kwargs


def _execute(spark: SparkSession, options: argparse.Namespace) -> object:
    site = getattr(options, "site", None)
    warehouse = options.warehouse and Warehouse(
        spark, options.warehouse, options.input, site
    )
    if options.command == "show":
        snapshot = warehouse.snapshot()
        name = options.name
        return (
            "\n".join(snapshot.paths(name))
            if snapshot.holds_files(name)
            else snapshot.read(name)
        )
    func = {"run": JOBS, "stream": STREAMS, "query": catalog()}[options.command][
        options.name
    ]
    kwargs = _build_job_kwargs(spark, func, vars(options))
    if options.command == "query":
        return func(spark, warehouse or options.input, **kwargs)
    if options.command == "stream":
        return func(warehouse, **kwargs).awaitTermination()
    if "warehouse" in inspect.signature(func).parameters:
        return func(warehouse, **kwargs)
    return warehouse.run(func, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or write its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hireloom").setLevel(logging.INFO)
    spark = build_session(options.master)
    with scratch_scope(spark):
        result = _execute(spark, options)
        if isinstance(result, intake.IntakeResult):
            result = result.outcomes
        if not isinstance(result, DataFrame):
            print("Done" if result is None else result)
        elif options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=60)
