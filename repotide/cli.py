"""Run a job against a warehouse from the command line or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame

from repotide.ingest import landing, payloads, repairs
from repotide.ingest.ledger import reset_loads, get_ledger_table
from repotide.ingest.loader import Hints, ingest
from repotide.learning import churn, forecast, recommend, rhythm
from repotide.plans import maintenance, quality, screening, upkeep
from repotide.plans.marts import MARTS
from repotide.plans.refresh import refresh, transform
from repotide.plans.staging import STAGING_VIEWS, build_staging_view
from repotide.reports import (
    audience,
    commits,
    contributors,
    growth,
    health,
    network,
    reconciliation,
)
from repotide.session import build_session
from repotide.sources.catalog import publish_table
from repotide.sources.folders import read_landing_table
from repotide.sources.resources import HINT_TYPES, PAGED_RESOURCES, RESOURCES
from repotide.sources.schemas import RAW_TABLES
from repotide.sources.warehouse import Warehouse
from repotide.streaming import activity, patterns
from repotide.streaming.hourly import refresh_stream

REPORTS = {
    report.__name__: report
    for report in (
        audience.audience_sketches,
        audience.approx_audience,
        audience.dim_accounts,
        audience.engagement_funnel,
        churn.predict_contributor_churn,
        commits.approx_merge_lag,
        commits.commit_calendar,
        commits.commit_punch_card,
        commits.commit_star_momentum,
        commits.lifetime_commit_trend,
        commits.weekday_totals,
        contributors.contributor_concentration,
        contributors.contributor_retention,
        contributors.global_leaderboard,
        contributors.total_contributions,
        forecast.forecast_monthly_stars,
        growth.daily_growth,
        growth.growth_rollup,
        growth.star_growth_change,
        growth.star_history,
        growth.star_milestones,
        growth.star_spikes,
        growth.trending_repos,
        health.overview_daily_change,
        health.repo_scorecard,
        health.source_freshness,
        landing.page_completeness,
        landing.request_quota_report,
        landing.resolve_attempts,
        network.approx_similar_repos,
        network.fork_lineage,
        network.related_repos,
        network.repo_influence,
        network.resolve_author_identities,
        payloads.infer_records,
        payloads.schema_drift_report,
        recommend.recommend_repos,
        reconciliation.check_week_children,
        reconciliation.check_week_labels,
        reconciliation.reconcile_commit_activity,
        reconciliation.reconcile_overview,
        repairs.contributor_snapshot_diff,
        rhythm.cluster_weekday_profiles,
        upkeep.compact_stargazers,
        upkeep.overview_history,
    )
}

STREAMS = {
    "refresh": refresh_stream,
    "star_growth": activity.stream_star_growth,
    "hourly_activity": activity.stream_hourly_activity,
    "latest_overview": activity.stream_latest_overview,
    "commit_dedup": patterns.stream_commit_dedup,
    "commit_sessions": patterns.stream_commit_sessions,
    "star_to_fork": patterns.stream_star_to_fork,
}

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if `check` finds failures, or if `screen` does not publish."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("repotide").setLevel(logging.INFO)
    namespaces = options.raw_namespace, options.mart_namespace
    warehouse = Warehouse(
        build_session(), options.warehouse, *namespaces, options.buckets
    )
    warehouse.create_namespaces()
    match options.command:
        case "import":
            reset_loads(warehouse, options.resources)
            warehouse.copy_from(options.folder, *options.resources)
        case "forget-loads":
            reset_loads(warehouse, options.resources, options.since)
        case "divide-by-month":
            maintenance.declare_layouts(warehouse)
        case "ingest":
            run = ingest(
                warehouse,
                _read_responses(warehouse, options),
                options.resources,
                options.guarded,
                _collect_hints(options),
            )
            _show_loads(run.entries)
        case "transform":
            transform(warehouse)
        case "refresh":
            _show_loads(
                refresh(
                    f"{options.landing}/responses",
                    warehouse,
                    options.guarded,
                    _collect_hints(options),
                ).entries
            )
        case "loads":
            _show_loads(get_ledger_table(warehouse).read())
        case "screen":
            return _run_screening(warehouse)
        case "stream" if options.name == "refresh":
            refresh_stream(
                options.landing, warehouse, options.guarded, _collect_hints(options)
            )
        case "stream":
            STREAMS[options.name](options.landing, warehouse)
        case "check":
            return _run_checks(warehouse)
        case "report":
            report_df = _run_report(REPORTS[options.name], warehouse, options)
            _show(publish_table(report_df, options.name, warehouse.mart_namespace))
        case "backfill-commits":
            _show(
                repairs.backfill_missed_commits(
                    warehouse, _read_responses(warehouse, options)
                )
            )
        case "sync-stars":
            _show(
                repairs.sync_removed_stars(
                    warehouse, _read_responses(warehouse, options)
                )
            )
        case "compact":
            maintenance.compact_warehouse(warehouse, options.resources)
        case "superseded":
            for folder in warehouse.superseded():
                print(folder)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="repotide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    shared_options = {
        "--landing": {
            "required": True,
            "help": "folder with a subfolder of Parquet files for each landed table",
        },
        "--resources": {"nargs": "+", "choices": RESOURCES, "default": list(RESOURCES)},
        "--guarded": {
            "nargs": "+",
            "choices": PAGED_RESOURCES,
            "default": [],
            "help": "load complete listings only",
        },
        "--hints": {
            "nargs": "+",
            "type": _hint,
            "default": [],
            "metavar": "RESOURCE.COLUMN=TYPE",
        },
    }

    def add_command(
        name: str, description: str, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--warehouse",
            required=True,
            help="the warehouse's folder on shared storage",
        )
        subparser.add_argument("--raw-namespace", default=Warehouse.raw_namespace)
        subparser.add_argument("--mart-namespace", default=Warehouse.mart_namespace)
        subparser.add_argument(
            "--buckets",
            type=int,
            help="of repositories, in new raw tables; default: one per core",
        )
        for flag in flags:
            subparser.add_argument(flag, **shared_options[flag])
        return subparser

    add_command(
        "import", "start the raw tables from a folder of <table>.parquet", "--resources"
    ).add_argument("folder")
    add_command(
        "divide-by-month",
        "keep the event logs and the weekly tables in a folder per month from now on",
    )
    load_flags = ("--landing", "--guarded", "--hints")
    add_command(
        "ingest",
        "load the new landed responses into the raw tables",
        "--resources",
        *load_flags,
    )
    add_command("transform", "publish the staging views and rebuild the marts")
    add_command("refresh", "ingest, then transform", *load_flags)
    add_command("loads", "show the newest entries in the ledger of applied loads")
    forget_parser = add_command(
        "forget-loads", "have the next run take applied loads again", "--resources"
    )
    forget_parser.add_argument(
        "--since", type=int, required=True, help="the first load id to take again"
    )
    add_command(
        "screen",
        "rebuild the marts without the rows that break a data test, and publish them if all tests pass",
    )
    stream_parser = add_command(
        "stream", "process what has landed since the last run, then stop", *load_flags
    )
    stream_parser.add_argument("name", choices=STREAMS)
    add_command("check", "run the data tests; the exit status is 1 if any fails")
    report_parser = add_command(
        "report", "publish a report as a table beside the marts"
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report_parser.add_argument(
        "--landing", help="needed by the reports on landed responses"
    )
    report_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    add_command(
        "backfill-commits",
        "insert the landed commits that the cursor passed over",
        "--landing",
    )
    add_command("sync-stars", "delete the stars that were taken back", "--landing")
    add_command(
        "compact", "merge the small files of each month or bucket", "--resources"
    )
    add_command("superseded", "list the folders that are no longer read")
    return parser


def _hint(text: str) -> tuple[str, ...]:
    if not (
        hint := re.fullmatch(
            rf"({'|'.join(RESOURCES)})\.(\w+)=({'|'.join(HINT_TYPES)})", text
        )
    ):
        raise argparse.ArgumentTypeError(
            f"{text} is not like forks.size=double, with a type of {HINT_TYPES}"
        )
    return hint.groups()


def _collect_hints(options: argparse.Namespace) -> Hints:
    hints: dict[str, dict[str, str]] = {}
    for resource, column, data_type in options.hints:
        hints.setdefault(resource, {})[column] = data_type
    return hints


def _run_screening(warehouse: Warehouse) -> int:
    try:
        screening.screen_and_publish(warehouse)
    except screening.ChecksFailed as error:
        print(error)
        return 1
    return 0


def _read_responses(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if options.landing is None:
        raise SystemExit(
            f"{options.name} reads landed responses, so it needs --landing"
        )
    return read_landing_table(
        warehouse.spark, f"{options.landing}/responses", "responses"
    )


def _run_checks(warehouse: Warehouse) -> int:
    def read_model(name: str) -> DataFrame:
        if name in MARTS:
            return warehouse.mart(name).read()
        return build_staging_view(name, warehouse.read_raw(STAGING_VIEWS[name].source))

    results = warehouse.audit("quality_report").replace(
        quality.quality_report(read_model)
    )
    _show(results.orderBy("model", "column_name", "check_name"))
    return 0 if results.filter("NOT passed").isEmpty() else 1


def _run_report(
    report: Callable[..., DataFrame], warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Run a report, resolving each required parameter by name to a table, date or side output."""

    def resolve_argument(name: str) -> object:
        match name:
            case _ if name in RAW_TABLES:
                return warehouse.read_raw(name)
            case "days":
                return warehouse.read_raw("commit_activity__days")
            case "responses":
                return _read_responses(warehouse, options)
            case "sketches":
                return warehouse.mart("audience_sketches").read()
            case "cut" | "report_time":
                return datetime.combine(options.as_of, time(), UTC)
            case "month":
                return options.as_of
            case "report" | "mean_profiles":
                return warehouse.audit(f"{options.name}_{name}")
        raise TypeError(
            f"{options.name} has a parameter that the command line cannot fill: {name}"
        )

    parameters = inspect.signature(report).parameters.values()
    return report(
        *[
            resolve_argument(param.name)
            for param in parameters
            if param.default is param.empty
        ]
    )


def _show_loads(entries: DataFrame) -> None:
    """Show loads, newest first. The full history is in the `applied_loads` audit table."""
    _show(entries.orderBy(entries["load_id"].desc(), "table_name"))


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)
