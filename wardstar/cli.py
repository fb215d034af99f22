"""Build, refresh, audit and query a warehouse of hospital encounters."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import SparkSession

from wardstar.audit.freshness import freshness_checks, sources_as_they_stand
from wardstar.audit.suite import publish_checks, standard_checks
from wardstar.plans.full_load import table_sizes
from wardstar.plans.nightly import run_nightly_refresh
from wardstar.plans.rebuild import rebuild_and_report
from wardstar.plans.strict_load import run_strict_load
from wardstar.predict.readmissions import adjusted_rates
from wardstar.reports import estimates, readmissions, revenue, star_reports, utilization
from wardstar.runtime.session import build_session
from wardstar.sources.extracts import FILES_PER_BATCH_SETTING, Extracts, open_sources
from wardstar.sources.ingest import ingest_source_tables
from wardstar.sources.store import TableStore
from wardstar.sources.synthetic import DEFAULT_SEED, write_synthetic_tables
from wardstar.streaming import alerts, summaries, warehouse_feeds
from wardstar.warehouse.build import run_full_load
from wardstar.warehouse.load import Warehouse

Command = Callable[[SparkSession, argparse.Namespace], bool]

REPORTS = {
    **star_reports.CORE_REPORTS,
    "revenue_by_diagnosis": revenue.allocate_to_diagnoses,
    "revenue_per_encounter": revenue.average_revenue,
    "specialty_revenue_ranking": revenue.rank_specialties,
    "revenue_calendar_rollup": revenue.roll_up_calendar,
    "billing_coverage": revenue.billing_outcomes,
    "provider_scorecard": utilization.score_providers,
    "age_band_utilization": utilization.use_by_age_band,
    "patient_visit_summary": utilization.summarize_patients,
    "department_daily_census": utilization.midnight_census,
    "cross_department_care": utilization.care_by_home_department,
    "admit_discharge_weekdays": utilization.weekday_flow,
    "readmission_by_primary_diagnosis": readmissions.rates_by_primary_diagnosis,
    "readmission_rate_significance": readmissions.rates_against_chance,
    "risk_adjusted_readmission": adjusted_rates,
    "approx_stay_percentiles": estimates.stay_percentiles,
}
STREAMS = {
    "encounter_edits": warehouse_feeds.stream_refresh_facts,
    "patient_edits": warehouse_feeds.stream_dim_patient,
    "claims": warehouse_feeds.stream_claims_to_revenue,
    "monthly_volume": summaries.stream_monthly_encounters,
    "pair_counts": summaries.stream_code_pair_summary,
    "readmission_alerts": alerts.stream_readmission_alerts,
}
LOCATIONS = {
    "sources": "a folder of <table>.parquet extracts, or a published source layer",
    "extracts": "a folder of <table>.parquet extracts and change feeds",
    "warehouse": "the location of the warehouse",
    "output": "where to publish the result",
}
MAX_DISPLAY_ROWS = 100


def generate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Write a source layer of artificial data for volume tests."""
    write_synthetic_tables(TableStore(spark, args.output), args.encounters, args.seed)
    return True


def ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check the extracts and publish them as a source layer."""
    ingest_source_tables(spark, args.sources, args.output).show(truncate=False)
    return True


def load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load or reload the whole warehouse."""
    src = open_sources(spark, args.sources)
    warehouse = Warehouse(spark, args.warehouse)
    rules = warehouse.star().rules
    if args.calendar:
        rules = replace(
            rules, calendar_start=args.calendar[0], calendar_end=args.calendar[1]
        )
    if args.strict:
        gate = run_strict_load(
            warehouse, src, extracted_at=args.extracted_at, rules=rules
        )
        gate.show(truncate=False)
        return gate.first().published
    star = run_full_load(warehouse, src, extracted_at=args.extracted_at, rules=rules)
    table_sizes(star, src).show(truncate=False)
    return True


def refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Bring a loaded warehouse up to date with the extracts and their change feeds."""
    src = Extracts(spark, args.extracts)
    warehouse = Warehouse(spark, args.warehouse)
    run_nightly_refresh(warehouse, src, args.extracted_at)
    return True


def stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Resume a streaming job and process the files that have arrived."""
    if args.files_per_batch:
        spark.conf.set(FILES_PER_BATCH_SETTING, args.files_per_batch)
    STREAMS[args.job](spark, args.extracts, args.warehouse)
    return True


def audit(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run every check, show those that fail, and exit with status 1 if any does."""
    src = open_sources(spark, args.sources)
    warehouse = Warehouse(spark, args.warehouse)
    star = warehouse.star()
    if not args.ignore_feeds:
        src = sources_as_they_stand(src, star.rules)
    checks = (
        freshness_checks(star, src)
        if args.freshness
        else standard_checks(warehouse, src)
    )
    result = publish_checks(TableStore(spark, args.output), checks)
    result.report.filter("NOT passed").show(MAX_DISPLAY_ROWS, truncate=60)
    return result.passed


def report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Answer a business question from the warehouse."""
    rows = REPORTS[args.name](Warehouse(spark, args.warehouse).star())
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)
    return True


def rebuild(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build the source layer, warehouse, audit and core reports in an empty location."""
    rebuild_and_report(spark, args.sources, args.output).show(truncate=False)
    return True


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardstar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, *locations: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in locations:
            command.add_argument(name, help=LOCATIONS[name])
        return command

    extracted_at = {
        "type": datetime.fromisoformat,
        "help": "the source time to log as reached",
    }

    command = add(generate, "output")
    command.add_argument("--encounters", type=int, required=True)
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)
    add(ingest, "sources", "output")
    command = add(load, "sources", "warehouse")
    command.add_argument(
        "--strict", action="store_true", help="refuse to set any row aside"
    )
    command.add_argument(
        "--calendar", type=date.fromisoformat, nargs=2, metavar=("FIRST", "LAST")
    )
    command.add_argument("--extracted-at", **extracted_at)
    command = add(refresh, "extracts", "warehouse")
    command.add_argument("--extracted-at", **extracted_at)
    command = add(stream, "extracts", "warehouse")
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in such steps"
    )
    command = add(audit, "sources", "warehouse", "output")
    command.add_argument(
        "--ignore-feeds", action="store_true", help="compare with extracts alone"
    )
    command.add_argument(
        "--freshness", action="store_true", help="look only for stale rows"
    )
    command = add(report, "warehouse")
    command.add_argument("name", choices=REPORTS)
    command.add_argument("--save", help="write all rows to this new Parquet folder")
    add(rebuild, "sources", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    return 0 if args.run(spark, args) else 1
