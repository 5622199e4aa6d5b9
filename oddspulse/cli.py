"""Command-line interface: `python -m oddspulse COMMAND STORE ...`. Results are printed as JSON lines."""

import argparse
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from inspect import signature

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from oddspulse.derived import LATEST_MARKET_TICK
from oddspulse.functions.score import ScoreProfile
from oddspulse.functions.time import EPOCH, as_utc, to_micros
from oddspulse.operators import history, serving
from oddspulse.operators.payloads import DEFAULT_VENDOR, Vendor
from oddspulse.operators.scoring import ranked_scores
from oddspulse.plans import (
    changes,
    cycle,
    exports,
    ingest,
    loading,
    lookback,
    maintenance,
    refetch,
    rollups,
    scoring,
)
from oddspulse.queries import get_query_registry
from oddspulse.schemas import (
    API_RESPONSE,
    CORE_TABLES,
    MARKET_REMOVAL,
    TICK_UPDATE,
    TREND_SCORE,
)
from oddspulse.session import build_session
from oddspulse.sources.files import read_files, read_stream, table_path
from oddspulse.sources.store import Store, restarts_after_deletion
from oddspulse.streaming import ingest as response_streams
from oddspulse.streaming import polling as polling_streams
from oddspulse.streaming import scores as score_streams
from oddspulse.streaming import ticks as tick_streams
from oddspulse.streaming.runner import process_available

STREAMS = {
    "markets": (response_streams.stream_markets, API_RESPONSE),
    "ticks": (response_streams.stream_ticks, API_RESPONSE),
    "scores": (response_streams.stream_scores, API_RESPONSE),
    "poll-health": (polling_streams.stream_poll_health, API_RESPONSE),
    "fetch-coverage": (polling_streams.stream_fetch_coverage, API_RESPONSE),
    "quotes": (tick_streams.stream_quotes, TICK_UPDATE),
    "category-volume": (tick_streams.stream_category_volume, TICK_UPDATE),
    "category-daily": (score_streams.stream_category_daily, TREND_SCORE),
    "alerts": (score_streams.stream_alerts, TREND_SCORE),
}


def init(store: Store, args: argparse.Namespace) -> None:
    """Create the core tables, optionally loading them from a directory of tables."""
    sources = {
        spec.name: store.spark.read.parquet(table_path(args.load, spec))
        for spec in CORE_TABLES
        if args.load
    }
    loading.create_store(store, sources)


def load_markets(store: Store, args: argparse.Namespace) -> None:
    """Load a batch of markets, using defaults for missing optional columns."""
    loading.load_markets(store, store.spark.read.parquet(args.landing))


def run_ingest(store: Store, args: argparse.Namespace) -> None:
    """Ingest new vendor responses from the landing directory and print accepted and rejected row counts."""
    job = ingest.ingest_raw if args.raw else ingest.ingest_landed
    print(json.dumps(job(store, args.landing, _vendor_from_args(args), args.rescan)))


def update_markets(store: Store, args: argparse.Namespace) -> None:
    """Merge new market rows from other loaders and print accepted and rejected row counts."""
    print(json.dumps(loading.apply_landed_markets(store, args.landing, args.rescan)))


def update_ticks(store: Store, args: argparse.Namespace) -> None:
    """Merge new late-arriving and corrected ticks from other loaders and print accepted and rejected row counts."""
    print(json.dumps(loading.apply_landed_ticks(store, args.landing, args.rescan)))


def quotes(store: Store, _: argparse.Namespace) -> None:
    """Refresh the table holding each market's latest tick and print its location."""
    lookback.refresh_quotes(store)
    print(*store.table(LATEST_MARKET_TICK).locations())


def export_changes(store: Store, args: argparse.Namespace) -> None:
    """Export tick changes merged after the given time as JSON records and print the output directory."""
    changes_df = changes.read_changes_since(
        store.ticks.snapshot(), to_micros(args.after)
    )
    if changes_df is None:
        raise ValueError(f"some changes after {args.after} have expired")
    print(*exports.export_records(store, "tick_change", changes_df).locations())


def unlisted(store: Store, args: argparse.Namespace) -> None:
    """Export open markets that the vendor no longer lists as JSON records and print the output directory."""
    unlisted_df = refetch.unlisted_markets(
        store, args.now, args.vendor_name, timedelta(hours=args.hours)
    )
    print(*exports.export_records(store, "unlisted_markets", unlisted_df).locations())


def provisional(store: Store, args: argparse.Namespace) -> None:
    """Export ticks last fetched before their hour ended as JSON records and print the output directory."""
    provisional_df = refetch.provisional_ticks(
        store, args.now, timedelta(days=args.days)
    )
    print(
        *exports.export_records(store, "provisional_ticks", provisional_df).locations()
    )


def score(store: Store, args: argparse.Namespace) -> None:
    """Score and rank all open markets."""
    scoring.score_store(store, args.now, ScoreProfile(min_liq=args.min_liq))


def run_cycle(store: Store, args: argparse.Namespace) -> None:
    """Ingest landed responses, then score and rank."""
    cycle.run_cycle(
        store, args.landing, args.now, args.min_liq, _vendor_from_args(args), args.raw
    )


def replay(store: Store, args: argparse.Namespace) -> None:
    """Rebuild the store from archived responses, resuming after the last completed day."""
    cycle.replay_cycles(
        store, _read_responses(store, args), args.max_cycles, _vendor_from_args(args)
    )


@restarts_after_deletion
def backfill(store: Store, args: argparse.Namespace) -> None:
    """Backfill a scoring run for each retained day that has none."""
    scoring.backfill(store, store.markets.read(), store.ticks.read(), args.now)


def write_history(store: Store, args: argparse.Namespace) -> None:
    """Write ranked scoring runs for a time range to a new directory."""
    step = timedelta(minutes=args.step_minutes)
    scores_df = history.score_grid(
        store.markets.read(), store.ticks.read(), args.start, args.end, step
    )
    ranked_scores(scores_df).write.parquet(args.output)


def maintain(store: Store, args: argparse.Namespace) -> None:
    """Refresh rollups, remove expired rows, compact older data and print the paths that can now be deleted."""
    _print_lines(maintenance.run_maintenance(store, args.now))


def delete(store: Store, args: argparse.Namespace) -> None:
    """Delete the requested markets and all related data, then print the paths that can now be deleted."""
    _print_lines(
        maintenance.delete_markets(
            store, read_files(store.spark, args.landing, MARKET_REMOVAL)
        )
    )


def obsolete(store: Store, _: argparse.Namespace) -> None:
    """Print the directories and files no longer needed by any table, one per line."""
    _print_lines(maintenance.obsolete_locations(store))


def stream(store: Store, args: argparse.Namespace) -> None:
    """Run a streaming job until all available data is processed, or indefinitely if an interval is given."""
    job, spec = STREAMS[args.job]
    settings = {
        "vendor": _vendor_from_args(args),
        "profile": ScoreProfile(min_liq=args.min_liq),
    }
    job_kwargs = {
        name: value
        for name, value in settings.items()
        if name in signature(job).parameters
    }
    _run_stream(
        job(
            read_stream(store.spark, args.landing, spec, args.max_files),
            store,
            **job_kwargs,
        ),
        args,
    )


def follow(store: Store, args: argparse.Namespace) -> None:
    """Update alerts and the live rollup from the store's scoring runs, indefinitely if an interval is given."""
    _run_stream(score_streams.follow_runs(store), args)


def top(store: Store, args: argparse.Namespace) -> None:
    """Print the top trends from the latest run."""
    _print_records(
        serving.top_trends(
            store.scores.read_newest_date(), store.markets.read(), args.n, args.category
        )
    )


def momentum(store: Store, args: argparse.Namespace) -> None:
    """Print each category's momentum over recent days, up to the latest run."""
    _print_records(rollups.read_category_momentum(store, args.now.date(), args.days))


def timeline(store: Store, args: argparse.Namespace) -> None:
    """Print one market's score history."""
    _print_records(
        serving.timeline(store.scores.read_market(args.market_uid), args.market_uid)
    )


def search(store: Store, args: argparse.Namespace) -> None:
    """Print the 50 newest markets whose question matches the search text."""
    _print_records(serving.search_markets(store.markets.read(), args.text))


def export(store: Store, _: argparse.Namespace) -> None:
    """Export the latest run's ranking as JSON records and print the output directory."""
    print(
        *exports.export_ranking(
            store, store.scores.read_newest_date(), store.markets.read()
        ).locations()
    )


def candle_requests(store: Store, args: argparse.Namespace) -> None:
    """Export the candle URLs for all listed markets and print the output directory."""
    print(
        *exports.export_candle_requests(
            store, _read_responses(store, args), _vendor_from_args(args)
        ).locations()
    )


def report(store: Store, args: argparse.Namespace) -> None:
    """Run a registered query on a directory of tables, export JSON records and print the output directory."""
    query = get_query_registry()[args.query]
    if args.now and "now" not in signature(query).parameters:
        raise ValueError(f"{args.query} does not take --now")
    result_df = query(
        store.spark, args.tables, **({"now": args.now} if args.now else {})
    )
    print(*exports.export_records(store, args.query, result_df).locations())


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per handler above, using its docstring as the help text."""
    parser = argparse.ArgumentParser(
        prog="oddspulse", description="Trend analytics for prediction markets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def build_parent_parser(*names: str, **options) -> argparse.ArgumentParser:
        parent = argparse.ArgumentParser(add_help=False)
        parent.add_argument(*names, **options)
        return parent

    store = build_parent_parser("store", help="folder of the store")
    landing = build_parent_parser("landing", help="folder of landed files")
    raw = build_parent_parser(
        "--raw",
        action="store_true",
        help="the folder holds raw bodies with fetch logs, not Parquet files",
    )
    rescan = build_parent_parser(
        "--rescan",
        action="store_true",
        help="also look for new files in the folders of past days",
    )
    now = build_parent_parser(
        "--now",
        type=_parse_utc_datetime,
        default=datetime.now(UTC),
        help="ISO time, UTC unless it says otherwise",
    )
    min_liq = build_parent_parser(
        "--min-liq",
        type=float,
        default=0.0,
        help="least current liquidity; 0 turns the gate off",
    )
    interval = build_parent_parser(
        "--every-seconds",
        type=int,
        help="keep running, with a batch every so many seconds",
    )
    responses = argparse.ArgumentParser(add_help=False, parents=[landing])
    for field, default in asdict(DEFAULT_VENDOR).items():
        responses.add_argument(
            f"--vendor-{field.replace('_', '-')}",
            default=default,
            help=f"default: {default}",
        )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[store, *parents],
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("init", init).add_argument("--load", metavar="TABLES")
    add_command("load-markets", load_markets, landing)
    add_command("ingest", run_ingest, responses, raw, rescan)
    add_command("update-markets", update_markets, landing, rescan)
    add_command("update-ticks", update_ticks, landing, rescan)
    add_command("quotes", quotes)
    add_command("changes", export_changes).add_argument(
        "--after", type=_parse_utc_datetime, default=EPOCH, help="last merged_at seen"
    )
    add_command("provisional", provisional, now).add_argument(
        "--days", type=int, default=refetch.REFETCH_LOOKBACK.days
    )
    add_command("score", score, now, min_liq)
    add_command("cycle", run_cycle, responses, raw, now, min_liq)
    add_command("replay", replay, responses).add_argument("--max-cycles", type=int)
    add_command("backfill", backfill, now)
    add_command("maintain", maintain, now)
    add_command("delete", delete, landing)
    add_command("obsolete", obsolete)
    add_command("follow", follow, interval)
    add_command("export", export)
    add_command("candle-requests", candle_requests, responses)
    add_command("momentum", momentum, now).add_argument(
        "--days", type=int, default=serving.DEFAULT_DAYS
    )
    add_command("timeline", timeline).add_argument("market_uid")
    add_command("search", search).add_argument("text")

    unlisted_parser = add_command("unlisted", unlisted, now)
    unlisted_parser.add_argument("--vendor-name", default=DEFAULT_VENDOR.name)
    unlisted_parser.add_argument(
        "--hours", type=float, default=24.0, help="how long a market may go unlisted"
    )

    top_parser = add_command("top", top)
    top_parser.add_argument("-n", type=int, default=serving.DEFAULT_TOP)
    top_parser.add_argument("--category")

    history_parser = add_command("history", write_history)
    history_parser.add_argument("output", help="folder to create")
    history_parser.add_argument("--start", type=_parse_utc_datetime, required=True)
    history_parser.add_argument("--end", type=_parse_utc_datetime, required=True)
    history_parser.add_argument("--step-minutes", type=int, default=30)

    report_parser = add_command("report", report)
    report_parser.add_argument(
        "tables", help="folder with one <table>.parquet per input table"
    )
    report_parser.add_argument(
        "query",
        choices=get_query_registry(),
        metavar="query",
        help="one of %(choices)s",
    )
    report_parser.add_argument(
        "--now",
        type=_parse_utc_datetime,
        help="ISO time to use instead of the query's own default",
    )

    stream_parser = add_command("stream", stream, responses, min_liq, interval)
    stream_parser.add_argument("--job", choices=STREAMS, default="scores")
    stream_parser.add_argument("--max-files", type=int, help="most files in one batch")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a usage error if a parameter is invalid."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(Store(build_session(), args.store), args)
    except ValueError as exc:
        parser.error(str(exc))


def _parse_utc_datetime(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _read_responses(store: Store, args: argparse.Namespace) -> DataFrame:
    return read_files(store.spark, args.landing, API_RESPONSE)


def _vendor_from_args(args: argparse.Namespace) -> Vendor:
    return Vendor(
        **{field: getattr(args, f"vendor_{field}") for field in asdict(DEFAULT_VENDOR)}
    )


def _run_stream(writer: DataStreamWriter, args: argparse.Namespace) -> None:
    if args.every_seconds is None:
        process_available(writer)
    else:
        writer.trigger(
            processingTime=f"{args.every_seconds} seconds"
        ).start().awaitTermination()


def _print_records(df: DataFrame) -> None:
    _print_lines(row.record for row in exports.to_json_records(df).toLocalIterator())


def _print_lines(lines: Iterable[str]) -> None:
    for line in lines:
        print(line)
