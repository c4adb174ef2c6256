"""Run a job on a lake, or a query on exported tables."""

import argparse
import inspect
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from plylake.models.network import MAIN_MODEL
from plylake.models.trainer import LEARNING_RATE
from plylake.operators.arena import PROMOTION_WIN_RATE
from plylake.operators.expiry import summarize_plan
from plylake.operators.feed import FeedSettings
from plylake.operators.leaderboards import ArchiveSelection
from plylake.operators.tracking import storage_inventory
from plylake.plans import (
    bronze,
    generation,
    gold,
    refresh,
    registry,
    selfplay,
    silver,
    training,
)
from plylake.plans.backfill import backfill
from plylake.plans.expiry import RETENTION, plan_expiry
from plylake.plans.stages import StageError
from plylake.plans.upkeep import (
    compact_games,
    compact_table,
    migrate_table,
    publish_listing,
)
from plylake.queries import catalog
from plylake.runtime import build_session
from plylake.sources import inbox, manifest, store
from plylake.sources.games import GAMES_PER_FILE
from plylake.sources.lake import Lake
from plylake.sources.site import HttpSite, RecordedSite, ReplayedSite, Site
from plylake.sources.tables import MissingTableError, from_records
from plylake.streaming import aggregates, ingest, rewards, window
from plylake.web import RetryPolicy

log = logging.getLogger(__name__)

STREAMS = {
    "inbox": ingest.follow_inbox,
    "opening-stats": aggregates.follow_opening_stats,
    "position-book": aggregates.follow_position_book,
    "scoreboard": aggregates.follow_scoreboard,
    "game-rates": aggregates.follow_game_rates,
    "aliases": aggregates.follow_aliases,
    "selfplay": rewards.follow_selfplay,
    "replay-window": window.follow_window,
}

Options = argparse.Namespace


def _parse_iso_time(text: str) -> str:
    """Normalize an ISO timestamp. Timestamps are compared as strings, so formats must match."""
    return datetime.fromisoformat(text).isoformat()


def _build_selection(options: Options) -> ArchiveSelection:
    return ArchiveSelection(
        options.category, options.limit, options.fallback, options.year, options.month
    )


def _build_site(lake: Lake, options: Options) -> Site:
    retry_policy = RetryPolicy(options.attempts, options.first_wait)
    if options.site:
        return HttpSite(
            lake.spark, *options.site, options.connections, retries=retry_policy
        )
    recorded_dfs = lake.leaderboards.read(), lake.archive_responses.read()
    return (
        ReplayedSite(*recorded_dfs, retry_policy)
        if options.replay
        else RecordedSite(*recorded_dfs)
    )


def _build_feed_settings(options: Options) -> FeedSettings:
    return FeedSettings(
        options.window,
        options.epochs,
        options.workers,
        options.batch_size,
        options.seed,
    )


def _fetch(lake: Lake, options: Options) -> DataFrame:
    """Fetch the top players' monthly archives into the inbox."""
    return bronze.fetch_top_players(
        lake, _build_site(lake, options), _build_selection(options)
    )


def _backfill(lake: Lake, options: Options) -> DataFrame:
    """Fetch and ingest the ranked players' monthly archives that are neither stored nor pending."""
    site = _build_site(lake, options)
    pending_files = inbox.waiting_files(lake)
    return backfill(
        lake, site, pending_files, _build_selection(options), options.run_time
    )


def _ingest(lake: Lake, options: Options) -> silver.IngestReport:
    """Ingest all pending inbox files into the game table."""
    return silver.ingest_inbox(lake, options.run_time)


def _compact(lake: Lake, options: Options) -> DataFrame:
    """Compact the game table into a few sorted files per month."""
    return compact_games(lake.games, lake.games, options.games_per_file)


def _build_features(lake: Lake, options: Options) -> DataFrame | str:
    """Rebuild the feature table, or update it incrementally."""
    if options.incremental:
        return f"Merged {gold.update_features(lake, gold.stored_games(lake))} games."
    return gold.rebuild_features(lake)


def _build_samples(lake: Lake, options: Options) -> DataFrame:
    """Rebuild the table of training samples."""
    return gold.publish_samples(lake, gold.stored_games(lake)).drop("state")


def _build_shards(lake: Lake, options: Options) -> DataFrame:
    """Rebuild the training shards from real games."""
    return gold.rebuild_shards(
        lake, refresh.format_run_id(options.run_time), run_time=options.run_time
    )


def _refresh(lake: Lake, options: Options) -> DataFrame:
    """Fetch, ingest, and rebuild features and shards."""
    return refresh.refresh(
        lake, _build_site(lake, options), _build_selection(options), options.run_time
    )


def _publish_report(lake: Lake, options: Options) -> DataFrame:
    """Publish the dashboard statistics."""
    return gold.publish_report(lake)


def _export_selfplay(lake: Lake, options: Options) -> DataFrame:
    """Write logged self-play games as training shards."""
    return selfplay.export_selfplay(lake, options.run_time)


def _sync_manifest(lake: Lake, options: Options) -> DataFrame:
    """Sync the manifest with shards that were added, changed or removed externally."""
    log.info("%d shards have changed.", manifest.take_in(lake))
    return (
        manifest.get_shard_overview(lake)
        .dropna(subset="window_position")
        .orderBy("window_position")
    )


def _pool(lake: Lake, options: Options) -> DataFrame:
    """Load all current shards into a single sample table."""
    return training.publish_pool(lake).drop("packed_state")


def _train(lake: Lake, options: Options) -> DataFrame:
    """Train and register a challenger on the latest shards, starting from the champion's weights."""
    shards = generation.get_available_shards(lake)
    return training.train_challenger(
        lake,
        shards,
        options.name,
        _build_feed_settings(options),
        options.learning_rate,
        options.model,
    )


def _run_generation(lake: Lake, options: Options) -> DataFrame:
    """Export self-play games, then train and evaluate a challenger."""
    results_df = lake.arena_results.read()
    return generation.run_generation(
        lake,
        options.name,
        _build_feed_settings(options),
        options.learning_rate,
        options.model,
        results_df,
    )


def _register_models(lake: Lake, options: Options) -> DataFrame:
    """Register finished training runs as model versions."""
    return registry.register_pending_runs(lake, lake.tracked_runs())


def _assign_alias(lake: Lake, options: Options) -> DataFrame:
    """Manually assign an alias to a version, e.g. to set a model's first champion or roll back."""
    assignment_df = from_records(
        lake.spark, [vars(options)], "model string, alias string, version bigint"
    )
    registry.assign_aliases(lake, assignment_df)
    return lake.aliases.read()


def _log_arena_results(lake: Lake, options: Options) -> DataFrame:
    """Append the received arena results to the log of completed games."""
    return registry.log_arena_results(lake, lake.arena_results.read())


def _promote_challengers(lake: Lake, options: Options) -> DataFrame:
    """Promote the challengers that meet the arena win rate threshold."""
    return registry.evaluate_challengers(lake, options.threshold)


def _plan_cleanup(lake: Lake, options: Options) -> DataFrame:
    """List the model versions and checkpoint directories eligible for deletion."""
    return registry.plan_cleanup(lake, store.list_model_objects(lake))


def _plan_expiry(lake: Lake, options: Options) -> DataFrame:
    """List the retired shards, superseded table copies and orphaned files eligible for deletion."""
    return summarize_plan(
        plan_expiry(lake, options.run_time, timedelta(days=options.retention_days))
    )


def _run_stream(lake: Lake, options: Options) -> None:
    """Run a streaming job, either once over the available data or continuously."""
    if options.job == "inbox":
        ingest.drain_inbox(lake)
    STREAMS[options.job](lake, options.every).awaitTermination()


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    parsers = {
        x: argparse.ArgumentParser(add_help=False)
        for x in ("lake", "site", "time", "feed")
    }
    add_lake_arg, add_site_arg, add_time_arg, add_feed_arg = (
        p.add_argument for p in parsers.values()
    )
    add_lake_arg("--lake", required=True, help="root folder of the lake")
    add_lake_arg(
        "--export", help="read-only folder of exported tables that the lake starts from"
    )
    add_lake_arg(
        "--games-format",
        help="file format of the game table and its export; default: parquet",
    )
    add_time_arg(
        "--run-time",
        type=_parse_iso_time,
        default=ingest.utc_now(),
        help="default: now, in UTC",
    )

    add_site_arg("--category", default=ArchiveSelection.category)
    add_site_arg("--limit", type=int, default=ArchiveSelection.limit)
    add_site_arg("--year", type=int)
    add_site_arg("--month", type=int)
    add_site_arg(
        "--fallback",
        nargs="+",
        default=ArchiveSelection.fallback,
        help="players if the list fails",
    )
    add_site_arg("--connections", type=int, default=HttpSite.connections)
    add_site_arg(
        "--attempts",
        type=int,
        default=RetryPolicy.attempts,
        help="per request, while it is refused",
    )
    add_site_arg(
        "--first-wait",
        type=float,
        default=RetryPolicy.first_wait,
        help="seconds; later waits double",
    )
    add_site_arg(
        "--replay",
        action="store_true",
        help="take recorded answers in turn, not only the latest",
    )
    add_site_arg(
        "--site",
        nargs=2,
        metavar=("LEADERBOARD_URL", "ARCHIVE_URL"),
        help="fetch live, not recorded answers; ARCHIVE_URL holds {username}, {year} and {month}",
    )

    for setting, default in vars(FeedSettings()).items():
        add_feed_arg(f"--{setting.replace('_', '-')}", type=int, default=default)
    add_feed_arg("--learning-rate", type=float, default=LEARNING_RATE)
    add_feed_arg(
        "--name",
        default=uuid.uuid4().hex,
        help="name of the run; give it again to resume",
    )
    return parsers


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plylake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable, *groups: str
    ) -> argparse.ArgumentParser:
        parents = [parent_parsers[group] for group in ("lake", *groups)]
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("fetch", _fetch, "site")
    add_command("backfill", _backfill, "site", "time")
    add_command("ingest", _ingest, "time")
    add_command("compact", _compact).add_argument(
        "--games-per-file", type=int, default=GAMES_PER_FILE
    )
    add_command("features", _build_features).add_argument(
        "--incremental", action="store_true"
    )
    add_command("samples", _build_samples)
    add_command("shards", _build_shards, "time")
    add_command("refresh", _refresh, "site", "time")
    add_command("report", _publish_report)
    add_command("export-selfplay", _export_selfplay, "time")
    add_command("take-in", _sync_manifest)
    add_command("pool", _pool)
    add_command("train", _train, "feed").add_argument("--model", default=MAIN_MODEL)
    add_command("generation", _run_generation, "feed").add_argument(
        "--model", default=MAIN_MODEL
    )
    add_command("register", _register_models)
    assign_parser = add_command("assign", _assign_alias)
    assign_parser.add_argument("alias")
    assign_parser.add_argument("version", type=int)
    assign_parser.add_argument("--model", default=MAIN_MODEL)
    add_command("log-arena", _log_arena_results)
    add_command("judge", _promote_challengers).add_argument(
        "--threshold", type=float, default=PROMOTION_WIN_RATE
    )
    add_command("plan-cleanup", _plan_cleanup)
    expiry_parser = add_command("plan-expiry", _plan_expiry, "time")
    expiry_parser.add_argument("--retention-days", type=float, default=RETENTION.days)
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running, with a batch every interval: "1 minute"'
    )

    list_parser = subparsers.add_parser(
        "list-store", help="List a store's files; show its inventory."
    )
    list_parser.add_argument("root", help="folder whose sub-folders are the buckets")
    list_parser.add_argument("target", help="place of the listing, outside the store")
    migrate_parser = subparsers.add_parser(
        "migrate", help="Copy a table into another file format."
    )
    for name in ("source", "source_format", "target", "target_format"):
        migrate_parser.add_argument(name)
    copy_parser = subparsers.add_parser(
        "compact-copy", help="Compact a game table into another place."
    )
    copy_parser.add_argument("source")
    copy_parser.add_argument("target")
    copy_parser.add_argument("--games-per-file", type=int, default=GAMES_PER_FILE)
    copy_parser.add_argument("--format", default="parquet")

    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on exported tables."
    )
    query_parser.add_argument("name", choices=catalog(), metavar="NAME")
    query_parser.add_argument(
        "--export", required=True, help="folder of exported tables"
    )
    query_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    return parser


def _run_command(spark: SparkSession, options: Options) -> object:
    if options.command == "list-store":
        return storage_inventory(publish_listing(spark, options.root, options.target))
    if options.command == "migrate":
        source_args = options.source, options.source_format
        return migrate_table(spark, *source_args, options.target, options.target_format)
    if options.command == "compact-copy":
        paths = options.source, options.target
        return compact_table(spark, *paths, options.games_per_file, options.format)
    if options.command != "query":
        return options.run(
            Lake(spark, options.lake, options.export, options.games_format), options
        )
    result_df = catalog()[options.name](spark, options.export)
    return result_df.write.parquet(options.output) if options.output else result_df


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in catalog().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = _run_command(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (StageError, MissingTableError) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)
    return 0
