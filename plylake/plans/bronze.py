"""Fetch players' monthly archives and land them in the inbox."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake import paths
from plylake.functions import fields
from plylake.layout import INBOX
from plylake.operators import leaderboards
from plylake.operators.leaderboards import ArchiveSelection
from plylake.runtime import use_small_batches
from plylake.schemas import REQUEST_KEY
from plylake.sources import files, inbox
from plylake.sources.lake import Lake
from plylake.sources.site import Site

FETCH_REPORT = "reports/fetches"
REQUESTS = "bronze/requests"


def land_archives(lake: Lake, site: Site, requests: DataFrame) -> DataFrame:
    """Write each requested archive to the inbox as one raw file and publish a per-request report.

    The outcome is "saved", "no_data" if the site returned no games, or "error" if it did not
    respond or the write failed. A failed request does not affect the others.
    """
    paths.make_folder(lake.inbox)
    outcome_sql = """CASE WHEN status IS NULL THEN 'error'
                      WHEN status = 200 AND length(body) > 0 THEN 'saved'
                      ELSE 'no_data' END"""
    file_name = fields.format_archive_name(
        *(F.col(column) for column in (*REQUEST_KEY, "fetched_at"))
    )
    request_columns = [*REQUEST_KEY, "attempts", "status"]
    responses = site.fetch(requests).select(
        *request_columns,
        F.expr(f"{outcome_sql} AS outcome"),
        F.concat(F.lit(f"{INBOX}/"), file_name).alias("source_file"),
        F.expr(f"if({outcome_sql} = 'saved', body, NULL) AS content"),
    )
    with_metadata = responses.withColumns(
        {
            "size_bytes": F.expr("bigint(length(content))"),
            "sha256": F.sha2("content", 256),
            "location": inbox.resolve_location(lake, F.col("source_file")),
        }
    )
    write_results = files.write_files(with_metadata, lake.staging).withColumn(
        "outcome", F.expr("if(write_error IS NULL, outcome, 'error')")
    )
    file_metadata_exprs = [
        f"if(outcome = 'saved', {column}, NULL) AS {column}"
        for column in ("source_file", "size_bytes", "sha256")
    ]
    report = write_results.selectExpr(
        *request_columns, "outcome", *file_metadata_exprs, "write_error"
    )
    with use_small_batches(lake.spark):
        return lake.publish(FETCH_REPORT, report)


def fetch_top_players(lake: Lake, site: Site, selection: ArchiveSelection) -> DataFrame:
    """Fetch and land the archives of the top players on the site's leaderboard."""
    return land_archives(
        lake, site, leaderboards.build_archive_requests(site.snapshots(), selection)
    )


def plan_backfill(
    lake: Lake,
    snapshots: DataFrame,
    pending_files: DataFrame,
    selection: ArchiveSelection,
) -> DataFrame:
    """Publish the backfill plan for ranked players and a fetch request for each missing month."""
    plan = leaderboards.build_backfill_plan(
        snapshots, lake.games.read(), pending_files, selection
    )
    plan = lake.publish("reports/backfill", plan)
    missing_months = plan.where("needs_fetch").selectExpr(
        "player AS username", "year", "month"
    )
    lake.publish(REQUESTS, missing_months)
    return plan
