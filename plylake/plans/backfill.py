"""Backfill the games table: find missing months, fetch their archives and ingest the games."""

from pyspark.sql import DataFrame

from plylake.operators.leaderboards import ArchiveSelection
from plylake.plans import bronze, silver
from plylake.plans.stages import stage
from plylake.sources.lake import Lake
from plylake.sources.site import Site

BACKFILL_REPORT = "reports/backfilled"


def backfill(
    lake: Lake,
    site: Site,
    pending_files: DataFrame,
    selection: ArchiveSelection,
    run_time: str,
) -> DataFrame:
    """Fetch ranked players' monthly archives that are neither stored nor in `pending_files`, then
    ingest the inbox. Requests are retried according to the site's `RetryPolicy`.

    Publishes and returns one row per request with its attempts, status, outcome and counts of games
    found, rejected and appended. After an interruption, the next run requests only archives that
    have not landed and ingests the rest from the inbox. The first failed stage raises a StageError.
    """
    with stage("find missing months"):
        bronze.plan_backfill(lake, site.snapshots(), pending_files, selection)
    with stage("fetch archives"):
        fetch_report = bronze.land_archives(
            lake, site, lake.table(bronze.REQUESTS).read()
        )
    with stage("ingest games"):
        ledger = lake.table("reports/ingested_files")
        silver.ingest_inbox(lake, run_time, ledger=ledger)

    # Failed requests have a null source_file, so keep them out of the join to avoid skew.
    saved = fetch_report.where("outcome = 'saved'").join(
        ledger.read(), "source_file", "left"
    )
    requests = saved.unionByName(
        fetch_report.where("outcome != 'saved'"), allowMissingColumns=True
    )
    report = requests.selectExpr(
        *(
            "username AS player",
            "year",
            "month",
            "attempts",
            "status",
            "outcome",
            "source_file",
        ),
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("found", "rejected", "appended")
        ),
    )
    return lake.publish(BACKFILL_REPORT, report)
