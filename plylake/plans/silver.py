"""Ingest inbox files into the game table.

The steps are: parse, quarantine, append, archive. Writes are deduplicated against the target
tables, and files are archived last. The next run therefore completes an interrupted one without
losing or duplicating games.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.operators import parsing
from plylake.scratch import ScratchDir
from plylake.sources import files, inbox
from plylake.sources.lake import Lake
from plylake.sources.tables import VersionedTable, empty

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = "source_file string, found bigint, rejected bigint, appended bigint"


@dataclass(frozen=True)
class IngestReport:
    """Counts per step. `distinct` excludes duplicates; `appended` also excludes existing IDs."""

    files: int = 0
    found: int = 0
    accepted: int = 0
    distinct: int = 0
    appended: int = 0
    archived: int = 0


def _quarantine_rejects(lake: Lake, rejected: DataFrame) -> None:
    """Quarantine new rejects. The key includes the raw text because file names can be reused."""
    lake.quarantine.append_new(rejected, [*parsing.GAME_KEY, "raw_text"])


def _count_by_file(validated: DataFrame, new_games: DataFrame) -> DataFrame:
    outcomes = validated.selectExpr("source_file", "reason", "false AS is_new").union(
        new_games.selectExpr("source_file", "NULL", "true")
    )
    return outcomes.groupBy("source_file").agg(
        F.expr("count_if(NOT is_new) AS found"),
        F.expr("count(reason) AS rejected"),
        F.expr("count_if(is_new) AS appended"),
    )


def store_games(
    lake: Lake,
    claimed: inbox.InboxSnapshot,
    run_time: str,
    scratch: ScratchDir,
    ledger: VersionedTable | None = None,
) -> IngestReport:
    """Quarantine the snapshot's invalid games and append the new ones, without moving any files.

    If given, `ledger` is overwritten with the found, rejected and appended counts for each file
    that contains games.
    """
    if not claimed.files:
        if ledger:
            ledger.replace(empty(lake.spark, _LEDGER_SCHEMA))
        return IngestReport()
    validated = parsing.validate_games(parsing.split_games(inbox.read_text(claimed)))
    encoding_error = F.when(
        F.col("raw_text").contains(inbox.INVALID_BYTE_MARKER), "bad_encoding"
    )
    validated = validated.withColumn("reason", F.coalesce("reason", encoding_error))
    validated, counts = scratch.keep_measured(
        parsing.with_game_columns(validated).selectExpr(
            *parsing.PARSED_COLUMNS,
            "game_index",
            "reason",
            "if(reason IS NULL, NULL, link) AS link",
            "if(reason IS NULL, NULL, raw_text) AS raw_text",
        ),
        accepted="count_if(reason IS NULL)",
    )
    report = IngestReport(claimed.files, counts["rows"], counts["accepted"])

    accepted = validated.where("reason IS NULL")
    ids = accepted.select("game_id").distinct()
    existing_ids = (
        lake.games.stored_ids(ids).distinct().withColumn("known", F.lit(True))
    )
    ids, counts = scratch.keep_measured(
        ids.join(existing_ids, "game_id", "left"), known="count(known)"
    )
    report = replace(report, distinct=counts["rows"])

    if report.accepted < report.found:
        _quarantine_rejects(lake, parsing.get_rejected_games(validated))
    new_games = parsing.first_copies(accepted).join(
        ids.where("known"), "game_id", "left_anti"
    )
    if counts["known"] < report.distinct:
        rows = new_games.select(
            *parsing.PARSED_COLUMNS, F.lit(run_time).alias("ingested_at")
        )
        report = replace(report, appended=lake.games.append(rows))
    if ledger:
        ledger.replace(_count_by_file(validated, new_games))
    return report


def ingest_files(
    lake: Lake,
    listing: DataFrame,
    run_time: str,
    archive: bool = True,
    ledger: VersionedTable | None = None,
) -> IngestReport:
    """Ingest the games in the listed inbox files, then archive the files if `archive` is set."""
    with ScratchDir(lake.spark, "ingest") as scratch:
        snapshot = inbox.snapshot_listing(listing, scratch)
        report = store_games(lake, snapshot, run_time, scratch, ledger)
        if archive and snapshot.files:
            report = replace(
                report, archived=files.move_files(snapshot.listing, lake.archive)
            )
    log.info("Ingestion at %s: %s", run_time, report)
    return report


def ingest_inbox(
    lake: Lake,
    run_time: str,
    archive: bool = True,
    ledger: VersionedTable | None = None,
) -> IngestReport:
    """Ingest all pending files, setting `ingested_at` on new rows to the ISO time `run_time`."""
    with ScratchDir(lake.spark, "inbox") as scratch:
        pending_files = inbox.waiting_files(lake, scratch=scratch)
        return ingest_files(lake, pending_files, run_time, archive, ledger)
