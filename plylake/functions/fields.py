"""Columns of the game table, derived from file names and tag values."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# An archive's base name is {username}_{year}_{month}_{fetch time}; only the username may contain "_".
_ARCHIVE_NAME_PATTERN = r"(?s)\A(.*)_([0-9]{1,9})_([0-9]{1,9})_[^_]*\z"
_RATING_PATTERN = r"\A(?: *[+-]?[0-9]{1,9} *)?\z"

# PGN placeholders for a missing player or date.
UNKNOWN_PLAYER = "?"
UNKNOWN_DATE = "????.??.??"


def parse_utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a timezone-aware datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_utc_wall_time(timestamp: Column) -> Column:
    """Convert `timestamp` to a TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def format_archive_name(
    username: Column, year: Column, month: Column, fetched_at: Column
) -> Column:
    """Build the file name of a player's monthly archive."""
    truncated_time = F.substring_index(
        to_utc_wall_time(fetched_at).cast("string"), ".", 1
    )
    time_suffix = F.translate(truncated_time, "-: ", "")
    return F.format_string("%s_%d_%02d_%s.pgn", username, year, month, time_suffix)


def parse_archive_path(source_file: Column) -> dict[str, Column]:
    """Parse username, year and month from an archive path. `year` is null for a malformed name."""
    base_name = F.replace(F.substring_index(source_file, "/", -1), F.lit(".pgn"))
    return {
        "username": F.regexp_extract(base_name, _ARCHIVE_NAME_PATTERN, 1),
        "year": F.regexp_extract(base_name, _ARCHIVE_NAME_PATTERN, 2).try_cast(
            "bigint"
        ),
        "month": F.regexp_extract(base_name, _ARCHIVE_NAME_PATTERN, 3).try_cast(
            "bigint"
        ),
    }


def game_id(link: Column) -> Column:
    """Return the last path segment of a game link; empty if the link is empty or only slashes."""
    return F.substring_index(F.rtrim(link, F.lit("/")), "/", -1)


def game_date(utc_date: Column, local_date: Column) -> Column:
    """Return the dash-separated UTC date, falling back to the local date. It is not validated."""
    raw_date = F.coalesce(
        F.nullif(utc_date, F.lit("")), local_date, F.lit(UNKNOWN_DATE)
    )
    return F.replace(raw_date, F.lit("."), F.lit("-"))


def is_invalid_rating(text: Column) -> Column:
    """Return whether a rating tag contains a non-integer value, or null if the tag is missing."""
    return ~text.rlike(_RATING_PATTERN)


def parse_rating(text: Column) -> Column:
    """Parse a rating tag as an integer, defaulting to 0 for an unknown rating."""
    return F.coalesce(text.try_cast("bigint"), F.lit(0))


def player(name: Column) -> Column:
    """Return the player key: the lowercased name, or null if the player is unknown."""
    return F.when(~name.isin(UNKNOWN_PLAYER, ""), F.lower(name))
