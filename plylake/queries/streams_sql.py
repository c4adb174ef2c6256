"""DuckDB SQL equivalents of the streaming jobs' final output."""

from plylake.queries.registry_sql import CURRENT_ALIASES, PAIRING_TALLIES
from plylake.queries.selfplay_sql import TRAJECTORY_REWARDS
from plylake.queries.statistics_sql import OPENING_STATS

OPENING_STATS_STREAM = OPENING_STATS

SELFPLAY_REWARDS_STREAM = (
    f"SELECT game_id, ply, board, policy, value FROM ({TRAJECTORY_REWARDS})"
)

ARENA_GATE_STREAM = f"""
SELECT model, challenger, champion, games, wins, 20 * wins >= 11 * games AS passes, last_finished_at
FROM ({PAIRING_TALLIES})"""

GAME_RATE_STREAM = """
SELECT kind, date_trunc('hour', make_timestamp(epoch_us(finished_at))) AS hour_start,
       count(*) AS games, count(*) FILTER (result IN ('1-0', '0-1')) AS decisive,
       count(*) FILTER (result = '1/2-1/2') AS drawn, games - decisive - drawn AS unfinished
FROM (SELECT DISTINCT * FROM engine_games) GROUP BY kind, hour_start"""

CURRENT_ALIASES_STREAM = CURRENT_ALIASES
