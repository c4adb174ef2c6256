"""DuckDB SQL for the self-play queries. Assigns vocabulary IDs by sort order, not by formula."""

VOCABULARY = """
squares AS (
    SELECT number, 'abcdefgh'[number % 8 + 1] || (number // 8 + 1) AS name
    FROM range(64) AS numbers(number)
), vocabulary AS (
    SELECT (row_number() OVER (ORDER BY letter != '', origin.number, target.number,
                                        strpos('qrbn', letter)) - 1)::INTEGER AS policy,
           origin.name || target.name || letter AS uci
    FROM (SELECT *, unnest(['', 'q', 'r', 'b', 'n']) AS letter FROM squares) origin
    JOIN squares target ON origin.number != target.number
    WHERE letter = '' OR origin.number // 8 IN (1, 6)
                     AND abs(origin.number - target.number) IN (7, 8, 9)
)"""

_REWARDS = f"""
{VOCABULARY}, rewards AS (
    SELECT DISTINCT game_id, ply, board, white_to_move, policy, batch,
           CASE result WHEN '1-0' THEN 1 WHEN '0-1' THEN -1 ELSE 0 END AS score,
           score::FLOAT AS reward,
           (CASE WHEN white_to_move THEN score ELSE -score END)::FLOAT AS value
    FROM selfplay_positions JOIN vocabulary USING (uci) JOIN engine_games USING (game_id)
    WHERE kind = 'selfplay'
)"""

ACTION_VOCABULARY = f"""
WITH {VOCABULARY}
SELECT policy, uci, count(game_id) AS times_played
FROM vocabulary LEFT JOIN (SELECT DISTINCT game_id, ply, uci FROM selfplay_positions) USING (uci)
GROUP BY ALL"""

TRAJECTORY_REWARDS = f"""
WITH {_REWARDS} SELECT game_id, ply, board, white_to_move, policy, reward, value FROM rewards"""

SELFPLAY_EXPORT = f"""
WITH {_REWARDS}, placed AS (
    SELECT *, row_number() OVER (PARTITION BY batch ORDER BY game_id, ply) AS place,
           list_sum(list_transform(range(64), lambda square:
               64 * (list_position(string_split('PNBRQKpnbrqk', ''), board[square + 1]) - 1)
               + square)) AS cells
    FROM rewards WHERE batch IS NOT NULL
)
SELECT 'selfplay_' || batch || '.npz' AS file_name, count(DISTINCT game_id) AS games,
       count(*) AS samples, coalesce(sum(cells), 0)::BIGINT AS state_checksum,
       sum(policy * place)::BIGINT AS policy_checksum, sum(value)::BIGINT AS value_sum
FROM placed GROUP BY batch"""

SELFPLAY_LOG_AUDIT = f"""
WITH {VOCABULARY}, ends AS (
    SELECT DISTINCT game_id, true AS is_end FROM engine_games WHERE kind = 'selfplay'
)
SELECT game_id, count(is_end) > 0 AS ended, count(DISTINCT ply) AS plies,
       count(ply) - plies AS repeated_rows,
       greatest(max(ply) + 1, 0) - count(DISTINCT ply) FILTER (ply >= 0) AS missing_plies,
       count(DISTINCT ply) FILTER (policy IS NULL) AS unknown_moves,
       ended AND plies > 0 AND missing_plies = 0 AND unknown_moves = 0 AS complete
FROM selfplay_positions LEFT JOIN vocabulary USING (uci) FULL JOIN ends USING (game_id)
GROUP BY game_id"""
