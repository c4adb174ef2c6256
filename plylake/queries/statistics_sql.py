"""DuckDB SQL for the feature and statistics queries."""

_OUTCOMES = """count(*) AS games,
       count(*) FILTER (result = '1-0') AS white_wins,
       count(*) FILTER (result = '0-1') AS black_wins,
       count(*) FILTER (result = '1/2-1/2') AS draws"""

TERMINATION_TYPE = """CASE
    WHEN termination ILIKE '%won by checkmate%' THEN 'Checkmate'
    WHEN termination ILIKE '%won by resignation%' THEN 'Resignation'
    WHEN termination ILIKE '%won on time%' THEN 'Time'
    WHEN termination ILIKE '%abandoned%' THEN 'Abandoned'
    WHEN termination ILIKE '%drawn by agreement%' THEN 'Agreement'
    WHEN termination ILIKE '%drawn by stalemate%' THEN 'Stalemate'
    WHEN termination ILIKE '%drawn by insufficient material%' THEN 'Insufficient Material'
    WHEN termination ILIKE '%drawn by 50-move rule%' THEN '50-move Rule'
    WHEN termination ILIKE '%drawn by repetition%' THEN 'Repetition'
    ELSE 'Other' END"""

GOLD_FEATURES = """
SELECT * EXCLUDE (full_pgn), white_elo - black_elo AS elo_diff,
       (white_elo > black_elo)::TINYINT AS white_advantage_numeric,
       sign(white_elo - black_elo)::INTEGER AS white_advantage_tri,
       CASE WHEN ply_count < 20 THEN 'opening' WHEN ply_count < 60 THEN 'middlegame'
            ELSE 'endgame' END AS game_phase,
       CASE WHEN ply_count < 30 THEN 'short' WHEN ply_count < 70 THEN 'medium'
            ELSE 'long' END AS game_length_cat
FROM silver_games"""

GOLD_FEATURES_UPSERT = f"""
SELECT game_id, ingested_at, elo_diff, white_advantage_numeric, white_advantage_tri, game_phase,
       game_length_cat, CASE WHEN ingested_at >= '2024-07-01' THEN 2 ELSE 1 END AS load_number
FROM ({GOLD_FEATURES})"""

RESULT_DISTRIBUTION = f"SELECT {_OUTCOMES} FROM silver_games"

TERMINATION_DISTRIBUTION = f"""
SELECT {TERMINATION_TYPE} AS termination_type, count(*) AS games FROM silver_games GROUP BY ALL"""

_HISTOGRAM = """
SELECT bin, low + bin * span / {bins} AS lower_edge, low + (bin + 1) * span / {bins} AS upper_edge,
       count(*) AS frequency
FROM (SELECT min(x) OVER () AS low, max(x) OVER () - low AS span,
             CASE WHEN span = 0 THEN 0
                  ELSE least((x - low) * {bins} // span, {bins} - 1) END::INTEGER AS bin
      FROM (SELECT {value} AS x FROM silver_games))
GROUP BY bin, low, span"""

ELO_HISTOGRAM = _HISTOGRAM.format(value="unnest([white_elo, black_elo])", bins=40)
ELO_DIFF_HISTOGRAM = _HISTOGRAM.format(value="white_elo - black_elo", bins=40)
PLY_COUNT_HISTOGRAM = _HISTOGRAM.format(value="ply_count", bins=50)

TIME_CONTROL_COUNTS = """
SELECT time_control, count(*) AS games
FROM silver_games WHERE time_control IS NOT NULL GROUP BY ALL"""

ECO_VOLUME_COUNTS = """
SELECT eco[1] AS volume, count(*) AS games FROM silver_games WHERE eco != '' GROUP BY ALL"""

OPENING_STATS = f"""
SELECT eco, {_OUTCOMES}, white_wins / games AS white_win_rate,
       avg((white_elo + black_elo) / 2) AS avg_elo
FROM silver_games WHERE eco IS NOT NULL GROUP BY eco"""

TOP_ECO_CODES = f"""
SELECT eco, games, (row_number() OVER (ORDER BY games DESC, eco))::INTEGER AS position
FROM ({OPENING_STATS}) QUALIFY position <= 20"""

WHITE_WIN_RATE_BY_ECO = f"SELECT eco, games, white_win_rate FROM ({OPENING_STATS})"

AVG_ELO_BY_ECO = f"SELECT eco, games, avg_elo FROM ({OPENING_STATS})"

_BOX = """
SELECT termination_type, count(*) AS games, q1, median, q3,
       min(x) FILTER (inside) AS low_whisker, max(x) FILTER (inside) AS high_whisker,
       count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, quantile_cont(x, 0.25) OVER ending AS q1,
             quantile_cont(x, 0.5) OVER ending AS median,
             quantile_cont(x, 0.75) OVER ending AS q3,
             x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM (SELECT {type} AS termination_type, ({value})::DOUBLE AS x FROM silver_games)
      WINDOW ending AS (PARTITION BY termination_type))
GROUP BY termination_type, q1, median, q3"""

PLY_BOX_BY_TERMINATION = _BOX.format(type=TERMINATION_TYPE, value="ply_count")
ELO_BOX_BY_TERMINATION = _BOX.format(
    type=TERMINATION_TYPE, value="(white_elo + black_elo) / 2"
)

_BOX_STAT_COLUMNS = "q1, median, q3, low_whisker, high_whisker, outliers"

DATASET_REPORT = f"""
SELECT section, label::VARCHAR AS label, value::DOUBLE AS value FROM (
    SELECT 'result_distribution' AS section, label, value
    FROM (SELECT * FROM ({RESULT_DISTRIBUTION}) WHERE games > 0)
    UNPIVOT (value FOR label IN (games, white_wins, black_wins, draws))
    UNION ALL SELECT 'termination_distribution', * FROM ({TERMINATION_DISTRIBUTION})
    UNION ALL SELECT 'time_control_counts', * FROM ({TIME_CONTROL_COUNTS})
    UNION ALL SELECT 'eco_volume_counts', * FROM ({ECO_VOLUME_COUNTS})
    UNION ALL SELECT 'top_eco_codes', eco, games FROM ({TOP_ECO_CODES})
    UNION ALL SELECT 'elo_histogram', bin, frequency FROM ({ELO_HISTOGRAM})
    UNION ALL SELECT 'elo_diff_histogram', bin, frequency FROM ({ELO_DIFF_HISTOGRAM})
    UNION ALL SELECT 'ply_count_histogram', bin, frequency FROM ({PLY_COUNT_HISTOGRAM})
    UNION ALL SELECT 'white_win_rate_by_eco', eco, white_win_rate FROM ({OPENING_STATS})
    UNION ALL SELECT 'avg_elo_by_eco', eco, avg_elo FROM ({OPENING_STATS})
    UNION ALL SELECT 'ply_box_by_termination', termination_type || ':' || figure, value
    FROM ({PLY_BOX_BY_TERMINATION}) UNPIVOT (value FOR figure IN ({_BOX_STAT_COLUMNS}))
    UNION ALL SELECT 'elo_box_by_termination', termination_type || ':' || figure, value
    FROM ({ELO_BOX_BY_TERMINATION}) UNPIVOT (value FOR figure IN ({_BOX_STAT_COLUMNS}))
)"""

RATING_ADVANTAGE_OUTCOMES = f"""
SELECT (floor(elo_diff / 100) * 100)::BIGINT AS diff_band, game_length_cat, {_OUTCOMES},
       white_wins / games AS white_win_rate
FROM ({GOLD_FEATURES})
WHERE white_elo > 0 AND black_elo > 0 AND result IN ('1-0', '0-1', '1/2-1/2')
GROUP BY diff_band, game_length_cat"""

SILVER_QUALITY_REPORT = r"""
SELECT year, month, count(*) AS games,
       count(*) FILTER (0 IN (white_elo, black_elo)) AS missing_rating,
       count(*) FILTER (white IN ('?', '') OR black IN ('?', '')) AS unknown_player,
       count(*) FILTER (played IS NULL) AS bad_date,
       count(*) FILTER (year(played) != year OR month(played) != month) AS other_month,
       count(*) FILTER (coalesce(result, '') NOT IN ('1-0', '0-1', '1/2-1/2')) AS no_result,
       count(*) FILTER (ply_count = 0) AS no_moves,
       count(*) FILTER (NOT regexp_full_match(coalesce(eco, ''), '[A-E]\d\d')) AS bad_eco,
       count(*) FILTER (ingested_at IS NULL) AS unstamped
FROM (SELECT *, CASE WHEN regexp_full_match(game_date, '\d{4}-\d\d-\d\d') AND game_date >= '0001'
                     THEN try_cast(game_date AS DATE) END AS played
      FROM silver_games)
GROUP BY year, month"""

PLAYER_MONTHLY_FORM = """
WITH appearances AS (
    SELECT lower(white) AS player, year, month, white_elo AS elo, result FROM silver_games
    UNION ALL
    SELECT lower(black), year, month, black_elo,
           CASE result WHEN '1-0' THEN '0-1' WHEN '0-1' THEN '1-0' ELSE result END
    FROM silver_games
), months AS (
    SELECT player, year, month, count(*) AS games, count(*) FILTER (result = '1-0') AS wins,
           count(*) FILTER (result = '0-1') AS losses,
           count(*) FILTER (result = '1/2-1/2') AS draws,
           avg(elo) FILTER (elo > 0) AS avg_elo
    FROM appearances WHERE player NOT IN ('?', '') GROUP BY ALL
)
SELECT *, (SELECT arg_max(avg_elo, (year, month)) FROM months earlier
           WHERE earlier.player = months.player AND earlier.avg_elo IS NOT NULL
             AND (earlier.year, earlier.month) < (months.year, months.month)) AS previous_elo
FROM months"""
