"""DuckDB SQL for the ingestion queries. Splits PGN with line-level window functions, not regex."""

RAW_GAMES = r"""
lines AS (
    SELECT source_file, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT source_file, string_split(replace(regexp_replace(content, '^\x{FEFF}', ''),
                                                   chr(13) || chr(10), chr(10)), chr(10)) AS parts
          FROM bronze_files)
), classed AS (
    SELECT *, regexp_full_match(line, '\[[A-Za-z0-9_]+ ".*"\][ \t]*') AS is_tag,
           min(number) FILTER (NOT regexp_full_match(line, '[ \t\r\f\v]*'))
               OVER (PARTITION BY source_file) AS first_number
    FROM lines
), starts AS (
    SELECT *, number = first_number OR is_tag AND NOT lag(is_tag) OVER file AS is_start
    FROM classed WHERE number >= first_number
    WINDOW file AS (PARTITION BY source_file ORDER BY number)
), game_lines AS (
    SELECT *, (count_if(is_start) OVER file - 1)::INTEGER AS game_index
    FROM starts WINDOW file AS (PARTITION BY source_file ORDER BY number)
), raw_games AS (
    SELECT source_file, game_index, count_if(is_tag)::INTEGER AS tag_lines,
           regexp_replace(
               coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_tag), ''),
               '^[\s\v]+|[\s\v]+$', '', 'g') AS movetext
    FROM game_lines GROUP BY source_file, game_index
), tags AS (
    SELECT source_file, game_index, regexp_extract(line, '\w+') AS tag,
           arg_max(regexp_extract(line, '"(.*)"', 1), number) AS value
    FROM game_lines WHERE is_tag GROUP BY ALL
), pieces AS (
    SELECT source_file, game_index, unnest(parts) AS piece, generate_subscripts(parts, 1) AS number
    FROM (SELECT *, regexp_extract_all(
                        ' ' || regexp_replace(movetext, '\{[^}]*\}?|;[^\n]*', ' ', 'g'),
                        '[()]|[^()]+') AS parts
          FROM raw_games)
), balances AS (
    SELECT *, sum((piece = '(')::INTEGER - (piece = ')')::INTEGER) OVER game AS balance
    FROM pieces WINDOW game AS (PARTITION BY source_file, game_index ORDER BY number)
), outside_variations AS (
    SELECT * FROM balances
    QUALIFY balance = min(balance) OVER (PARTITION BY source_file, game_index ORDER BY number)
), token_lists AS (
    SELECT source_file, game_index,
           regexp_extract_all(regexp_replace(string_agg(piece, ' ' ORDER BY number),
                                             '\)|\$\d+|\d+\.+|[!?]', ' ', 'g'),
                              '[^\s\v]+') AS tokens
    FROM outside_variations GROUP BY source_file, game_index
), main_lines AS (
    SELECT source_file, game_index,
           list_filter(tokens, lambda t: t IN ('1-0', '0-1', '1/2-1/2', '*'))[1] AS end_token,
           coalesce(list_position(tokens, end_token) - 1, len(tokens))::BIGINT AS ply_count,
           coalesce(array_to_string(tokens[1:ply_count], ' '), '') AS moves
    FROM token_lists
), file_names AS (
    SELECT source_file, parts.username, try_cast(parts.year AS BIGINT) AS year,
           try_cast(parts.month AS BIGINT) AS month
    FROM (SELECT source_file,
                 regexp_extract(replace(string_split(source_file, '/')[-1], '.pgn', ''),
                                '(?s)^(.*)_(\d{1,9})_(\d{1,9})_[^_]*$',
                                ['username', 'year', 'month']) AS parts
          FROM bronze_files)
), judged AS (
    SELECT *, tag['Link'] AS link,
           CASE WHEN year IS NULL THEN 'bad_file_name'
                WHEN coalesce(rtrim(tag['Link'], '/'), '') = '' THEN 'no_link'
                WHEN NOT regexp_full_match(tag['WhiteElo'], '( *[+-]?\d{1,9} *)?')
                  OR NOT regexp_full_match(tag['BlackElo'], '( *[+-]?\d{1,9} *)?')
                THEN 'bad_rating' END AS reason
    FROM main_lines JOIN file_names USING (source_file)
    LEFT JOIN (SELECT source_file, game_index, map_from_entries(list((tag, value))) AS tag
               FROM tags GROUP BY source_file, game_index) USING (source_file, game_index)
), parsed AS (
    SELECT string_split(rtrim(link, '/'), '/')[-1] AS game_id,
           replace(coalesce(nullif(tag['UTCDate'], ''), tag['Date'], '????.??.??'), '.', '-')
               AS game_date,
           source_file, username, year, month,
           coalesce(tag['White'], '?') AS white, coalesce(tag['Black'], '?') AS black,
           coalesce(try_cast(trim(tag['WhiteElo']) AS BIGINT), 0) AS white_elo,
           coalesce(try_cast(trim(tag['BlackElo']) AS BIGINT), 0) AS black_elo,
           coalesce(tag['Result'], end_token, '*') AS result, ply_count,
           tag['TimeControl'] AS time_control, tag['ECO'] AS eco, tag['ECOUrl'] AS eco_url,
           tag['Termination'] AS termination, game_index
    FROM judged WHERE reason IS NULL
), first_copies AS (
    SELECT * FROM parsed
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY source_file, game_index) = 1
)"""

TOP_PLAYERS = """
categories AS (
    SELECT snapshot_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           CASE WHEN status = 200 AND json_valid(payload) THEN payload END AS body,
           json_type(body, '$.live_rapid') AS kind,
           json_extract(body, '$.live_rapid[*]')[1:20] AS entries
    FROM leaderboards
), name_lists AS (
    SELECT snapshot_id, fetched_at,
           json_type(body) IS DISTINCT FROM 'OBJECT' OR coalesce(kind != 'ARRAY', false)
               OR len(list_filter(entries, lambda entry:
                      json_type(entry, '$.username') IS DISTINCT FROM 'VARCHAR')) > 0 AS fallback,
           CASE WHEN fallback THEN ['zorvath_bot', 'quelmira_x']
                ELSE list_transform(entries, lambda entry: json_extract_string(entry, '$.username'))
           END AS names
    FROM categories
), top_players AS (
    SELECT snapshot_id, generate_subscripts(names, 1)::INTEGER AS position,
           unnest(names) AS username, fallback,
           year(fetched_at) AS year, month(fetched_at) AS month
    FROM name_lists
)"""

LEADERBOARD_TOP_PLAYERS = f"""
WITH {TOP_PLAYERS} SELECT snapshot_id, position, username, fallback FROM top_players"""

BRONZE_INGEST = f"""
WITH {TOP_PLAYERS}, answers AS (
    SELECT * FROM archive_responses
    QUALIFY row_number() OVER (PARTITION BY lower(username), year, month
                               ORDER BY fetched_at DESC, response_id DESC) = 1
), outcomes AS (
    SELECT asked.*, fetched_at, body,
           CASE WHEN status IS NULL THEN 'error'
                WHEN status != 200 OR coalesce(body, '') = '' THEN 'no_data'
                ELSE 'saved' END AS outcome
    FROM (SELECT DISTINCT username, year, month FROM top_players) asked
    LEFT JOIN answers ON lower(asked.username) = lower(answers.username)
                     AND asked.year = answers.year AND asked.month = answers.month
)
SELECT username, year, month, outcome,
       CASE WHEN outcome = 'saved' THEN printf('bronze/raw_pgn/%s_%d_%02d_%s.pgn', username, year,
           month, strftime(make_timestamp(epoch_us(fetched_at)), '%Y%m%d%H%M%S'))
       END AS source_file,
       CASE WHEN outcome = 'saved' THEN strlen(body) END AS size_bytes,
       CASE WHEN outcome = 'saved' THEN sha256(body) END AS sha256
FROM outcomes"""

ARCHIVE_BACKFILL_PLAN = f"""
WITH {TOP_PLAYERS}, {RAW_GAMES}, counted AS (
    SELECT *,
           (SELECT count(*) FROM silver_games g WHERE g.year = p.year AND g.month = p.month
                AND player IN (lower(username), lower(white), lower(black))) AS stored_games,
           (SELECT count(*) FROM file_names f WHERE f.year = p.year AND f.month = p.month
                AND player = lower(username)) AS waiting_files
    FROM (SELECT lower(username) AS player, year, month, min(position) AS best_position
          FROM top_players WHERE NOT fallback GROUP BY ALL) p
)
SELECT *, stored_games + waiting_files = 0 AS needs_fetch FROM counted"""

ARCHIVE_BACKFILL = f"""
WITH turns AS (
    SELECT *, lower(username) AS player,
           row_number() OVER (PARTITION BY lower(username), year, month
                              ORDER BY fetched_at, response_id) AS turn,
           coalesce(status != 429 AND status NOT BETWEEN 500 AND 599, false) AS is_final
    FROM archive_responses
), last_turns AS (
    SELECT * FROM turns WHERE turn <= 3
    QUALIFY row_number() OVER (PARTITION BY player, year, month
                               ORDER BY CASE WHEN is_final THEN turn ELSE 9 - turn END) = 1
), fetched AS (
    SELECT player, year, month, (CASE WHEN is_final THEN turn ELSE 3 END)::INTEGER AS attempts,
           status,
           CASE WHEN status IS NULL THEN 'error'
                WHEN status != 200 OR coalesce(body, '') = '' THEN 'no_data'
                ELSE 'saved' END AS outcome,
           CASE WHEN outcome = 'saved' THEN printf('bronze/raw_pgn/%s_%d_%02d_%s.pgn', player, year,
               month, strftime(make_timestamp(epoch_us(fetched_at)), '%Y%m%d%H%M%S'))
           END AS source_file, body
    FROM ({ARCHIVE_BACKFILL_PLAN}) LEFT JOIN last_turns USING (player, year, month)
    WHERE needs_fetch
), landed AS (
    SELECT source_file, body AS content FROM fetched WHERE outcome = 'saved'
), {RAW_GAMES.replace("bronze_files", "landed")}
SELECT * EXCLUDE (body),
       (SELECT count(*) FROM judged WHERE source_file = f.source_file) AS found,
       (SELECT count(reason) FROM judged WHERE source_file = f.source_file) AS rejected,
       (SELECT count(*) FROM first_copies WHERE source_file = f.source_file
            AND game_id NOT IN (SELECT game_id FROM silver_games)) AS appended
FROM fetched f"""

PGN_SPLIT_GAMES = f"WITH {RAW_GAMES} SELECT * FROM raw_games"

PGN_TAGS = f"WITH {RAW_GAMES} SELECT * FROM tags"

PGN_MAIN_LINE = f"""
WITH {RAW_GAMES} SELECT source_file, game_index, moves, ply_count, end_token FROM main_lines"""

PGN_CLEAN = rf"""
WITH {RAW_GAMES}, headers AS (
    SELECT source_file, game_index,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_tag), '') AS header
    FROM game_lines GROUP BY ALL
), starts_at AS (
    SELECT *, regexp_extract(tag['FEN'], '^\S+ ([wb]) [-KQkq]+ \S+ \d+ (\d+)$',
                             ['side', 'number']) AS fen,
           coalesce(2 * try_cast(fen['number'] AS INTEGER) + (fen['side'] = 'b')::INTEGER, 2) - 1
               AS shift
    FROM judged
)
SELECT source_file, game_index, header || repeat(chr(10), 2) || array_to_string(list_append(
           list_transform(regexp_extract_all(moves, '[^ ]+'), lambda move, n: concat(
               (shift + n) // 2 || CASE WHEN (shift + n) % 2 = 0 THEN '. '
                                        WHEN n = 1 THEN '... ' END,
               move)),
           CASE WHEN tag['Result'] IN ('1-0', '0-1', '1/2-1/2', '*') THEN tag['Result']
                ELSE coalesce(end_token, '*') END), ' ') AS full_pgn
FROM starts_at JOIN headers USING (source_file, game_index)"""

PARSED_GAMES = f"WITH {RAW_GAMES} SELECT * FROM parsed"

QUARANTINE_BAD_INPUT = f"""
WITH {RAW_GAMES}
SELECT source_file, game_index, reason, link FROM judged WHERE reason IS NOT NULL"""

INGEST_AUDIT = f"""
WITH {RAW_GAMES}, fates AS (
    SELECT source_file,
           CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN game_id IS NULL THEN 'repeated'
                WHEN game_id IN (SELECT game_id FROM silver_games) THEN 'stored'
                ELSE 'appended' END AS fate
    FROM judged LEFT JOIN first_copies USING (source_file, game_index)
)
SELECT source_file, count(fate) AS found,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'stored') AS already_stored,
       count(*) FILTER (fate = 'appended') AS appended
FROM bronze_files LEFT JOIN fates USING (source_file) GROUP BY source_file"""

OPENING_WIN_RATE_FROM_PGN = f"""
WITH {RAW_GAMES}
SELECT eco, count(*) AS games, count(*) FILTER (result = '1-0') AS white_wins,
       white_wins / games AS white_win_rate, avg(ply_count) AS avg_plies
FROM first_copies WHERE eco IS NOT NULL GROUP BY eco"""

SILVER_INGEST_RESTART = f"""
WITH {RAW_GAMES}, candidates AS (
    SELECT game_id, source_file, ply_count, ingested_at, 0 AS run, 0 AS game_index
    FROM silver_games
    UNION ALL
    SELECT game_id, source_file, ply_count, '2025-01-10T02:00:00', 1, game_index
    FROM parsed JOIN bronze_files USING (source_file)
    WHERE epoch_us(modified_at) < epoch_us(TIMESTAMP '2025-01-10')
    UNION ALL
    SELECT game_id, source_file, ply_count, '2025-01-15T02:00:00', 2, game_index FROM parsed
)
SELECT game_id, source_file, ply_count, ingested_at FROM candidates
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY run, source_file, game_index) = 1"""

NEW_GAMES_ANTI_JOIN = f"""
WITH {RAW_GAMES}
SELECT * EXCLUDE (game_index) FROM first_copies ANTI JOIN silver_games USING (game_id)"""
