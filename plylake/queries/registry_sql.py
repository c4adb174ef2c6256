"""DuckDB SQL for the registry and arena queries."""

from plylake.queries.tracking_sql import BEST_CHECKPOINT

_ROLES = """
latest AS (
    SELECT * FROM alias_events
    QUALIFY row_number() OVER (PARTITION BY model, alias ORDER BY seq DESC) = 1
), roles AS (
    SELECT model, alias, version, run_id,
           CASE WHEN json_valid(pointer_json) THEN pointer_json END AS pointer,
           CASE WHEN json_type(pointer, '$.minio_checkpoint_uri') = 'VARCHAR'
                THEN pointer ->> '$.minio_checkpoint_uri' END AS checkpoint_uri,
           replace(checkpoint_uri, 's3://', '') || '/model_latest.pt' AS weights_path,
           regexp_extract_all(checkpoint_uri,
               'game-lake/models/' || regexp_escape(model) || '/([^/]*)', 1)[1] AS trainer_dir
    FROM (SELECT model, unnest(['champion', 'challenger']) AS alias
          FROM (SELECT model FROM alias_events UNION SELECT model FROM model_versions))
    LEFT JOIN latest USING (model, alias) LEFT JOIN model_versions USING (model, version)
)"""

CURRENT_ALIASES = f"""
WITH {_ROLES}
SELECT model, alias, version, seq, make_timestamp(epoch_us(set_at)) AS set_at
FROM latest WHERE version IS NOT NULL"""

RESOLVE_MODEL_ALIAS = f"WITH {_ROLES} SELECT * EXCLUDE (pointer) FROM roles"

REGISTER_CHALLENGER = f"""
WITH highest AS (
    SELECT model, max(version) AS highest
    FROM (SELECT model, version FROM model_versions
          UNION ALL SELECT model, version FROM alias_events)
    GROUP BY model
), due AS (
    SELECT model, coalesce(highest, 0) + row_number()
               OVER (PARTITION BY model ORDER BY end_time NULLS LAST, run_id) AS version,
           run_id, checkpoint_uri
    FROM training_runs JOIN ({BEST_CHECKPOINT}) USING (run_id) LEFT JOIN highest USING (model)
    ANTI JOIN model_versions USING (run_id)
    WHERE status = 'FINISHED' AND model IS NOT NULL AND checkpoint_uri IS NOT NULL
)
SELECT *, version = max(version) OVER (PARTITION BY model) AS is_challenger FROM due"""

PAIRING_TALLIES = """
SELECT model, challenger, champion, count(*) AS games,
       count(*) FILTER (result = winning) AS wins,
       count(*) FILTER (result = reverse(winning)) AS losses,
       games - wins - losses AS draws, wins / games AS win_rate,
       make_timestamp(epoch_us(max(finished_at))) AS last_finished_at
FROM (SELECT DISTINCT *, CASE WHEN NOT challenger_white THEN '0-1' ELSE '1-0' END AS winning
      FROM engine_games WHERE kind = 'arena' AND challenger IS NOT NULL AND champion IS NOT NULL)
GROUP BY model, challenger, champion"""

MATCH_TALLY = f"SELECT * EXCLUDE (last_finished_at) FROM ({PAIRING_TALLIES})"

ARENA_EVALUATION = f"""
WITH {_ROLES}, contenders AS (
    SELECT model, max(version) FILTER (alias = 'champion') AS champion,
           max(version) FILTER (alias = 'challenger') AS challenger
    FROM latest GROUP BY model
)
SELECT model, champion, challenger, coalesce(games, 0) AS games, coalesce(wins, 0) AS wins,
       coalesce(losses, 0) AS losses, coalesce(draws, 0) AS draws, win_rate,
       coalesce(20 * wins >= 11 * games, false) AS promoted,
       CASE WHEN promoted THEN challenger ELSE champion END AS new_champion
FROM contenders LEFT JOIN ({MATCH_TALLY}) USING (model, champion, challenger)"""

ARENA_RESULT_INTAKE = """
WITH reported AS (
    SELECT DISTINCT game_id, 'arena' AS kind, NULL::VARCHAR AS batch, model, champion, challenger,
           challenger_white, result, finished_at
    FROM challenger_games
), contested AS (
    SELECT game_id FROM (FROM reported UNION FROM engine_games) GROUP BY game_id HAVING count(*) > 1
), fates AS (
    SELECT *, 'known' AS standing FROM (FROM reported INTERSECT FROM engine_games)
    UNION ALL
    SELECT *, CASE WHEN game_id IN (FROM contested) THEN 'conflict' ELSE 'new' END
    FROM (FROM reported EXCEPT FROM engine_games)
)
SELECT model, challenger, champion,
       CASE WHEN game_id IS NULL OR model IS NULL OR finished_at IS NULL THEN 'incomplete'
            ELSE standing END AS fate,
       count(*) AS games
FROM fates GROUP BY ALL"""

ARENA_EARLY_STOPPING = """
WITH running AS (
    SELECT model, challenger, champion, count(*) OVER so_far AS played,
           count(*) FILTER (result = winning) OVER so_far AS won,
           won * ln(0.6 / 0.5) + (played - won) * ln(0.4 / 0.5) AS ratio
    FROM (SELECT DISTINCT *, CASE WHEN NOT challenger_white THEN '0-1' ELSE '1-0' END AS winning
          FROM engine_games
          WHERE kind = 'arena' AND challenger IS NOT NULL AND champion IS NOT NULL)
    WINDOW so_far AS (PARTITION BY model, challenger, champion ORDER BY finished_at, game_id)
)
SELECT model, challenger, champion, max(played) AS games, max(won) AS wins,
       min(played) FILTER (abs(ratio) >= ln(19)) AS games_needed,
       coalesce(arg_min(CASE WHEN ratio > 0 THEN 'promote' ELSE 'reject' END, played)
                    FILTER (abs(ratio) >= ln(19)), 'open') AS verdict,
       20 * wins >= 11 * games AS passes_gate
FROM running GROUP BY model, challenger, champion"""

REGISTRY_CLEANUP = f"""
WITH {_ROLES}, kept AS (
    SELECT * FROM roles SEMI JOIN model_versions USING (model, version)
), folders AS (
    SELECT model, segments[1] AS name, count(*) AS objects, sum(size_bytes)::BIGINT AS size_bytes
    FROM (SELECT model, size_bytes, string_split(substr(path, length(folder) + 1), '/') AS segments
          FROM (SELECT DISTINCT model, 'game-lake/models/' || model || '/' AS folder
                FROM model_versions)
          JOIN store_objects ON starts_with(path, folder))
    WHERE len(segments) > 1 AND starts_with(segments[1], 'TorchTrainer_') GROUP BY ALL
)
SELECT model, 'folder' AS kind, name,
       CASE WHEN EXISTS (FROM kept WHERE kept.model = folders.model
                                     AND (trainer_dir = name OR checkpoint_uri IS NULL))
            THEN 'keep' ELSE 'delete' END AS action,
       objects, size_bytes
FROM folders
UNION ALL
SELECT model, 'version', version::VARCHAR,
       CASE WHEN EXISTS (FROM kept WHERE kept.model = v.model AND kept.version = v.version)
            THEN 'keep' ELSE 'delete' END, NULL, NULL
FROM model_versions v"""

_ANCESTRY = f"""
parents AS (
    SELECT model, version, CASE WHEN champion < version THEN champion END AS parent_version
    FROM (SELECT *, (SELECT e.version FROM alias_events e
                     WHERE e.model = v.model AND alias = 'champion' AND set_at < created_at
                     ORDER BY seq DESC LIMIT 1) AS champion
          FROM model_versions v)
), links AS (
    SELECT p.*, coalesce(games, 0) AS games,
           coalesce(400 * log10((wins + draws / 2 + 0.5) / (losses + draws / 2 + 0.5)), 0)
               AS elo_gain
    FROM parents p LEFT JOIN ({MATCH_TALLY}) t
      ON t.model = p.model AND challenger = version AND champion = parent_version
), walks AS (
    SELECT *, 0 AS generation, version AS root_version, 1500::DOUBLE AS elo FROM links
    UNION ALL
    SELECT w.model, w.version, w.parent_version, w.games, w.elo_gain, generation + 1,
           l.parent_version, elo + l.elo_gain
    FROM walks w JOIN links l ON l.model = w.model AND l.version = root_version
    WHERE l.parent_version IS NOT NULL
), ancestry AS (
    SELECT * FROM walks QUALIFY generation = max(generation) OVER (PARTITION BY model, version)
)"""

MODEL_LINEAGE = f"""
WITH RECURSIVE {_ANCESTRY}
SELECT model, version, parent_version, generation, root_version FROM ancestry"""

MODEL_ELO_PROGRESSION = f"""
WITH RECURSIVE {_ANCESTRY} SELECT model, version, games, elo_gain, elo FROM ancestry"""
