"""Input table schemas. Reading with an explicit schema avoids inferring it from file footers."""

TABLES = {
    "leaderboards": "snapshot_id bigint, fetched_at timestamp, status int, payload string",
    "archive_responses": (
        "response_id bigint, username string, year bigint, month bigint, fetched_at timestamp, "
        "status int, body string"
    ),
    "bronze_files": "source_file string, modified_at timestamp, content string",
    "silver_games": (
        "game_id string, game_date string, source_file string, username string, year bigint, "
        "month bigint, white string, black string, white_elo bigint, black_elo bigint, "
        "result string, ply_count bigint, time_control string, full_pgn string, eco string, "
        "eco_url string, termination string, ingested_at string"
    ),
    "selfplay_positions": (
        "game_id bigint, ply int, version bigint, white_to_move boolean, board string, "
        "uci string, logged_at timestamp"
    ),
    "engine_games": (
        "game_id bigint, kind string, batch string, model string, champion bigint, "
        "challenger bigint, challenger_white boolean, result string, finished_at timestamp"
    ),
    "challenger_games": (
        "game_id bigint, model string, champion bigint, challenger bigint, "
        "challenger_white boolean, result string, finished_at timestamp"
    ),
    "store_objects": (
        "path string, bucket string, size_bytes bigint, modified_at timestamp, content binary"
    ),
    "training_runs": (
        "run_id string, experiment_id string, experiment_name string, model string, "
        "status string, start_time timestamp, end_time timestamp, params map<string, string>, "
        "metrics map<string, double>, "
        "epochs array<struct<epoch: int, loss: double, checkpoint_uri: string>>"
    ),
    "job_polls": "submission_id string, polled_at timestamp, payload string",
    "model_versions": (
        "model string, version bigint, run_id string, created_at timestamp, pointer_json string"
    ),
    "alias_events": "seq bigint, model string, alias string, version bigint, set_at timestamp",
    "model_weights": (
        "weights_path string, layer string, unit int, bias float, weights array<float>"
    ),
}

GAME_COLUMNS = tuple(field.split()[0] for field in TABLES["silver_games"].split(", "))
REQUEST_KEY = ["username", "year", "month"]

QUARANTINE = (
    "source_file string, game_index int, reason string, link string, raw_text string"
)
SELFPLAY_SAMPLES = "game_id bigint, ply int, board string, policy int, value float"
