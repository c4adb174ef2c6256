"""DuckDB SQL for the position queries that do not require game replay."""

SHARD_ASSIGNMENT = """
SELECT game_id, (row_number() OVER (ORDER BY game_id) - 1) // 100 AS chunk FROM silver_games"""
