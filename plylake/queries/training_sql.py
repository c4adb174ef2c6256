"""DuckDB SQL equivalents of the training queries that do not read shard contents."""

REPLAY_WINDOW = r"""
SELECT path, (row_number() OVER (ORDER BY modified_at DESC, path))::INTEGER AS position,
       make_timestamp(epoch_us(modified_at)) AS modified_at, size_bytes
FROM store_objects WHERE regexp_full_match(path, 'game-lake/gold/tensors/[^/]*\.npz')
QUALIFY position <= 50"""
