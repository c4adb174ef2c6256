"""I/O for tables, file directories, training shards and the game site."""
