"""Object store names and prefixes, as used in listings, file names and checkpoint paths."""

BUCKET = "game-lake"
INBOX = "bronze/raw_pgn"
ARCHIVE = "bronze/archive_pgn"
SHARDS = "gold/tensors"
RETIRED_SHARDS = "gold/retired_tensors"
MODELS = "models"
SELFPLAY_PREFIX = "selfplay_"
TRAINER_FOLDER_PREFIX = "TorchTrainer_"
