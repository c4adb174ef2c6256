"""Column expressions for the JSON pointer that links a model version to its checkpoint."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plylake.functions.payloads import get_string_field

# The pointer's only JSON key, and the name of the weights file within a checkpoint.
POINTER_KEY = "minio_checkpoint_uri"
WEIGHTS_FILE = "model_latest.pt"


def pointer_json(uri: Column) -> Column:
    """Build a JSON pointer to the checkpoint at `uri`."""
    return F.to_json(F.struct(uri.alias(POINTER_KEY)))


def checkpoint_uri(pointer: Column) -> Column:
    """Extract the checkpoint URI from a pointer, or null if the pointer is missing or malformed."""
    return get_string_field(pointer, POINTER_KEY)


def weights_path(uri: Column) -> Column:
    """Return the object key of a checkpoint's weights file."""
    return F.concat(F.replace(uri, F.lit("s3://")), F.lit(f"/{WEIGHTS_FILE}"))


def trainer_dir(uri: Column, model: Column, models_dir: str) -> Column:
    """Return the directory directly under the model directory, or null if `uri` is outside it."""
    prefix = F.concat(F.lit(f"{models_dir}/"), model, F.lit("/"))
    start = F.nullifzero(F.position(prefix, uri)) + F.length(prefix)
    return F.substring_index(F.substr(uri, start), "/", 1)
