"""Named pipeline stages, so that errors identify which stage of a job failed."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Raised when a stage fails. Subsequent stages are not run."""

    def __init__(self, name: str, cause: Exception):
        super().__init__(f"The stage '{name}' failed: {cause}")
        self.stage = name


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log the block's duration, or wrap its exception in a StageError if it fails."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        raise StageError(name, error) from error
    log.info("The stage '%s' took %.1f s.", name, time.monotonic() - start_time)
