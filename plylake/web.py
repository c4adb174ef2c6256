"""GET requests, and trying them again while the server is busy. Usable inside tasks."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

# A status and a body; neither if the server could not be reached.
FetchResult = tuple[int | None, bytes | None]


def http_get(
    url: str, headers: dict[str, str] | None = None, timeout: float = 15
) -> FetchResult:
    """The answer to a GET request, with the body's bytes as they came."""
    request = urllib.request.Request(
        url, headers={"User-Agent": "plylake", **(headers or {})}
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status or 200, response.read()
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class RetryPolicy:
    """A request gets up to `attempts` in all. It waits `first_wait` seconds before the second,
    and twice as long as last time before each further one."""

    attempts: int = 3
    first_wait: float = 1.0
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self):
        if self.attempts < 1 or self.first_wait < 0:
            raise ValueError(
                "A request needs at least one attempt, and no wait can be negative."
            )

    def persist(self, ask: Callable[[], tuple]) -> tuple[tuple, int]:
        """The last answer of `ask`, which starts with its status, and the number of attempts.

        Only a timeout, 429 (too many requests) and a server's error are worth another attempt.
        """
        attempt, answer = 1, ask()
        while attempt < self.attempts and (
            answer[0] in (None, 429) or 500 <= answer[0] <= 599
        ):
            self.sleep(self.first_wait * 2 ** (attempt - 1))
            attempt, answer = attempt + 1, ask()
        return answer, attempt
