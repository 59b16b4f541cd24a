"""Supervise a job's streaming queries, restarting them from their checkpoints if any fails."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

_POLL_SECONDS = 1
# Large enough for any practical backoff, and small enough to avoid float overflow.
_MAX_BACKOFF_EXPONENT = 64


@dataclass(frozen=True)
class RestartPolicy:
    """Limit on consecutive restarts without progress, and the backoff between them."""

    max_restarts: int = 3
    first_wait_seconds: float = 1.0
    max_wait_seconds: float = 300.0

    def wait_seconds(self, consecutive_failures: int) -> float:
        """Return the exponential backoff delay, capped at ``max_wait_seconds``."""
        exponent = min(consecutive_failures - 1, _MAX_BACKOFF_EXPONENT)
        return min(self.first_wait_seconds * 2**exponent, self.max_wait_seconds)


DEFAULT_POLICY = RestartPolicy()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries stop cleanly; raise as soon as one fails."""
    while queries:
        queries = [
            query for query in queries if not query.awaitTermination(_POLL_SECONDS)
        ]


def supervise(
    *start_fns: Callable[[], StreamingQuery],
    policy: RestartPolicy = DEFAULT_POLICY,
    attend: Callable[[Sequence[StreamingQuery]], None] = await_all,
) -> int:
    """Start queries with ``start_fns``, run them until ``attend`` returns, then stop them.

    If one fails, all of the job's queries are stopped and restarted; other queries in the session
    are unaffected. The consecutive failure count resets if the failed query completed a batch
    during the attempt. Returns the number of restarts, or raises the last error once
    ``policy.max_restarts`` is exceeded.
    """
    restarts = consecutive_failures = 0
    while True:
        queries: list[StreamingQuery] = []
        try:
            for start in start_fns:
                queries.append(start())
            attend(queries)
            return restarts
        except StreamingQueryException as error:
            reports = [
                query.lastProgress for query in queries if query.exception() is not None
            ]
            consecutive_failures = 1 if any(reports) else consecutive_failures + 1
            if consecutive_failures > policy.max_restarts:
                raise
            last_batch_ids = [report.batchId for report in reports if report]
            log.warning(
                "restarting after %s; last batch: %s",
                error.getMessage(),
                last_batch_ids,
            )
        finally:
            for query in queries:
                query.stop()
        time.sleep(policy.wait_seconds(consecutive_failures))
        restarts += 1
