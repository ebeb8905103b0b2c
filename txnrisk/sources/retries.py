"""Retry with backoff when a table is temporarily unavailable."""

import logging
import time
from collections.abc import Callable, Sequence
from typing import TypeVar

_log = logging.getLogger(__name__)

# Seconds to wait before each retry. The total is long enough to cover a database restart.
RETRY_DELAYS = (2, 4, 8, 16, 32)

Result = TypeVar("Result")


def call_with_retries(
    operation: Callable[[], Result], delays: Sequence[float] = RETRY_DELAYS
) -> Result:
    """Call ``operation``, retrying after each delay. Only ``ConnectionError`` is retried."""
    for retry_count, delay in enumerate([*delays, None]):
        try:
            result = operation()
        except ConnectionError as error:
            if delay is None:
                raise
            log_fields = {"error": str(error), "retry_in": delay}
            _log.warning("db_not_available_retrying", extra=log_fields)
            time.sleep(delay)
        else:
            if retry_count:
                _log.info("db_connected")
            return result
