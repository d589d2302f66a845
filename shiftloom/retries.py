"""Retry logic for transient cluster and storage failures."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from time import sleep
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

log = logging.getLogger(__name__)

T = TypeVar("T")

# Backoff delays after the first and second failures.
RETRY_DELAYS_SECONDS = (2, 4)

# Exceptions raised by a failed Spark job or an unreachable file system.
JOB_ERRORS = (OSError, Py4JJavaError, PySparkException)

# Matches the SQLSTATE codes for invalid values and raise_error, and Python UDF exceptions.
_DATA_ERROR_PATTERN = re.compile(r"SQLSTATE: (22...|P0001)|PythonException")


def is_data_error(error: Exception) -> bool:
    """Return whether the failure was caused by the data and would recur on retry."""
    return _DATA_ERROR_PATTERN.search(f"{type(error).__name__} {error}") is not None


def with_retries(step: Callable[[], T], description: str) -> T:
    """Attempt an idempotent ``step`` up to three times, raising the last error if all fail.

    Data errors are raised immediately, without a retry.
    """
    for delay_seconds in RETRY_DELAYS_SECONDS:
        try:
            return step()
        except JOB_ERRORS as error:
            if is_data_error(error):
                raise
            log.warning(
                "%s failed; trying again in %d seconds",
                description,
                delay_seconds,
                exc_info=True,
            )
            sleep(delay_seconds)
    return step()
