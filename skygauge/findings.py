"""Report data quality issues as warnings by default, or as errors in strict mode."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("skygauge")

_MAX_EXAMPLES_IN_MESSAGE = 5


class DataQualityError(ValueError):
    """Raised when input fails a data quality check in strict mode."""


def report_findings(findings: DataFrame, description: str, *, strict: bool) -> None:
    """Log a warning with sample rows from ``findings``, or raise if ``strict``. No-op if empty."""
    examples = findings.take(_MAX_EXAMPLES_IN_MESSAGE)
    if not examples:
        return
    message = f"{description}, for example {[row.asDict() for row in examples]}"
    if strict:
        raise DataQualityError(message)
    log.warning(message)
