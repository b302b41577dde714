"""Date arithmetic and parsing. Uses TIMESTAMP_NTZ, so the session time zone has no effect."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86400

TimestampLike = ColumnOrName | datetime

# Regex for each date format token. The token is also used as the capture group name.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "[0-9]{2}",
    "mm": "[0-9]{2}",
    "ss": "[0-9]{2}",
}
_FORMAT_TOKEN_RE = re.compile("|".join(_FORMAT_TOKEN_PATTERNS))
_ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"


def moment(value: TimestampLike) -> Column:
    """Return a timestamp Column, converting a Python datetime to a TIMESTAMP_NTZ literal."""
    if isinstance(value, datetime):
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")
    return as_column(value)


def days_between(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    seconds = (moment(end) - moment(start)).cast("decimal(18,6)")
    return seconds.cast("double") / SECONDS_PER_DAY


def elapsed_days(start: TimestampLike, end: TimestampLike) -> Column:
    """Count whole 24-hour periods from ``start`` to ``end``, flooring negative intervals too."""
    interval = moment(end) - moment(start)
    truncated_days = F.extract(F.lit("DAY"), interval)
    return truncated_days - (interval < F.make_dt_interval(truncated_days)).cast("int")


def is_within_days(timestamp: ColumnOrName, days: int, as_of: datetime) -> Column:
    """Check ``elapsed_days(timestamp, as_of) <= days`` in a form that allows predicate pushdown."""
    return as_column(timestamp) > moment(as_of - timedelta(days=days + 1))


def add_days(timestamp: ColumnOrName, days: ColumnOrName) -> Column:
    """Add ``days`` 24-hour periods to a timestamp, returning null on overflow."""
    return F.try_add(timestamp, F.try_multiply(F.expr("INTERVAL 1 DAY"), days))


def parse_timestamp(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Text in exactly one of the formats, such as 'dd/MM/yyyy HH:mm'; anything else is null.

    The text is rearranged into ISO order and cast. Unlike ``try_to_timestamp`` this never passes
    through the session's zone, and never raises on text that only Spark's old parser accepted.
    """
    return F.coalesce(
        *(_to_iso_string(as_column(text), fmt) for fmt in formats)
    ).try_cast("timestamp_ntz")


def _to_iso_string(text: Column, date_format: str) -> Column:
    pattern = _FORMAT_TOKEN_RE.sub(
        lambda token: f"(?<{token[0]}>{_FORMAT_TOKEN_PATTERNS[token[0]]})",
        re.escape(date_format),
    )
    replacement = _FORMAT_TOKEN_RE.sub(
        lambda token: "${" + token[0] + "}" if token[0] in date_format else "00",
        _ISO_FORMAT,
    )
    return F.when(
        text.rlike(rf"\A{pattern}\z"), F.regexp_replace(text, pattern, replacement)
    )
