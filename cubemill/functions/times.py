"""SQL expressions for timestamps without a time zone or daylight saving (``TIMESTAMP_NTZ``).

``date_trunc`` and ``unix_timestamp`` are avoided because they convert through the session time zone
and would shift timestamps that fall in a daylight-saving gap.
"""

from datetime import date

# Midnight on a Monday, and the earliest parseable timestamp.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

GRAIN_SECONDS = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}
GRAINS = (*GRAIN_SECONDS, "week", "month")
HOUR_SLOTS = 48


def time_literal(value: date) -> str:
    """Convert a Python date or naive datetime to a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def parse_timestamp(text: str) -> str:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def normalize_timestamp_format(text: str) -> str:
    """Normalize the alternative timestamp formats that meters send, leaving other text unchanged.

    Handles ``2016-01-31T23:59:58``, ``01/31/2016 23:59:58`` and ``2016-01-31 23:59:58.123``.
    Fractional seconds are dropped.
    """
    return (
        rf"CASE WHEN {text} RLIKE r'\A.{{10}}T.{{8}}\z' THEN overlay({text} PLACING ' ' FROM 11) "
        rf"WHEN {text} RLIKE r'\A.{{19}}\.\d{{3}}\z' THEN left({text}, 19) "
        rf"ELSE regexp_replace({text}, r'\A(\d\d)/(\d\d)/(\d{{4}}) ', '$3-$1-$2 ') END"
    )


def to_seconds(timestamp: str) -> str:
    """Convert a timestamp to seconds since the start of year 1, rounded down."""
    return f"CAST({timestamp} - {_ORIGIN} AS BIGINT)"


def to_seconds_up(timestamp: str) -> str:
    """Convert a timestamp to seconds since the start of year 1, rounded up."""
    return to_seconds(f"({timestamp} + INTERVAL 0.999999 SECONDS)")


def from_seconds(seconds: str) -> str:
    """Convert seconds since the start of year 1 to a timestamp (inverse of :func:`to_seconds`)."""
    return f"({_ORIGIN} + CAST({seconds} AS INTERVAL SECOND))"


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return f"CAST({end} - {start} AS BIGINT)"


def floor_time(timestamp: str, window_seconds: int) -> str:
    """Round a timestamp down to the start of its tumbling window, preserving nulls.

    ``window`` uses integer arithmetic for this. Spark allows only one window per projection.
    """
    start = (
        f"window(coalesce({timestamp}, {_ORIGIN}), '{window_seconds} seconds').start"
    )
    return f"CASE WHEN {timestamp} IS NOT NULL THEN {start} END"


def truncate(timestamp: str, grain: str) -> str:
    """Truncate a timestamp to the second, minute, hour, day, week (starting Monday) or month."""
    if grain in ("week", "month"):
        return f"CAST(trunc(CAST({timestamp} AS DATE), '{grain}') AS TIMESTAMP_NTZ)"
    if grain == "day":
        return f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return floor_time(timestamp, GRAIN_SECONDS[grain])


def hour_of_week(timestamp: str) -> str:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return f"(weekday({timestamp}) * 24 + hour({timestamp}))"


def hour_slot(timestamp: str) -> str:
    """Return the hour-of-day bucket: 0 to 23 on weekdays and 24 to 47 on weekends."""
    return f"(IF(weekday({timestamp}) < 5, 0, 24) + hour({timestamp}))"
