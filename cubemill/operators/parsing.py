"""Parse messages into lines, fields and typed trips, using only built-in expressions."""

from pyspark.sql import DataFrame

from cubemill.functions.text import cut, decode_utf8, parse_as
from cubemill.functions.times import floor_time
from cubemill.operators.frames import compute_once
from cubemill.schema import BATCH_SECONDS, NUMERIC_COLUMNS, TRIP_COLUMNS, TRIP_TYPES

# A line is a header if this column's name appears at the column's position.
_HEADER_MARKER = "trip_distance"
IS_HEADER = (
    f"(get(fields, {TRIP_COLUMNS.index(_HEADER_MARKER)}) <=> '{_HEADER_MARKER}')"
)

IS_TRIP = "kind = 'trip'"
IS_BAD_LINE = "kind IN ('field_count', 'bad_number')"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode key and value into string columns ``sender`` and ``body``, and add ``batch_start``."""
    return messages.selectExpr(
        "* EXCEPT (msg_key, msg_value)",
        f"{floor_time('arrived_at', BATCH_SECONDS)} AS batch_start",
        f"{decode_utf8('msg_key')} AS sender",
        f"{decode_utf8('msg_value')} AS body",
    )


def explode_lines(decoded: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each message into one row per line, with ``line_no`` (1-based) and ``line_text``.

    With ``keep_empty``, an empty message produces one row in which both are null.
    """
    generator = "posexplode_outer" if keep_empty else "posexplode"
    split_expr = cut("body", r"\n")
    lines = decoded.selectExpr(
        "* EXCEPT (body)", f"{generator}({split_expr}) AS (place, line_text)"
    )
    return lines.selectExpr("* EXCEPT (place)", "place + 1 AS line_no")


def split_fields(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` on commas into the array column ``fields``."""
    return compute_once(lines, {"fields": cut("line_text", ",")})


def cast_and_classify_fields(lines: DataFrame) -> DataFrame:
    """Cast ``fields`` to the trip schema by position and classify each line.

    Adds the 17 typed columns, ``kind`` and ``bad_column``. ``kind`` is ``trip``, ``header``, or a
    rejection reason: ``field_count`` or ``bad_number``. For ``bad_number``, ``bad_column`` names
    the first numeric column that failed to parse. ``kind`` depends on every numeric column, so
    column pruning cannot bypass validation.
    """
    cast_exprs = {
        name: parse_as(f"get(fields, {index})", dtype)
        for index, (name, dtype) in enumerate(TRIP_TYPES.items())
    }
    all_parsed = " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_COLUMNS)
    kind_expr = (
        f"CASE WHEN fields IS NULL THEN NULL WHEN {IS_HEADER} THEN 'header' "
        f"WHEN size(fields) <> {len(TRIP_COLUMNS)} THEN 'field_count' "
        f"WHEN {all_parsed} THEN 'trip' ELSE 'bad_number' END"
    )
    error_cases = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in NUMERIC_COLUMNS
    )
    return compute_once(lines, cast_exprs).selectExpr(
        "* EXCEPT (fields)",
        f"{kind_expr} AS kind",
        f"IF(kind = 'bad_number', CASE {error_cases} END, NULL) AS bad_column",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split, cast and classify every ``line_text``; see :func:`cast_and_classify_fields`."""
    return cast_and_classify_fields(split_fields(lines))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into one row per line. An empty message yields one row with null ``kind``."""
    return parse_lines(explode_lines(decode_messages(messages), keep_empty=True))


def filter_valid_trips(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid trips, keeping their source metadata columns."""
    return parsed.filter(IS_TRIP).drop("line_text", "kind", "bad_column")


def filter_bad_lines(parsed: DataFrame) -> DataFrame:
    """Return malformed lines (neither trips nor headers) with their rejection ``reason``."""
    return parsed.filter(IS_BAD_LINE).selectExpr(
        f"* EXCEPT (kind, {', '.join(TRIP_COLUMNS)})", "kind AS reason"
    )
