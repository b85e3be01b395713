"""Recover trips from malformed or non-standard input lines."""

from pyspark.sql import DataFrame

from cubemill.operators.frames import compute_once
from cubemill.operators.parsing import (
    parse_lines,
    split_fields,
    cast_and_classify_fields,
)
from cubemill.schema import DROPOFF, PICKUP, TRIP_COLUMNS
from cubemill.workspace import materialize

_TRIP_COLUMN_NAMES_SQL = f"array({', '.join(map(repr, TRIP_COLUMNS))})"
# Lowercased, trimmed fields. The regex scans each run of spaces only once.
_NORMALIZED_HEADER_FIELDS = "split(lower(trim(line_text)), '(?:(?<! ) ++)?, *+')"
# Normal data lines contain no underscore, which short-circuits the per-field comparison.
_IS_HEADER_LINE = f"(contains(line_text, '_') AND size(array_except({_TRIP_COLUMN_NAMES_SQL}, {_NORMALIZED_HEADER_FIELDS})) = 0)"


def repair_and_reparse(rejects: DataFrame) -> DataFrame:
    """Fix known upstream formatting errors in quarantined lines and parse them again.

    Double quotes are removed and semicolons become commas. If a line then has no commas and exactly
    as many spaces as a space-delimited trip, the spaces outside the two timestamps become commas.
    The result has the input columns plus ``kind`` and the trip columns of the repaired line.
    """
    csv_expr, n_tokens = _build_csv_from_tokens("words")
    cleaned = "translate(line_text, ';\"', ',')"
    lines = compute_once(
        rejects, {"plain": cleaned, "words": f"split({cleaned}, ' ')"}
    ).selectExpr(
        "struct(* EXCEPT (plain, words)) AS reject",
        f"IF(size(words) = {n_tokens} AND NOT contains(plain, ','), {csv_expr}, plain) "
        "AS line_text",
    )
    return parse_lines(lines).selectExpr("reject.*", "kind", *TRIP_COLUMNS)


def _build_csv_from_tokens(tokens_column: str) -> tuple[str, int]:
    """Return SQL that joins tokens into CSV, and the expected token count (two per timestamp)."""
    fields, position = [], 1
    for name in TRIP_COLUMNS:
        width = 2 if name in (PICKUP, DROPOFF) else 1
        fields.append(f"array_join(slice({tokens_column}, {position}, {width}), ' ')")
        position += width
    return f"concat_ws(',', {', '.join(fields)})", position - 1


def parse_by_header(file_lines: DataFrame) -> DataFrame:
    """Parse rows of ``file_name``, ``line_no`` and ``line_text`` using each file's header.

    A line has ``kind`` ``header`` if its fields include all 17 column names, ignoring case and
    surrounding spaces. A header on a file's first line defines the column positions and required
    field count for that file. Other files use the standard layout.
    """
    positions = f"transform({_TRIP_COLUMN_NAMES_SQL}, name -> INT(array_position({_NORMALIZED_HEADER_FIELDS}, name)) - 1)"
    headers = split_fields(file_lines.filter("line_no = 1")).filter(_IS_HEADER_LINE)
    layouts = headers.selectExpr(
        "file_name", "size(fields) AS width", f"{positions} AS places"
    )
    lines = split_fields(
        file_lines.join(materialize(layouts, "layouts"), "file_name", "left")
    )

    n_columns = len(TRIP_COLUMNS)
    reordered = ", ".join(
        f"get(fields, coalesce(places[{i}], {i}))" for i in range(n_columns)
    )
    fields_expr = (
        f"IF(size(fields) = coalesce(width, {n_columns}), array({reordered}), array())"
    )
    lines = compute_once(
        lines, {"bound": fields_expr, "is_name_line": _IS_HEADER_LINE}
    ).selectExpr("file_name", "line_no", "line_text", "is_name_line", "bound AS fields")
    return cast_and_classify_fields(lines).selectExpr(
        "* EXCEPT (kind, is_name_line)",
        "CASE WHEN is_name_line THEN 'header' WHEN kind = 'header' THEN 'bad_number' "
        "ELSE kind END AS kind",
    )
