"""Tests for mapping CSV fields to columns by file header. All exports here are synthetic."""

from cubemill.operators.recovery import parse_by_header
from tests.made_up import HEADER, arrow_table, line


def parse_file(spark, *lines):
    table = arrow_table(
        "trip_file_lines", [("a.csv", *entry) for entry in enumerate(lines, 1)]
    )
    return parse_by_header(spark.createDataFrame(table)).orderBy("line_no").collect()


def test_header_preserves_blank_column_positions_and_uses_first_duplicate(spark):
    header, trip = parse_file(spark, f"  ,  , Extra  ,,{HEADER},,", f"a,b,7,c,{line()}")
    assert (header.kind, trip.kind, trip.extra, trip.total_amount) == (
        "header",
        "trip",
        7,
        10,
    )


def test_header_after_first_line_does_not_change_column_mapping(spark):
    rows = parse_file(spark, line(), f"note,{HEADER}", f"x,{line()}", line())
    assert [row.kind for row in rows] == ["trip", "header", "field_count", "trip"]


def test_header_with_missing_column_is_rejected(spark):
    rows = parse_file(spark, HEADER.replace("extra", "\textra"), line())
    assert [row.kind for row in rows] == ["bad_number", "trip"]
