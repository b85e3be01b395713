"""Tests for line, field and number parsing. All malformed input here is synthetic."""

from datetime import datetime
from math import inf

from hypothesis import given, settings
from hypothesis import strategies as st

from cubemill.functions.times import parse_timestamp
from cubemill.operators.parsing import parse_lines, parse_messages, filter_valid_trips
from cubemill.streaming.landing import describe_lines
from tests.made_up import HEADER, arrow_table, line, message

EXPECTED_CLASSIFICATIONS = {
    line(): ("trip", None),
    line() + ",,,": ("trip", None),
    line() + "\r": ("trip", None),
    line(store_and_fwd_flag="", pickup="soon"): ("trip", None),
    HEADER: ("header", None),
    ",,,,trip_distance": ("header", None),
    HEADER.upper(): ("bad_number", "vendorid"),
    "": ("field_count", None),
    ",,": ("field_count", None),
    line().replace(",", " "): ("field_count", None),
    line(total_amount=""): ("field_count", None),
    line() + ",1,2": ("field_count", None),
    line(store_and_fwd_flag='"a,b"'): ("field_count", None),
    line(extra="x", payment_type="x"): ("bad_number", "payment_type"),
    **{
        line(passenger_count=text): ("bad_number", "passenger_count")
        for text in ["", " 1", "1 ", "1.0", '"1"', "2147483648", "-", "1e1", "١"]
    },
    **{
        line(extra=text): ("bad_number", "extra")
        for text in [
            "",
            ".",
            "inf",
            "nan",
            "1d",
            "1f",
            "0x1p3",
            "1e",
            "1 2",
            "--1",
            " 1",
        ]
    },
}


def make_messages_df(spark, values):
    rows = [
        message(offset, datetime(2016, 1, 1), value)
        for offset, value in enumerate(values)
    ]
    return spark.createDataFrame(arrow_table("trip_messages", rows))


def cut(text, separator):
    parts = text.split(separator)
    while text and parts and not parts[-1]:
        parts.pop()
    return parts


def test_parse_lines_classifies_each_line(spark):
    lines_df = spark.createDataFrame(
        [(text,) for text in EXPECTED_CLASSIFICATIONS], "line_text string"
    )
    parsed = parse_lines(lines_df).collect()
    assert {
        row.line_text: (row.kind, row.bad_column) for row in parsed
    } == EXPECTED_CLASSIFICATIONS


def test_parses_supported_number_formats(spark):
    doubles = {
        ".5": 0.5,
        "5.": 5,
        "+1E2": 100,
        " -3\t": -3,
        "-Infinity": -inf,
        "1e999": inf,
    }
    ints = {"0077": 77, "+1": 1, "-2147483648": -(2**31)}
    lines = [
        *(line(extra=text) for text in doubles),
        *(line(vendorid=text) for text in ints),
    ]
    messages_df = make_messages_df(spark, ["\n".join(lines)])
    trips = filter_valid_trips(parse_messages(messages_df)).sort("line_no").collect()
    assert [row.extra for row in trips[: len(doubles)]] == [*doubles.values()]
    assert [row.vendorid for row in trips[len(doubles) :]] == [*ints.values()]


def test_unselected_columns_are_still_validated(spark):
    messages_df = make_messages_df(spark, [line(), line(tolls_amount="free")])
    assert (
        filter_valid_trips(parse_messages(messages_df)).select("vendorid").count() == 1
    )


_SNIPPETS = st.sampled_from(
    [b"\n", b",", b"\r", b"a", b" ", "é".encode(), b"\xff", b"\xe2\x82"]
)
_VALUES = st.none() | st.lists(_SNIPPETS, max_size=8).map(b"".join)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(_VALUES, min_size=40, max_size=60))
def test_line_and_field_splitting_matches_python_reference(spark, values):
    expected = [
        (offset, line_no, text, len(cut(text, ",")))
        for offset, value in enumerate(values)
        if value is not None
        for line_no, text in enumerate(cut(value.decode(errors="replace"), "\n"), 1)
    ]
    lines_df = describe_lines(make_messages_df(spark, values))
    actual = lines_df.select("msg_offset", "line_no", "line_text", "n_fields").collect()
    assert sorted(actual) == expected


def test_parse_timestamp_accepts_only_valid_times_in_exact_format(spark):
    valid = ["2016-02-29 23:59:59", "2016-03-13 02:30:00", "0001-01-01 00:00:00"]
    invalid = [
        "2015-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2016-01-01 24:00:00",
        "2016-01-01 00:00:00\n",
        "2016-01-01T00:00:00",
        "2016-01-01",
    ]
    df = spark.createDataFrame([(text,) for text in valid + invalid], "text string")
    parsed = df.selectExpr(f"STRING({parse_timestamp('text')})").collect()
    assert [row[0] for row in parsed] == valid + [None] * len(invalid)
