"""Synthetic test data. All trips, producers and malformed lines are generated for the tests."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cubemill.schema import CHARGES, MESSAGE_TYPES, TRIP_COLUMNS, TRIP_TYPES

HEADER = ",".join(TRIP_COLUMNS)
NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "names": pa.list_(pa.string()),
    "measures": pa.list_(pa.struct({"agg": pa.string(), "field_name": pa.string()})),
}
_TABLE_SCHEMAS = {
    "trip_archive": TRIP_TYPES,
    "trip_messages": MESSAGE_TYPES,
    "trip_file_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "taxi_zones": {"locationid": "bigint", "zone_name": "string", "district": "string"},
    "cube_specs": {
        "cube_name": "string",
        "time_grain": "string",
        "dimension_list": "names",
        "measure_list": "measures",
    },
    "cube_requests": {
        "request_id": "bigint",
        "cube_name": "string",
        "from_time": "timestamp_ntz",
        "to_time": "timestamp_ntz",
        "payment_type": "int",
        "pulocationid": "int",
        "ratecodeid": "int",
    },
    "lineitem": {
        "l_suppkey": "bigint",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "timestamp_ntz",
    },
}


def trip(
    pickup="2016-01-01 00:00:00", dropoff="2016-01-01 00:10:00", **overrides
) -> dict:
    trip_fields = (1, str(pickup), str(dropoff), 1, 1.5, 1, "N", 100, 200, 1)
    amounts = (8.2, 0.0, 0.5, 1.0, 0.0, 0.3, 10.0)
    return {**dict(zip(TRIP_COLUMNS, trip_fields + amounts)), **overrides}


def line(**overrides) -> str:
    return to_csv_line(trip(**overrides))


def to_csv_line(record: dict, columns=TRIP_COLUMNS) -> str:
    non_finite = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
    fields = (record.get(name, "x") for name in columns)
    return ",".join(
        non_finite.get(str(v), str(v)) if isinstance(v, float) else str(v)
        for v in fields
    )


def message(
    offset, arrived_at, value, topic="yellow", partition_no=0, key=None
) -> dict:
    payload = value.encode() if isinstance(value, str) else value
    return dict(
        zip(MESSAGE_TYPES, (topic, partition_no, offset, arrived_at, key, payload))
    )


def arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples using the named table's schema."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in _TABLE_SCHEMAS[name].items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables) -> str:
    """Write every input table to the folder as Parquet. Omitted tables are written empty."""
    for name in _TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def add_to_log(folder: Path, messages) -> None:
    """Append a Parquet file to the log with a later modification time than its existing files."""
    folder.mkdir(exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"{file_index:04d}.parquet"
    pq.write_table(arrow_table("trip_messages", messages), path)
    os.utime(path, (1e9 + file_index, 1e9 + file_index))


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    archive = _archive(rng)
    return {
        "trip_archive": archive,
        "trip_messages": _make_messages(rng, archive),
        "trip_file_lines": _make_file_lines(rng),
        "cube_requests": _make_requests(rng),
        "cube_specs": _CUBE_SPECS,
        "taxi_zones": _ZONES,
        "lineitem": [tuple(map(rng.choice, _SHIPMENT_VALUES)) for _ in range(200)],
    }


_BASE_TIMESTAMPS = [
    datetime(2016, 1, 4),
    datetime(2016, 1, 11),
    datetime(2016, 1, 18),
    datetime(2016, 1, 25),
    datetime(2016, 1, 29),
    datetime(2016, 2, 1),
    datetime(2016, 3, 13, 2, 30),
    datetime(2016, 11, 6, 1, 59),
    datetime(1970, 1, 1),
    datetime(1582, 10, 10),
    datetime(9999, 12, 25),
]
_OFFSET_SECONDS = [0, 0, 0, -1, 1, 59, 60, 600, 601, 1201, 3599, 3600, -86_400]
_INVALID_TIMESTAMPS = [
    "",
    "2016-02-30 00:00:00",
    "0000-01-01 00:00:00",
    "2016-01-04 24:00:00",
    "2016-01-04 23:59:60",
    "2016-01-04T00:00:00",
    "2016-01-04T00:00:00.000",
    "01/04/2016 00:00:00",
    "01/04/2016T00:00:00",
    "2016-01-04 00:00:00.999",
    "2016-01-04 00:00:00.5",
    " 2016-01-04 00:00:00",
    "2016-01-04 00:00:00\r",
    "2016-1-4 0:0:0",
    "o'clock \\ %",
]
_BAD_LINES = [
    "",
    ",,,",
    "\r",
    "junk é 再",
    HEADER.upper(),
    line() + ",1",
    line(total_amount=""),
    line(vendorid=" 1"),
    line(passenger_count="1.0", extra="x"),
    line(ratecodeid="2147483648"),
    line(trip_distance="inf"),
    line(fare_amount="1d"),
    line(tip_amount="nan"),
    line().replace(",", " "),
    line().replace(",", " ") + " ",
    line(store_and_fwd_flag="").replace(",", " "),
    line().replace(",", ";"),
    HEADER.replace(",", ";"),
    '"' + line().replace(",", '","') + '"',
    line(store_and_fwd_flag='"N,again"'),
]
_VALID_EDGE_CASE_LINES = [
    HEADER,
    "a,b,c,d,trip_distance",
    line() + ",,",
    line() + "\r",
    line(
        vendorid="+01",
        trip_distance=" 15e-1\t",
        extra="-0",
        mta_tax=".50",
        total_amount="10.",
    ),
]
_ZONES = [
    (1, "Harbour, North", "East"),
    (2, "Harbour, North", "East"),
    (3, None, "east"),
    (4, "Ísle", None),
    (5, "Hill", "East"),
    (6, "Mill", "East"),
    (2**32 + 7, "Beyond any trip", "West"),
]
_COUNT = ("count", None)
_CUBE_SPECS = [
    (
        "payment",
        "second",
        ["payment_type", "ratecodeid"],
        [("avg", "total_amount"), _COUNT],
    ),
    (
        "Payment",
        "minute",
        ["vendorid", "vendorid"],
        [("max", "vendorid"), ("sum", "vendorid")],
    ),
    (
        "../it's é",
        "hour",
        ["pulocationid"],
        [("min", "extra"), ("avg", "passenger_count")],
    ),
    ("", None, None, [_COUNT, ("count", "anything"), ("sum", "passenger_count")]),
    ("daily", "day", [], [("sum", "tip_amount"), ("avg", "tip_amount")]),
    ("weekly", "week", [], [_COUNT]),
    ("by_double", None, ["extra"], [_COUNT]),
    ("null_dimension", None, [None], [_COUNT]),
    ("null_measure", None, [], [_COUNT, None]),
    ("null_aggregate", None, [], [(None, "extra")]),
    ("text_measure", None, [], [("max", "store_and_fwd_flag")]),
    ("upper_case", None, ["VendorID"], [_COUNT]),
    ("no_measures", "day", [], []),
]
_SHIPMENT_VALUES = [
    [1, 2, None],
    [1.0, 2.5, 4.0, 8.0, None, None, NAN],
    [100.0, -3.0, None],
    ["A", "a", None],
    ["F", None],
    [datetime(1995, 1, 31, 23, 59), datetime(1995, 2, 1), datetime(1995, 2, 2), None],
]


def _random_trip(rng: random.Random, base_time: datetime) -> dict:
    pickup = base_time + timedelta(seconds=rng.choice(_OFFSET_SECONDS))
    duration_seconds = rng.choice(
        [-5, 0, 1, 60, 10_800, 86_400, 86_401, *range(200, 2_000, 100)]
    )
    record = trip(
        pickup,
        pickup + timedelta(seconds=duration_seconds),
        vendorid=rng.choice([1, 2]),
        passenger_count=rng.choice([0, 1, 1, 2, 5]),
        trip_distance=rng.choice([0.0, 0.5, 1.25, 3.0, 7.5, 100.0, 20_000.0]),
        ratecodeid=rng.choice([1, 1, 1, 2, 99]),
        pulocationid=rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, -1]),
        dolocationid=rng.choice([1, 2, 3, 4, 5, 8, 2**31 - 1]),
        payment_type=rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 0]),
        fare_amount=rng.choice([0.0, 8.2, 8.2, 12.5, 52.0, 8_000.0]),
        total_amount=rng.choice([0.0, 10.0, 10.0, 14.3, 0.125, 1.005, 53.8]),
    )
    anomalies = [
        {"tpep_pickup_datetime": rng.choice(_INVALID_TIMESTAMPS)},
        {"tpep_pickup_datetime": rng.choice(_INVALID_TIMESTAMPS)},
        {"tpep_dropoff_datetime": rng.choice(_INVALID_TIMESTAMPS)},
        {"store_and_fwd_flag": rng.choice(["", "n", "N ", "🚕" * 30])},
        {
            rng.choice(["total_amount", "trip_distance", "extra"]): rng.choice(
                [NAN, INFINITY]
            )
        },
        {"passenger_count": 2**31 - 1},
        {"extra": -0.0},
    ]
    return {**record, **rng.choice(anomalies)} if rng.random() < 0.25 else record


def _make_reversal(original: dict) -> dict:
    negated = {name: -original[name] for name in (*CHARGES, "total_amount")}
    return {**original, **negated, "payment_type": 4}


def _archive(rng: random.Random) -> list[dict]:
    trips = [_random_trip(rng, rng.choice(_BASE_TIMESTAMPS)) for _ in range(2_000)]
    return [
        *trips,
        *rng.choices(trips, k=150),
        *map(_make_reversal, trips[:30]),
        *[trip()] * 900,
    ]


def _make_messages(rng: random.Random, archive: list[dict]) -> list[dict]:
    messages, sent_trips = [], archive[:20]
    now = datetime(2016, 2, 2, 23, 59, 50)
    offsets = [0, 2**40, 2**20 - 30]
    for index in range(400):
        delays = [0, 0, 0, 0.001, 0.999, 1, 1, 2, 5, 20, 900]
        now += timedelta(seconds=43_200 if index % 45 == 44 else rng.choice(delays))
        lines = []
        for _ in range(40 if index % 100 == 50 else rng.randint(1, 5)):
            lag = timedelta(hours=rng.choice([0, 1, 1, 1, 1, 2, 3, 30, -50]))
            record = rng.choice(
                [
                    _random_trip(
                        rng, now.replace(minute=0, second=0, microsecond=0) - lag
                    )
                ]
                * 8
                + [
                    rng.choice(sent_trips),
                    _make_reversal(rng.choice(sent_trips[-400:])),
                ]
            )
            sent_trips.append(record)
            lines.append(to_csv_line(record))
        if index % 3 == 0:
            edge_cases = _VALID_EDGE_CASE_LINES + _BAD_LINES * (index > 200)
            lines.insert(
                rng.randrange(len(lines)), edge_cases[index // 3 % len(edge_cases)]
            )
        value = "\n".join(lines) + rng.choice(["", "\n", "\n\n"])
        if index % 20 == 19:
            non_trip_values = [None, "\n\n", HEADER] + ["", b"a\xff\xe2\x82,b\xc3"] * (
                index > 200
            )
            value = non_trip_values[index // 20 % len(non_trip_values)]
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1, 1, 1, 1, 2, 9])
        topic = (
            "yellow" if index % 11 else rng.choice(["yellow_east", "Yellow", "status"])
        )
        key = rng.choice([None, b"", b"hub", b"hub", b"HUB", b"gw-\xff"])
        messages.append(message(offsets[partition], now, value, topic, partition, key))
    rng.shuffle(messages)
    return messages


def _make_file_lines(rng: random.Random) -> list[tuple]:
    reordered = (*reversed(TRIP_COLUMNS), "note", "extra")
    layouts = {
        "plain.csv": (HEADER, TRIP_COLUMNS),
        "Plain.csv": (line(), TRIP_COLUMNS),
        "_a b+c%20/é[1]=*.csv": (" , ".join(reordered).upper(), reordered),
        "": (f"{HEADER},fee", (*TRIP_COLUMNS, "fee")),
    }
    rows = []
    for file_name, (first_line, columns) in layouts.items():
        trips = (
            to_csv_line(_random_trip(rng, _BASE_TIMESTAMPS[0]), columns)
            for _ in range(60)
        )
        lines = [first_line, *trips, *_BAD_LINES, *_VALID_EDGE_CASE_LINES, first_line]
        rows += [(file_name, line_no, text) for line_no, text in enumerate(lines, 1)]
    return [*rows, ("blank.csv", 1, ""), ("no first line.csv", 2, ",".join(reordered))]


def _make_requests(rng: random.Random) -> list[tuple]:
    def random_timestamp():
        offset_seconds = rng.choice([*_OFFSET_SECONDS, 0.5, -0.000001, 64, 4_096])
        return rng.choice(_BASE_TIMESTAMPS) + timedelta(seconds=offset_seconds)

    return [
        (
            request_id,
            rng.choice(["payment", "location"] * 5 + ["Payment", None]),
            rng.choice([random_timestamp()] * 15 + [None, datetime.min]),
            rng.choice([random_timestamp()] * 4 + [None, None, datetime.max]),
            rng.choice([None, None, 1, 2]),
            rng.choice([None, None, 1, 9]),
            rng.choice([None, None, 1, 99]),
        )
        for request_id in range(600)
    ]
