"""Column names and types of the records that the library reads and stores."""

from collections.abc import Mapping

# Trip record fields, in source order.
TRIP_TYPES = {
    "vendorid": "int",
    "tpep_pickup_datetime": "string",
    "tpep_dropoff_datetime": "string",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "pulocationid": "int",
    "dolocationid": "int",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
}
TRIP_COLUMNS = tuple(TRIP_TYPES)
INT_COLUMNS = tuple(name for name, dtype in TRIP_TYPES.items() if dtype == "int")
DOUBLE_COLUMNS = tuple(name for name, dtype in TRIP_TYPES.items() if dtype == "double")
TEXT_COLUMNS = tuple(name for name, dtype in TRIP_TYPES.items() if dtype == "string")
NUMERIC_COLUMNS = tuple(name for name in TRIP_COLUMNS if name not in TEXT_COLUMNS)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("pulocationid", "dolocationid")

# The charges that add up to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)

# payment_type codes.
CARD = 1
CASH = 2
NO_CHARGE = 3
DISPUTE = 4
UNKNOWN_PAYMENT = 5

MESSAGE_TYPES = {
    "topic": "string",
    "partition_no": "bigint",
    "msg_offset": "bigint",
    "arrived_at": "timestamp_ntz",
    "msg_key": "binary",
    "msg_value": "binary",
}

# The position of a line within its topic.
POSITION_TYPES = {"partition_no": "bigint", "msg_offset": "bigint", "line_no": "int"}
POSITION = tuple(POSITION_TYPES)
ARRIVAL_TYPES = {"arrived_at": "timestamp_ntz", **POSITION_TYPES}
ARRIVAL_ORDER = tuple(ARRIVAL_TYPES)

# Messages are batched by arrival time into clock-aligned tumbling windows of this length.
BATCH_SECONDS = 5
BATCH_TYPES = {"batch_start": "timestamp_ntz"}

# A run is one pass over a stream, across any number of restarts. A replay starts a new run.
RUN_TYPES = {"run_id": "bigint"}

# Source metadata for a streamed line.
ORIGIN_TYPES = {"topic": "string", **ARRIVAL_TYPES, **BATCH_TYPES}


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())
