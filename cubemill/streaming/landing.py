"""Streams that only transform rows and write them through Spark's exactly-once file sink."""

from pyspark.sql import DataFrame

from cubemill.operators.parsing import (
    IS_HEADER,
    decode_messages,
    explode_lines,
    split_fields,
)
from cubemill.schema import POSITION
from cubemill.streaming.runner import start_query


def describe_lines(messages: DataFrame) -> DataFrame:
    """Return each line with its position, sender, field count and header flag."""
    return split_fields(explode_lines(decode_messages(messages))).selectExpr(
        "topic",
        *POSITION,
        "sender",
        "line_text",
        "size(fields) AS n_fields",
        f"{IS_HEADER} AS is_header",
    )


def land_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Append the rows available since the last checkpoint to Parquet and return the full table."""
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/rows")
    start_query(writer, f"{folder}/progress", None).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/rows")
