"""Tests for the Kafka and Cassandra connectors. Neither service needs to be running."""

from datetime import datetime
from unittest import mock

from cubemill.plans.presets import LOCATION, PAYMENT
from cubemill.schema import MESSAGE_TYPES, to_ddl
from cubemill.sinks.serving import TRIPS_LAYOUT, CassandraStore, serving_types
from cubemill.sources.messages import KafkaTopics, from_kafka_records
from cubemill.streaming.deployment import Deployment, Locations
from tests.compare import assert_same_rows
from tests.made_up import line


def test_kafka_source_reads_all_topics_from_earliest_offset():
    assert KafkaTopics("broker:9092", "yellow,green", 500).options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "yellow,green",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "250000",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_records_are_mapped_to_message_schema(spark):
    records_df = spark.sql(
        "SELECT BINARY('k') key, BINARY('v') value, 'yellow' topic, 3 `partition`, 9L `offset`, "
        "TIMESTAMP '2016-02-01 10:00:00' `timestamp`, 1 timestampType"
    )
    messages_df = from_kafka_records(records_df)
    assert dict(messages_df.dtypes) == MESSAGE_TYPES
    assert messages_df.collect() == [
        ("yellow", 3, 9, datetime(2016, 2, 1, 10), b"k", b"v")
    ]


def test_keyspace_and_table_are_created_only_if_absent():
    session = mock.Mock()
    CassandraStore(session, "cubes", replication_factor=3).create_if_absent(PAYMENT)
    assert [call.args[0] for call in session.sql.call_args_list] == [
        "CREATE NAMESPACE IF NOT EXISTS cassandra.cubes "
        "WITH DBPROPERTIES (class = 'SimpleStrategy', replication_factor = '3')",
        "CREATE TABLE IF NOT EXISTS cassandra.cubes.payment (tpep_pickup_datetime timestamp, "
        "payment_type int, ratecodeid int, total_amount double, passenger_count int, "
        "avg_total_amount double, sum_passenger_count int) USING cassandra "
        "PARTITIONED BY (tpep_pickup_datetime) "
        "TBLPROPERTIES (clustering_key = 'payment_type.desc,ratecodeid.asc')",
    ]


def test_trips_table_is_partitioned_by_amount_and_clustered_by_pickup_desc():
    session = mock.Mock()
    CassandraStore(session, "cubes").create_if_absent(TRIPS_LAYOUT)
    assert session.sql.call_args.args[0].endswith(
        "PARTITIONED BY (total_amount) TBLPROPERTIES (clustering_key = 'tpep_pickup_datetime.desc')"
    )


def test_spark_parses_cassandra_ddl(spark):
    parser = spark._jsparkSession.sessionState().sqlParser()
    session = mock.Mock(sql=parser.parsePlan)
    CassandraStore(session, "cubes").create_if_absent(LOCATION)
    CassandraStore(session, "cubes", labelled_measures=True).create_if_absent(LOCATION)


def test_cells_round_trip_with_custom_table_and_column_names(spark):
    cells_df = spark.createDataFrame(
        [(datetime(2016, 1, 1), 1, 2, None, None, 7.5, 3)],
        to_ddl(serving_types(PAYMENT)),
    )
    session = mock.Mock()
    store = CassandraStore(
        session, "old", table_names={"payment": "paid"}, labelled_measures=True
    )
    with mock.patch.object(type(cells_df), "writeTo", autospec=True) as mock_write_to:
        store.upsert(PAYMENT, cells_df, "write")
    written_df, table_name = mock_write_to.call_args.args
    assert table_name == "cassandra.old.paid"
    assert written_df.columns[-2:] == ["avg(total_amount)", "sum(passenger_count)"]
    session.table.return_value = written_df
    assert_same_rows(store.read(PAYMENT), cells_df)


def test_location_schema_includes_measure_source_columns():
    assert list(serving_types(LOCATION)) == [
        "tpep_pickup_datetime",
        "pulocationid",
        "ratecodeid",
        "trip_distance",
        "total_amount",
        "sum_trip_distance",
        "avg_total_amount",
    ]


class FakeRateBroker(KafkaTopics):
    """Fake Kafka source that generates synthetic records from Spark's rate source."""

    def stream(self, spark):
        rate_df = (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 10)
            .load()
        )
        return from_kafka_records(
            rate_df.selectExpr(
                "'yellow' AS topic",
                "0 AS `partition`",
                "value AS `offset`",
                "`timestamp`",
                "BINARY(NULL) AS key",
                f"BINARY('{line()}') AS value",
            )
        )


def test_unbounded_stream_resumes_without_gaps_or_duplicates(spark, tmp_path):
    for _ in range(2):
        deployment = Deployment(spark, Locations.under(str(tmp_path)), accumulate=True)
        query = deployment.start(FakeRateBroker("unused"), trigger_seconds=0.1)
        try:
            while not query.lastProgress:
                assert not query.awaitTermination(0.5)
        finally:
            query.stop()
    offsets = sorted(row.msg_offset for row in deployment.archive.read().collect())
    assert len(offsets) >= 20 and offsets == list(range(len(offsets)))
    assert deployment.cubes["payment"].read().first().n_rows in (
        len(offsets),
        len(offsets) - 10,
    )
