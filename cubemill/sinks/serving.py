"""Keyed serving stores that dashboards query for aggregated cube cells and full trip records."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cubemill.folders import Folder
from cubemill.plans.spec import CubeSpec
from cubemill.schema import PICKUP, TRIP_TYPES, to_ddl
from cubemill.sinks.declared import stored_types
from cubemill.sinks.parquet import KeyedTable
from cubemill.sinks.trips import TRIP_KEY


def serving_types(spec: CubeSpec) -> dict[str, str]:
    """Return the column types of a trip cube's serving table.

    The schema consists of the key, the measures' source columns (declared but never written) and
    the measures. A sum keeps the type of its source column, so it can overflow an int.
    """
    field_measures = [measure for measure in spec.measures if measure.field]
    agg_types = {"count": "bigint", "avg": "double"}
    return {
        PICKUP: "timestamp_ntz",
        **{name: TRIP_TYPES[name] for name in spec.dimensions},
        **{measure.field: TRIP_TYPES[measure.field] for measure in field_measures},
        **{m.name: agg_types.get(m.agg) or TRIP_TYPES[m.field] for m in spec.measures},
    }


@dataclass(frozen=True, eq=False)
class ServingLayout:
    """The logical name, schema and primary key of a serving table.

    The first column of ``key`` is the partition key. The rest are clustering columns, the first
    descending and any others ascending. ``labels`` maps measures to alternative stored names.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    labels: Mapping[str, str] = field(default_factory=dict)

    def stored_names(self, use_labels: bool) -> dict[str, str]:
        """Map each logical column name to its stored name, quoted for SQL where needed."""
        labels = self.labels if use_labels else {}
        return {
            name: f"`{labels[name]}`" if name in labels else name for name in self.types
        }


TRIPS_LAYOUT = ServingLayout("trips", {**TRIP_TYPES, PICKUP: "timestamp_ntz"}, TRIP_KEY)

ServingSpec = CubeSpec | ServingLayout


def get_layout(spec: ServingSpec) -> ServingLayout:
    if isinstance(spec, ServingLayout):
        return spec
    labels = {measure.name: measure.label for measure in spec.measures}
    return ServingLayout(
        spec.name, serving_types(spec), (PICKUP, *spec.dimensions), labels
    )


class ServingStore(Protocol):
    """A store with one table per cube or layout. Reads and writes use logical column names."""

    def create_if_absent(self, spec: ServingSpec) -> None: ...

    def address(self, spec: ServingSpec) -> str:
        """Return a table identifier that is unique across stores."""

    def upsert(
        self, spec: ServingSpec, df: DataFrame, write_id: str | None
    ) -> int | None:
        """Upsert rows and return the number written, or None if the store cannot report it."""

    def read(self, spec: ServingSpec) -> DataFrame: ...

    def clear(self, spec: ServingSpec) -> None: ...


class ParquetStore:
    """A serving store of keyed Parquet tables in one directory, with last-write-wins semantics.

    Existing tables keep their column types. See :class:`CassandraStore` for the options.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_names: Mapping[str, str] | None = None,
        labelled_measures: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, folder).uri()
        self.table_names = table_names or {}
        self.labelled_measures = labelled_measures
        self._tables: dict[str, KeyedTable] = {}

    def create_if_absent(self, spec: ServingSpec) -> None:
        layout = get_layout(spec)
        path = self.address(spec)
        types = {
            stored: layout.types[name] for name, stored in self._names(spec).items()
        }
        self._tables[spec.name] = KeyedTable(
            self.spark,
            path,
            stored_types(self.spark, path) or {**types, "written_at": "timestamp"},
            layout.key,
            descending=layout.key[1:2],
            version=["written_at"],
            # Each pickup time has few cells, but co-locating trips by amount would cause skew.
            together=[PICKUP] if layout.key[0] == PICKUP else [],
            in_ranges=layout.key[0] != PICKUP,
            time=PICKUP if PICKUP in layout.key else None,
        )

    def address(self, spec: ServingSpec) -> str:
        return f"{self.folder}/{self.table_names.get(spec.name, spec.name)}"

    def upsert(
        self, spec: ServingSpec, df: DataFrame, write_id: str | None
    ) -> int | None:
        columns = (f"{name} AS {stored}" for name, stored in self._names(spec).items())
        timestamped_df = df.selectExpr(*columns, "current_timestamp() AS written_at")
        table = self._tables[spec.name]
        revision = table.revision()
        table.append(timestamped_df, write_id)
        appended_df = table.appended_since(revision)
        return None if appended_df is None else appended_df.count()

    def read(self, spec: ServingSpec) -> DataFrame:
        columns = (f"{stored} AS {name}" for name, stored in self._names(spec).items())
        return self._tables[spec.name].read().selectExpr(*columns)

    def clear(self, spec: ServingSpec) -> None:
        self._tables[spec.name].clear()

    def _names(self, spec: ServingSpec) -> dict[str, str]:
        return get_layout(spec).stored_names(self.labelled_measures)


@dataclass(frozen=True)
class CassandraStore:
    """A serving store backed by a Cassandra keyspace, where every write is an upsert.

    Requires the Spark Cassandra Connector, registered under the name ``catalog``::

        spark.sql.catalog.cassandra=com.datastax.spark.connector.datasource.CassandraCatalog
        spark.sql.catalog.cassandra.spark.cassandra.connection.host=<host>

    Cassandra has no timezone-naive timestamp type, so pickup times are interpreted in the session
    time zone, which should be UTC.

    Attributes:
        spark: The Spark session.
        keyspace: The keyspace, created if it does not exist.
        catalog: The catalog name under which the connector is registered.
        replication_factor: The replication factor used when creating the keyspace.
        table_names: Table name overrides, keyed by cube name or ``trips``.
        labelled_measures: Name measure columns like ``avg(total_amount)`` instead of
            ``avg_total_amount``, to match tables created for Spark's unaliased aggregates.
    """

    spark: SparkSession
    keyspace: str
    catalog: str = "cassandra"
    replication_factor: int = 1
    table_names: Mapping[str, str] = field(default_factory=dict)
    labelled_measures: bool = False

    def create_if_absent(self, spec: ServingSpec) -> None:
        names = self._names(spec)
        types = self._types(spec)
        columns = to_ddl({names[name]: dtype for name, dtype in types.items()})
        partition_key, desc_column, *asc_columns = get_layout(spec).key
        clustering_key = ",".join(
            [f"{desc_column}.desc", *(f"{name}.asc" for name in asc_columns)]
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.catalog}.{self.keyspace} WITH DBPROPERTIES "
            f"(class = 'SimpleStrategy', replication_factor = '{self.replication_factor}')"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.address(spec)} ({columns}) "
            f"USING cassandra PARTITIONED BY ({partition_key}) "
            f"TBLPROPERTIES (clustering_key = '{clustering_key}')"
        )

    def address(self, spec: ServingSpec) -> str:
        return f"{self.catalog}.{self.keyspace}.{self.table_names.get(spec.name, spec.name)}"

    def upsert(self, spec: ServingSpec, df: DataFrame, write_id: str | None) -> None:
        names = self._names(spec)
        types = self._types(spec)
        columns = (
            f"CAST({name} AS {dtype}) AS {names[name]}" for name, dtype in types.items()
        )
        writer = df.selectExpr(*columns).writeTo(self.address(spec))
        # Leave nulls unset so that the never-written columns do not accumulate tombstones.
        writer.option("spark.cassandra.output.ignoreNulls", "true").append()

    def read(self, spec: ServingSpec) -> DataFrame:
        names = self._names(spec)
        types = get_layout(spec).types
        columns = (
            f"CAST({names[name]} AS {dtype}) AS {name}" for name, dtype in types.items()
        )
        return self.spark.table(self.address(spec)).selectExpr(*columns)

    def clear(self, spec: ServingSpec) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.address(spec)}")
        self.create_if_absent(spec)

    def _names(self, spec: ServingSpec) -> dict[str, str]:
        return get_layout(spec).stored_names(self.labelled_measures)

    @staticmethod
    def _types(spec: ServingSpec) -> dict[str, str]:
        return {**get_layout(spec).types, PICKUP: "timestamp"}
