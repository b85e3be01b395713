"""Publishes finalized cells and keyed trips to a serving store."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cubemill.folders import VersionedState
from cubemill.operators.conform import IS_CONFORMING, conform_to_schema, needs_cast
from cubemill.operators.cubes import finalize_cells
from cubemill.operators.pruning import prune_by_timestamp_string, prune_by_timestamp
from cubemill.schema import PICKUP
from cubemill.sinks.cubes import CubeTable
from cubemill.sinks.parquet import KeyedTable, ParquetTable
from cubemill.sinks.serving import ServingSpec, ServingStore
from cubemill.streaming.runner import MicroBatch
from cubemill.workspace import cached

log = logging.getLogger(__name__)


class ServingTable:
    """One table in a serving store, created if absent.

    Rows are cast to the table's schema. Non-conforming rows go to ``rejects`` with their
    ``status``, instead of failing the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: ServingStore,
        served: ServingSpec,
        rejects_dir: str,
    ):
        store.create_if_absent(served)
        self.store = store
        self.served = served
        self.address = store.address(served)
        self.types = dict(store.read(served).dtypes)
        reject_types = {"pickup_text": "string", **self.types, "status": "string"}
        self.rejects = ParquetTable(spark, f"{rejects_dir}/{served.name}", reject_types)

    def upsert(self, df: DataFrame, write_id: str | None = None) -> None:
        """Upsert finalized rows. ``tpep_pickup_datetime`` must be a string or timestamp column."""
        with_pickup_text = df.selectExpr(f"STRING({PICKUP}) AS pickup_text", "*")
        conformed = conform_to_schema(with_pickup_text, self.types)
        if needs_cast(df, self.types):
            n_saved, n_rejected = self._upsert_fitting(conformed, write_id)
        else:
            n_saved = self.store.upsert(self.served, conformed, write_id)
            n_rejected = 0
            if n_saved is None:
                n_saved = conformed.count()
        log.info("%d rows saved in %s, %d set aside", n_saved, self.address, n_rejected)

    def read(self) -> DataFrame:
        return self.store.read(self.served)

    def _upsert_fitting(self, df: DataFrame, write_id: str | None) -> tuple[int, int]:
        """Upsert conforming rows, quarantine the rest and return the (saved, rejected) counts."""
        text_if_rejected = f"IF({IS_CONFORMING}, NULL, pickup_text) AS pickup_text"
        with cached(df.selectExpr(text_if_rejected, *self.types, "status")) as df:
            n_rows, n_conforming = df.selectExpr(
                "count(*)", f"count_if({IS_CONFORMING})"
            ).first()
            if n_conforming:
                self.store.upsert(self.served, df.filter(IS_CONFORMING), write_id)
            if n_conforming < n_rows:
                self.rejects.append(
                    df.filter(f"NOT {IS_CONFORMING}").hint("rebalance"), write_id
                )
        return n_conforming, n_rows - n_conforming


class Publisher:
    """Incrementally syncs a keyed table to a serving table, including changes by other writers.

    Records the last published revision and upserts the current row of every key written since. A
    keyed store cannot increment values, so full rows are sent, which makes publishing idempotent.
    """

    def __init__(
        self,
        source: KeyedTable,
        table: ServingTable,
        state_dir: str,
        finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.source = source
        self.table = table
        self._finish = finalize
        address_hash = hashlib.sha256(table.address.encode()).hexdigest()[:16]
        self._published = VersionedState(
            source.spark, f"{state_dir}/{table.served.name}-{address_hash}"
        )

    @classmethod
    def of_cube(
        cls, cube: CubeTable, table: ServingTable, state_dir: str
    ) -> "Publisher":
        def finalize(partials: DataFrame) -> DataFrame:
            return finalize_cells(partials, cube.spec).withColumnRenamed(
                cube.spec.time.name, PICKUP
            )

        return cls(cube, table, state_dir, finalize)

    def attach(self) -> None:
        """Publish pending changes, or do a full load if the serving table is empty."""
        if self._published.get().get("revision") and self.table.read().isEmpty():
            self._published.set({"revision": 0})
        self._publish()

    def write(self, micro_batch: MicroBatch) -> None:
        self._publish()

    def _publish(self) -> None:
        published_revision = self._published.get().get("revision", 0)
        revision = self.source.revision()
        if revision != published_revision:
            self.table.upsert(self._finish(self._changed_since(published_revision)))
            self._published.set({"revision": revision})

    def _changed_since(self, revision: int) -> DataFrame:
        appended = self.source.appended_since(revision) if revision else None
        if appended is None:
            return self.source.read()
        key = list(self.source.key)
        needs_merge = self.source.contested_since(revision) or "true"
        keys_to_merge = appended.filter(needs_merge).select(*key)

        def filter_rows_to_merge(df: DataFrame) -> DataFrame:
            if PICKUP in key:
                return prune_by_timestamp_string(df, keys_to_merge, PICKUP).join(
                    keys_to_merge, key, "left_semi"
                )
            return prune_by_timestamp(df, keys_to_merge, key[0]).join(
                keys_to_merge, key, "left_semi"
            )

        non_conflicting = appended.filter(f"NOT {needs_merge}")
        return non_conflicting.unionByName(self.source.read_some(filter_rows_to_merge))
