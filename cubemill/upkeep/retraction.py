"""Retraction of invalid trips from a stored archive and its cubes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cubemill.operators.cubes import single_fact_cells
from cubemill.operators.frames import aggregate, union_all
from cubemill.operators.trips import readable_trips
from cubemill.sinks.cubes import CubeTable
from cubemill.sinks.parquet import ParquetTable
from cubemill.workspace import map_concurrently, materialize


class CorrectableCube(CubeTable):
    """A cube of cumulative totals in which individual cells can be recomputed or deleted.

    Cells are recomputed because subtraction cannot undo a NaN, an infinity or the precision loss
    from a huge value. ``n_retracted`` is the number of facts removed by a cell's last correction.
    """

    version_types = {"correction": "bigint"}
    tally_types = {"n_retracted": "bigint"}

    def seed(self, facts: DataFrame, write_id: str = "seed", run_id: int = 0) -> None:
        cells = single_fact_cells(
            facts, self.spec, "0L AS n_retracted", "0L AS correction"
        )
        self.load(cells, write_id)

    def add(self, facts: DataFrame, write_id: str, run_id: int = 0) -> None:
        """Merge new facts into the latest version of their cell."""
        corrected_versions = (
            super().read().filter("correction > 0").select(*self.key, "correction")
        )
        cells = single_fact_cells(facts, self.spec, "0L AS n_retracted")
        versioned_cells = cells.join(corrected_versions, list(self.key), "left").fillna(
            {"correction": 0}
        )
        self.append(versioned_cells, write_id)

    def restate(self, retracted_facts: DataFrame, remaining_facts: DataFrame) -> None:
        """Recompute the cells affected by ``retracted_facts`` from ``remaining_facts``."""
        keys = retracted_facts.selectExpr(*self.spec.key_of_one_fact)
        affected_cells = materialize(
            aggregate(keys, self.key, "count(*) AS n_retracted"), "affected"
        )
        remaining_cells = single_fact_cells(remaining_facts, self.spec)
        remaining_cells = remaining_cells.join(
            affected_cells, list(self.key), "left_semi"
        )
        cells = union_all(
            [remaining_cells, affected_cells.selectExpr("*", "0L AS n_rows")]
        )
        self.append(cells.selectExpr("*", f"{self.revision() + 1}L AS correction"))

    def read(self, before: str | None = None) -> DataFrame:
        return super().read(before).filter("n_rows > 0")

    def read_with_deleted(self) -> DataFrame:
        """Return all cells, including tombstones with ``n_rows`` 0 and null for other partials."""
        return super().read()


def retract(
    archive: ParquetTable, cubes: Sequence[CorrectableCube], condition: str
) -> None:
    """Delete the trips that match a SQL condition, and recompute only the affected cells.

    The archive is updated last to make retries safe. Before that update, a retry finds the same
    trips and recomputes the same cells; after it, no trips match.
    """
    retracted_trips = materialize(archive.read().filter(condition), "retracted")
    if not retracted_trips.isEmpty():
        remaining_trips = archive.read().filter(f"({condition}) IS NOT TRUE")
        retracted_facts = readable_trips(retracted_trips)
        remaining_facts = readable_trips(remaining_trips)
        map_concurrently(
            archive.spark,
            lambda cube: cube.restate(retracted_facts, remaining_facts),
            cubes,
        )
        archive.replace(remaining_trips)
