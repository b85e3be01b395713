"""Cube tables. Files are sorted in serving order, and cells for the same second share a file.

Historical data for cubes at second or minute grain is partitioned by day.
"""

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cubemill.operators.cubes import CubeSet, finalize_cells, single_fact_cells
from cubemill.operators.requests import build_block_sums
from cubemill.plans.spec import CubeSpec
from cubemill.schema import BATCH_TYPES, RUN_TYPES, TRIP_TYPES
from cubemill.sinks.declared import stored_types
from cubemill.sinks.parquet import KeyedTable, ParquetTable
from cubemill.workspace import map_concurrently, cached


class CubeTable(KeyedTable, ABC):
    """A table of one cube's partial aggregates, in a subfolder of ``folder`` named after the cube.

    Serving order is by time, then the first dimension descending, then the others ascending.
    """

    # Extra columns: version columns for picking the latest row, and additional counters.
    version_types: Mapping[str, str] = {}
    tally_types: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: CubeSpec,
        fact_types: Mapping[str, str] = TRIP_TYPES,
    ):
        self.spec = spec
        super().__init__(
            spark,
            f"{folder}/{_safe_folder_name(spec.name)}",
            {**spec.stored_types(fact_types), **self.tally_types, **self.version_types},
            spec.key,
            descending=spec.dimensions[:1],
            version=tuple(self.version_types),
            combine={**spec.merges, **dict.fromkeys(self.tally_types, "sum")},
            together=spec.key[:1] if spec.time and spec.time.grain == "second" else (),
            by_day=bool(spec.time) and spec.time.grain in ("second", "minute"),
            time=spec.time.name if spec.time else None,
            meaning=f"{spec.time.field} by {spec.time.grain}" if spec.time else "",
        )

    def cells(self, *extra_exprs: str) -> DataFrame:
        """Return each cell's key and final measures, followed by ``extra_exprs``."""
        return finalize_cells(self.read(), self.spec, *extra_exprs)

    def blocks(self) -> DataFrame:
        """Return sums per time block, materialized next to the cube and refreshed when stale."""
        block_sums = build_block_sums(self.read(), self.spec)
        table = ParquetTable(self.spark, f"{self.path}.blocks", dict(block_sums.dtypes))
        table.replace(block_sums, self.state_id())
        return table.read()

    @abstractmethod
    def seed(self, facts: DataFrame, write_id: str = "seed", run_id: int = 0) -> None:
        """Backfill the cube with historical facts that precede the stream."""

    @abstractmethod
    def add(self, facts: DataFrame, write_id: str, run_id: int) -> None:
        """Upsert the facts from one micro-batch into the cube."""


class RunningCube(CubeTable):
    """A cube of running totals, where late-arriving facts are added to their cells.

    ``n_seeded`` counts how many of a cell's ``n_rows`` facts came from :meth:`seed`.
    """

    tally_types = {"n_seeded": "bigint"}

    def seed(self, facts: DataFrame, write_id: str = "seed", run_id: int = 0) -> None:
        self.load(single_fact_cells(facts, self.spec, "1L AS n_seeded"), write_id)

    def add(self, facts: DataFrame, write_id: str, run_id: int = 0) -> None:
        self.add_cells(single_fact_cells(facts, self.spec), write_id)

    def add_cells(self, partials: DataFrame, write_id: str) -> None:
        """Like :meth:`add`, for facts that are already aggregated to the cube's partials."""
        self.append(partials.selectExpr("*", "0L AS n_seeded"), write_id)


class LatestCube(CubeTable):
    """A cube that aggregates each batch independently and keeps the latest batch for each cell.

    A batch split across micro-batches of the same run is merged, so results do not depend on
    micro-batch boundaries. The same batch from a later run overwrites it, which makes replays
    idempotent. Historical facts without a ``batch_start`` are treated as older than any batch.
    """

    version_types = {**BATCH_TYPES, **RUN_TYPES}

    def seed(self, facts: DataFrame, write_id: str = "seed", run_id: int = 0) -> None:
        if "batch_start" not in facts.columns:
            facts = facts.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS batch_start")
        self.load(self._versioned_cells(facts, run_id), write_id)

    def add(self, facts: DataFrame, write_id: str, run_id: int) -> None:
        self.append(self._versioned_cells(facts, run_id), write_id)

    def _versioned_cells(self, facts: DataFrame, run_id: int) -> DataFrame:
        return single_fact_cells(
            facts, self.spec, "batch_start", f"{run_id}L AS run_id"
        )


def add_to_cubes(cubes: Sequence[RunningCube], facts: DataFrame, write_id: str) -> None:
    """Add facts to any number of cubes in a single pass over the input."""
    if pending_cubes := [cube for cube in cubes if not cube.holds(write_id)]:
        cube_set = CubeSet([cube.spec for cube in pending_cubes])
        with cached(cube_set.aggregate(facts)) as cells:
            map_concurrently(
                facts.sparkSession,
                lambda cube: cube.add_cells(
                    cube_set.cells_of(cells, cube.spec), write_id
                ),
                pending_cubes,
            )


def get_stored_cube_class(
    spark: SparkSession, folder: str, spec: CubeSpec
) -> type[CubeTable] | None:
    """Infer a stored cube's class from its schema, or return None if the cube does not exist."""
    types = stored_types(spark, f"{folder}/{_safe_folder_name(spec.name)}")
    return types and (LatestCube if "batch_start" in types else RunningCube)


def _safe_folder_name(cube_name: str) -> str:
    """Sanitize a cube name for use in a path. Names from a config table are untrusted input."""
    slug = re.sub(r"[^a-z0-9]+", "_", cube_name.lower())[:64].strip("_")
    if slug and slug == cube_name:
        return slug
    return f"{slug or 'cube'}-{hashlib.sha256(cube_name.encode()).hexdigest()[:16]}"
