"""Version history of the serving cube cells, computed independently for each batch."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.operators.cubes import (
    build_cube,
    finalize_cells,
    single_fact_cells,
    union_serving_cubes,
)
from cubemill.operators.frames import aggregate, top_per_group
from cubemill.operators.trips import readable_trips
from cubemill.plans.presets import (
    DISTANCE,
    MEAN_TOTAL,
    PASSENGERS,
    SERVING_CUBES,
    TRIP_COUNT,
    by_pickup_text,
)
from cubemill.plans.spec import CubeSpec
from cubemill.schema import BATCH_TYPES, PICKUP, TRIP_TYPES
from cubemill.sinks.parquet import KeyedTable
from cubemill.streaming.runner import MicroBatch

PREVIEW_CELLS = 20

_BATCH_CUBE_KEY = ("batch_start", "cube_name")
_CELL = (PICKUP, "dim_code", "ratecodeid")
_HISTORY_SPEC = CubeSpec(
    "history",
    None,
    (*_BATCH_CUBE_KEY, *_CELL),
    (TRIP_COUNT, MEAN_TOTAL, PASSENGERS, DISTANCE),
)


class CubeHistory:
    """Stores the cells of both serving cubes per batch, keyed by the raw pickup string."""

    def __init__(self, spark: SparkSession, path: str):
        types = {**TRIP_TYPES, **BATCH_TYPES, "cube_name": "string", "dim_code": "int"}
        merge_functions = {
            partial.name: partial.merged_by for partial in _HISTORY_SPEC.partials
        }
        self.table = KeyedTable(
            spark,
            path,
            _HISTORY_SPEC.stored_types(types),
            _HISTORY_SPEC.key,
            combine=merge_functions,
        )

    def write(self, micro_batch: MicroBatch) -> None:
        if micro_batch.n_trips:
            specs = map(by_pickup_text, SERVING_CUBES)
            cubes = {
                spec: single_fact_cells(micro_batch.trips, spec, "batch_start")
                for spec in specs
            }
            self.table.append(union_serving_cubes(cubes), micro_batch.write_id)

    def cells(self) -> DataFrame:
        return finalize_cells(self.table.read(), _HISTORY_SPEC)

    def preview(self, size: int = PREVIEW_CELLS) -> DataFrame:
        """Return the first cells by key per batch and cube, with the total count as ``n_cells``."""
        cells = self.cells().drop(TRIP_COUNT.name)
        top_cells = top_per_group(cells, _BATCH_CUBE_KEY, _CELL, size, "row_no")
        cell_counts = aggregate(cells, _BATCH_CUBE_KEY, "count(*) AS n_cells")
        leading_cols = (*_BATCH_CUBE_KEY, "row_no", "n_cells")
        return top_cells.join(cell_counts, list(_BATCH_CUBE_KEY)).selectExpr(
            *leading_cols, f"* EXCEPT ({', '.join(leading_cols)})"
        )


class ConsoleOutput:
    """Prints a preview of each cube for every micro-batch, for monitoring."""

    def __init__(
        self, specs: tuple[CubeSpec, ...] = SERVING_CUBES, size: int = PREVIEW_CELLS
    ):
        self.specs = specs
        self.size = size

    def write(self, micro_batch: MicroBatch) -> None:
        if micro_batch.n_trips:
            for spec in self.specs:
                build_cube(readable_trips(micro_batch.trips), spec).show(self.size)
