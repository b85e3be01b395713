"""Load trip cube specifications from a configuration table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from cubemill.functions.times import GRAIN_SECONDS
from cubemill.plans.spec import CubeSpec, Measure, TimeAxis
from cubemill.schema import INT_COLUMNS, NUMERIC_COLUMNS

log = logging.getLogger(__name__)

# Each cube costs one write per micro-batch, so exceeding this limit is a configuration error.
MAX_CUBES = 10_000


@dataclass(frozen=True)
class CubeConfig:
    """The valid cube specs, and the rejection reason for each invalid cube, keyed by name."""

    cubes: tuple[CubeSpec, ...]
    rejected: dict[str, str]


def load_config(table: DataFrame) -> CubeConfig:
    """Validate rows of ``cube_name``, ``time_grain``, ``dimension_list`` and ``measure_list``."""
    rows = table.limit(MAX_CUBES + 1).collect()
    if len(rows) > MAX_CUBES:
        raise ValueError(f"a configuration may describe at most {MAX_CUBES} cubes")
    if len({row.cube_name for row in rows} - {None}) < len(rows):
        raise ValueError("every configured cube needs a name of its own")
    cubes, rejected = [], {}
    for row in sorted(rows, key=lambda row: row.cube_name):
        try:
            cubes.append(_parse_spec(row))
        except ValueError as error:
            log.warning("cube %r is rejected: %s", row.cube_name, error)
            rejected[row.cube_name] = str(error)
    return CubeConfig(tuple(cubes), rejected)


def _parse_spec(row: Row) -> CubeSpec:
    if row.time_grain not in (None, *GRAIN_SECONDS):
        raise ValueError(f"unknown time grain {row.time_grain!r}")
    dimensions = tuple(row.dimension_list or ())
    for name in dimensions:
        if name not in INT_COLUMNS:
            raise ValueError(f"dimension {name!r} is not an int trip column")
    time_axis = TimeAxis("period_start", row.time_grain) if row.time_grain else None
    measures = dict.fromkeys(_parse_measure(entry) for entry in row.measure_list or ())
    return CubeSpec(row.cube_name, time_axis, dimensions, tuple(measures))


def _parse_measure(entry: Row | None) -> Measure:
    if entry is None:
        raise ValueError("a measure is null")
    if entry.agg == "count":
        return Measure("count")
    measure = Measure(entry.agg, entry.field_name)
    if measure.field not in NUMERIC_COLUMNS:
        raise ValueError(
            f"measured field {measure.field!r} is not a numeric trip column"
        )
    return measure
