"""Declarative cube specs: time axis, dimensions and measures.

Cubes are stored as partial aggregates (*partials*): counts, sums, minima and maxima. Unlike final
averages, partials can be merged in any order and rolled up to any coarser grain.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from cubemill.functions.times import GRAINS, truncate

AGGREGATES = ("count", "sum", "avg", "min", "max")


@dataclass(frozen=True)
class PartialAggregate:
    """A mergeable aggregate of one fact column, or the row count if ``field`` is None."""

    agg: str
    field: str | None = None

    @property
    def name(self) -> str:
        return f"{self.agg}_{self.field}" if self.field else "n_rows"

    @property
    def of_one_fact(self) -> str:
        """The SQL expression that initializes this partial from a single fact row."""
        if self.agg != "count":
            return self.field
        return f"BIGINT({self.field} IS NOT NULL)" if self.field else "1L"

    @property
    def merged_by(self) -> str:
        return "sum" if self.agg == "count" else self.agg

    def data_type(self, fact_types: Mapping[str, str]) -> str:
        if self.agg == "count":
            return "bigint"
        field_type = fact_types[self.field]
        if self.agg != "sum":
            return field_type
        if field_type.startswith("decimal"):
            return re.sub(r"\d+", "38", field_type, count=1)
        return "bigint" if field_type.endswith("int") else "double"


ROW_COUNT = PartialAggregate("count")


@dataclass(frozen=True)
class Measure:
    """A row ``count``, or the ``sum``, ``avg``, ``min`` or ``max`` of a fact column."""

    agg: str
    field: str | None = None
    alias: str | None = None

    def __post_init__(self):
        if self.agg not in AGGREGATES:
            raise ValueError(f"unknown aggregate {self.agg!r}")
        if self.agg == "count" and self.field is not None:
            raise ValueError("count takes no field")
        if self.agg != "count" and self.field is None:
            raise ValueError(f"{self.agg} needs a field")

    @property
    def name(self) -> str:
        """The measure's column name, such as ``avg_total_amount``."""
        return self.alias or (
            f"{self.agg}_{self.field}" if self.field else ROW_COUNT.name
        )

    @property
    def label(self) -> str:
        """The measure as people write it, such as ``avg(total_amount)``."""
        return f"{self.agg}({self.field})" if self.field else self.agg

    @property
    def partials(self) -> tuple[PartialAggregate, ...]:
        if self.agg == "avg":
            return PartialAggregate("sum", self.field), PartialAggregate(
                "count", self.field
            )
        return (PartialAggregate(self.agg, self.field),)

    @property
    def from_partials(self) -> str:
        names = [partial.name for partial in self.partials]
        return f"try_divide({', '.join(names)})" if self.agg == "avg" else names[0]


@dataclass(frozen=True)
class TimeAxis:
    """A time dimension: the fact column ``field`` truncated to ``grain``, aliased as ``name``."""

    name: str
    grain: str
    field: str = "pickup_time"

    def __post_init__(self):
        if self.grain not in GRAINS:
            raise ValueError(f"unknown time grain {self.grain!r}")


@dataclass(frozen=True)
class CubeSpec:
    """A cube with one cell per observed combination of time and dimensions, without subtotals.

    Dimensions and measure fields must be plain column names that need no quoting in SQL.
    """

    name: str
    time: TimeAxis | None
    dimensions: tuple[str, ...]
    measures: tuple[Measure, ...]

    def __post_init__(self):
        if not self.measures:
            raise ValueError("a cube needs at least one measure")

    @property
    def key(self) -> tuple[str, ...]:
        """The columns that identify a cell."""
        time_columns = (self.time.name,) if self.time else ()
        return tuple(dict.fromkeys((*time_columns, *self.dimensions)))

    @property
    def key_of_one_fact(self) -> tuple[str, ...]:
        if not self.time:
            return self.key
        period_expr = truncate(self.time.field, self.time.grain)
        return (f"{period_expr} AS {self.time.name}", *self.key[1:])

    @property
    def partials(self) -> tuple[PartialAggregate, ...]:
        required = (
            partial for measure in self.measures for partial in measure.partials
        )
        return tuple(dict.fromkeys((ROW_COUNT, *required)))

    @property
    def merges(self) -> dict[str, str]:
        """The aggregate function used to merge each partial, keyed by column name."""
        return {partial.name: partial.merged_by for partial in self.partials}

    def stored_types(self, fact_types: Mapping[str, str]) -> dict[str, str]:
        """Return the schema of the table that stores this cube's partials."""
        return {
            **({self.time.name: "timestamp_ntz"} if self.time else {}),
            **{name: fact_types[name] for name in self.dimensions},
            **{
                partial.name: partial.data_type(fact_types) for partial in self.partials
            },
        }
