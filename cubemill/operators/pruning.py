"""Prune a large stored table to the rows that can match a small batch of new rows.

A filter on the dates of the new rows is pushed down to the Parquet scan, which uses page statistics
to skip data in sorted files. If the new row count is small enough, their timestamps are also
broadcast in a semi join to minimize the shuffle of stored rows. Both are only optimizations, and
they apply independently.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cubemill.functions.text import text_literal
from cubemill.operators.frames import aggregate

MAX_DAYS = 200
MAX_BROADCAST_ROWS = 1_000_000

_DATE_LENGTH = len("yyyy-MM-dd")


@dataclass(frozen=True)
class DaySpans:
    """At most ``MAX_DAYS`` date ranges that cover the timestamps of ``n_rows`` rows.

    Dates are stored as days since the Unix epoch. Only distinct dates are collected to the driver,
    so the result size is bounded by the date range.
    """

    spans: tuple[tuple[int, int], ...]
    has_null: bool
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "DaySpans":
        day_expr = f"unix_date(CAST({column} AS DATE))"
        counts = dict(aggregate(df, [day_expr], "count(*)").collect())
        days = sorted(counts.keys() - {None})
        gaps = [
            (before, after)
            for before, after in zip(days, days[1:])
            if after - before > 1
        ]
        largest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_DAYS - 1]
        )
        bounds = [
            *days[:1],
            *(bound for gap in largest_gaps for bound in gap),
            *days[-1:],
        ]
        return cls(
            tuple(zip(bounds[::2], bounds[1::2])), None in counts, sum(counts.values())
        )

    def contain(self, column: str, kind: str = "DATE") -> str:
        """Build a SQL predicate matching these ranges on a date or timestamp of type ``kind``."""

        def day_start_expr(day: int) -> str:
            return f"CAST(date_from_unix_date({day}) AS {kind})"

        predicates = [
            f"{column} >= {day_start_expr(first)} AND {column} < {day_start_expr(last + 1)}"
            for first, last in self.spans
        ]
        return f"({' OR '.join([*predicates, f'{column} IS NULL' if self.has_null else 'false'])})"


def prune_by_timestamp(
    stored: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """Return a superset of the stored rows that match an incoming row on timestamp ``column``."""
    if not stored.inputFiles():
        return stored
    times = incoming.select(column).dropna()
    days = DaySpans.of(times, column)
    return _semi_join_times(
        stored.filter(days.contain(column, "TIMESTAMP_NTZ")), times, days.n_rows
    )


def prune_by_timestamp_string(
    stored: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """Return a superset of the stored rows matching an incoming timestamp string, valid or not."""

    def prefix_predicate(prefix: str) -> str:
        if len(prefix) < _DATE_LENGTH:
            return f"{column} = {text_literal(prefix)}"
        return f"startswith({column}, {text_literal(prefix)})"

    if not stored.inputFiles():
        return stored
    times = incoming.select(column).dropna()
    prefixes = aggregate(times, [f"left({column}, {_DATE_LENGTH})"], "count(*)")
    prefix_counts = dict(prefixes.take(MAX_DAYS + 1))
    if len(prefix_counts) > MAX_DAYS:
        return _semi_join_times(stored, times, times.count())
    stored = stored.filter(
        " OR ".join(map(prefix_predicate, sorted(prefix_counts))) or "false"
    )
    return _semi_join_times(stored, times, sum(prefix_counts.values()))


def _semi_join_times(stored: DataFrame, times: DataFrame, n_times: int) -> DataFrame:
    if n_times > MAX_BROADCAST_ROWS:
        return stored
    return stored.join(broadcast(times.distinct()), times.columns, "left_semi")
