"""Parquet tables with atomic, idempotent writes.

Plain Parquet has no ``MERGE`` or transactions, and ``foreachBatch`` may run a micro-batch twice.
Each write therefore goes to a new subfolder, a *part*, which is committed once Spark writes its
``_SUCCESS`` marker. The part name encodes the caller's write id, so duplicate writes are skipped,
and the number of the oldest part it supersedes, so replacing rows requires no deletes. Write ids
are retained after their parts are cleaned up. Nothing is overwritten in place.
A table supports only one writer at a time.
"""

import hashlib
import re
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from cubemill.folders import VersionedState
from cubemill.operators.frames import (
    aggregate,
    first_per_group,
    empty_dataframe,
    union_all,
)
from cubemill.operators.pruning import DaySpans
from cubemill.schema import to_ddl
from cubemill.sinks.declared import DeclaredTable
from cubemill.sinks.write_ids import AppliedWrites, validate_or_generate_id
from cubemill.task_sizes import small_tasks, estimate_task_count

_PART_NAME_PATTERN = re.compile(
    r"part-(?P<number>\d+)-(?P<since>\d+)-(?P<write_id>\w+)(?P<bulk>-bulk)?-\w+"
)
_DAY_COLUMN = "stored_day"
_REMOVED_WRITES = "_writes"
_MAX_SHARED_DAYS = 10_000


@dataclass(frozen=True)
class _Part:
    """The output of one write. Supersedes the parts numbered in ``[since, number)``."""

    name: str
    number: int
    since: int
    write_id: str
    is_bulk: bool

    @classmethod
    def named(cls, name: str) -> "_Part":
        number, since, write_id, bulk_suffix = _PART_NAME_PATTERN.fullmatch(
            name
        ).groups()
        return cls(name, int(number), int(since), write_id, bool(bulk_suffix))


class ParquetTable(DeclaredTable):
    """A table that supports appends and full overwrites.

    Args:
        spark: The Spark session.
        path: The table's folder.
        types: Column names and types.
        partition_by: Partition columns within each part.
        **options: Passed to :class:`DeclaredTable`.
    """

    # Streaming writes many small parts. Auto-compact this many parts of the same generation if the
    # cluster can do so in about a second. Larger parts are left for compact().
    merge_fan_in = 32
    merge_bytes_per_core = 8 * 2**20
    # Retention period for superseded parts, so in-flight queries can finish reading them.
    grace_seconds = 3_600

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        *,
        partition_by: Sequence[str] = (),
        **options,
    ):
        super().__init__(spark, path, types, **options)
        self._partition_by = tuple(partition_by)
        self._complete: dict[str, _Part] = {}
        self._superseded_at: dict[str, float] = {}
        self._has_removed_parts = False

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the write id ``before``.

        The latter lets a retried micro-batch see the same state as its first attempt.
        """
        return self._read(_get_live_parts(self._parts(), before))

    def written_by(self, write_id: str) -> DataFrame:
        """Read the rows added by a recent write."""
        return self._scan(
            [part for part in self._parts() if part.write_id == write_id][:1]
        )

    def appended_since(self, revision: int) -> DataFrame | None:
        """Return rows appended since a :meth:`revision`, or None if that history is unavailable."""
        newer = [part for part in self._parts() if part.number > revision]
        if newer and (
            newer[-1].number - revision > len(newer) or min(p.since for p in newer) == 0
        ):
            return None
        return self._scan([part for part in newer if part.since == part.number])

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        """Append rows unless ``write_id`` is already committed."""
        parts = self._parts()
        if write_id not in self._applied(parts):
            self._write(
                df, write_id, self._with_small_parts_merged(_get_live_parts(parts))
            )

    def load(self, df: DataFrame, write_id: str | None = None) -> None:
        """Like :meth:`append`, for bulk loads large enough to justify optimizing file layout."""
        parts = self._parts()
        if write_id not in self._applied(parts):
            self._write(df, write_id, _get_live_parts(parts), is_bulk=True)

    def replace(self, df: DataFrame, write_id: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        parts = self._parts()
        if write_id not in self._applied(parts):
            self._write(df, write_id, _get_live_parts(parts), since=0)

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(empty_dataframe(self.spark, self.types))

    def compact(self, min_parts: int = 2) -> None:
        """Merge all live parts into one for faster reads, if there are at least ``min_parts``."""
        live_parts = _get_live_parts(self._parts())
        if len(live_parts) >= min_parts:
            self._merge(live_parts, live_parts, is_bulk=True)

    def applied_writes(self) -> AppliedWrites:
        """Return all committed write ids, including those whose parts were cleaned up."""
        return self._applied(self._parts())

    def holds(self, write_id: str | None) -> bool:
        """Return whether ``write_id`` has been committed."""
        return write_id in self.applied_writes()

    def last_write_id(self) -> str | None:
        """Return the latest write id, or None if the table has never been written to."""
        parts = self._parts()
        return parts[-1].write_id if parts else None

    def revision(self) -> int:
        """Return the table revision, which starts at 0 and increases with every write."""
        return max((part.number for part in self._parts()), default=0)

    def state_id(self) -> str:
        """Return a fingerprint that changes with every write, for deriving downstream write ids."""
        names = " ".join(part.name for part in _get_live_parts(self._parts()))
        return hashlib.sha256(names.encode()).hexdigest()[:16]

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned parts. The owner must delete those from earlier runs."""
        live_parts = _get_live_parts(self._parts())
        live_names = {part.name for part in live_parts}
        return [
            f"{self.path}/{match.string}"
            for match in map(_PART_NAME_PATTERN.fullmatch, self._folder.names())
            if match and live_parts and match.string not in live_names
            if int(match["number"]) <= live_parts[-1].number
        ]

    @cached_property
    def _removed_writes(self) -> VersionedState:
        return VersionedState(self.spark, f"{self.path}/{_REMOVED_WRITES}")

    def _parts(self) -> list[_Part]:
        names = self._folder.names()
        self._has_removed_parts = _REMOVED_WRITES in names
        self._complete = {
            name: self._complete.get(name) or _Part.named(name)
            for name in filter(_PART_NAME_PATTERN.fullmatch, names)
            if name in self._complete or self._folder.holds(f"{name}/_SUCCESS")
        }
        return sorted(self._complete.values(), key=lambda part: part.number)

    def _applied(self, parts: Sequence[_Part]) -> AppliedWrites:
        recorded_ids = (
            self._removed_writes.get().get("ids", []) if self._has_removed_parts else []
        )
        return AppliedWrites([*recorded_ids, *(part.write_id for part in parts)])

    def _read(self, parts: Sequence[_Part]) -> DataFrame:
        return self._scan(parts)

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return empty_dataframe(self.spark, self.types)
        reader = self.spark.read.schema(to_ddl(self.types))
        paths = [f"{self.path}/{part.name}" for part in parts]
        if self._partition_by:
            return union_all(reader.parquet(path) for path in paths).selectExpr(
                *self.types
            )
        return reader.parquet(*paths)

    def _arrange(self, df: DataFrame, is_bulk: bool) -> DataFrame:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        columns = map(col, self._partition_by)
        return df.hint("rebalance", *columns) if self._partition_by else df

    def _folder_columns(self, is_bulk: bool) -> tuple[str, ...]:
        return self._partition_by

    def _write(
        self,
        df: DataFrame,
        write_id: str | None,
        live_parts: Sequence[_Part],
        since: int | None = None,
        is_bulk: bool = False,
    ) -> list[_Part]:
        """Write the next part and return the updated list of live parts."""
        number = live_parts[-1].number + 1 if live_parts else 1
        since = number if since is None else since
        label = validate_or_generate_id(write_id) + ("-bulk" if is_bulk else "")
        part = _Part.named(
            self._folder.new_name(f"part-{number:08d}-{since:08d}-{label}")
        )
        writer = self._arrange(self._own_columns(df), is_bulk).write
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        partition_columns = self._folder_columns(is_bulk) or None
        with small_tasks(df):
            writer.parquet(f"{self.path}/{part.name}", partitionBy=partition_columns)
        self._complete[part.name] = part
        self._retire([old_part for old_part in live_parts if old_part.number >= since])
        return _get_live_parts([*live_parts, part])

    def _merge(
        self, parts: Sequence[_Part], live_parts: Sequence[_Part], is_bulk: bool = False
    ) -> list[_Part]:
        df = self._rows_to_merge(parts)
        return self._write(df, parts[-1].write_id, live_parts, parts[0].since, is_bulk)

    def _rows_to_merge(self, parts: Sequence[_Part]) -> DataFrame:
        return self._scan(parts).hint("rebalance")

    def _with_small_parts_merged(self, live_parts: list[_Part]) -> list[_Part]:
        while len(candidates := live_parts[-self.merge_fan_in :]) == self.merge_fan_in:
            if (
                candidates[0].is_bulk
                or len({part.number - part.since for part in candidates}) > 1
            ):
                break
            max_bytes = (
                self.merge_bytes_per_core * self.spark.sparkContext.defaultParallelism
            )
            if sum(self._folder.size_of(part.name) for part in candidates) > max_bytes:
                break
            live_parts = self._merge(candidates, live_parts)
        return live_parts

    def _retire(self, parts: Sequence[_Part]) -> None:
        now = time.monotonic()
        expired = [
            name
            for name, ts in self._superseded_at.items()
            if now - ts >= self.grace_seconds
        ]
        if expired:
            # Persist write ids before deleting, since a part's name is the only record of its id.
            applied = self._applied(list(self._complete.values()))
            self._removed_writes.set({"ids": applied.summary()})
        for name in expired:
            self._folder.remove_if_own(name)
            del self._superseded_at[name]
        self._superseded_at.update({part.name: now for part in parts})


def _get_live_parts(parts: Sequence[_Part], before: str | None = None) -> list[_Part]:
    live_parts: list[_Part] = []
    for part in takewhile(lambda part: part.write_id != before, parts):
        while live_parts and part.since <= live_parts[-1].number < part.number:
            live_parts.pop()
        live_parts.append(part)
    return live_parts


class KeyedTable(ParquetTable):
    """A merge-on-read table with one row per key, where appends are upserts.

    An append writes only the new rows, so its cost is independent of table size. Rows with the
    same key are merged on read or during compaction.

    Args:
        spark: The Spark session.
        path: The table's folder.
        types: Column names and types.
        key: Primary key columns, in file sort order.
        descending: Key columns to sort in descending order.
        version: Version columns, compared in order. The row with the highest version is kept.
        combine: Aggregate function per value column, for merging rows of equal key and version.
        together: Leading key columns to cluster by. Rows with equal values go to the same file.
        in_ranges: Range-partition to sort across files, at the cost of a key sampling pass.
        by_day: Partition bulk-loaded and compacted parts by the date of the first key column, a
            timestamp. Reads then prune days that were not requested, and merge only the days
            updated by later parts.
        time: A key column holding a timestamp or timestamp string. Large parts are then merged on
            read only for the days on which they overlap.
        **options: Passed to :class:`ParquetTable`. Partition columns must be a prefix of the key.
    """

    # Finding overlapping days requires scanning one column of the table. Only do so if the rows
    # that could skip the shuffle reach both this size and this fraction of the table.
    sift_bytes = 2**20
    sift_share = 0.05

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        key: Sequence[str],
        *,
        descending: Sequence[str] = (),
        version: Sequence[str] = (),
        combine: Mapping[str, str] | None = None,
        together: Sequence[str] = (),
        in_ranges: bool = False,
        by_day: bool = False,
        time: str | None = None,
        **options,
    ):
        if not version and not combine:
            raise ValueError("a keyed table needs a version or a way to combine rows")
        super().__init__(spark, path, types, **options)
        self.key = tuple(key)
        self._descending = tuple(descending)
        self._version = tuple(version)
        self._combine = dict(combine or {})
        self._together = tuple(together)
        self._in_ranges = in_ranges
        self._by_day = by_day
        self._time = time
        self._listed: dict[_Part, DataFrame] = {}

    def read_some(
        self, filter_fn: Callable[[DataFrame], DataFrame], before: str | None = None
    ) -> DataFrame:
        """Return ``filter_fn(read(before))``, with the filter pushed down below the shuffle.

        For any key it keeps, ``filter_fn`` may drop only superseded versions.
        """
        parts = _get_live_parts(self._parts(), before)
        return self._reconciled(filter_fn(self._scan(parts)), parts)

    def read_days(self, days: DaySpans) -> DataFrame:
        """Read the rows whose first key column, a timestamp, falls on the given days."""
        parts = _get_live_parts(self._parts())
        return self._reconciled(self._scan(parts, days.contain(_DAY_COLUMN)), parts)

    def contested_since(self, revision: int) -> str | None:
        """Return a SQL predicate for appended rows whose key may also exist in another write.

        Applies to rows appended since a :meth:`revision`. None means any of them may conflict.
        """
        parts = self._parts()
        newer = [part for part in parts if part.number > revision]
        return self._on_shared_days(
            newer, [part for part in _get_live_parts(parts) if part not in newer]
        )

    def _on_shared_days(
        self, parts: Sequence[_Part], others: Sequence[_Part] = ()
    ) -> str | None:
        """Return a SQL predicate for days on which parts overlap, or None if not worth the cost."""
        if not self._time or len(parts) + len(others) < 2:
            return None
        size = self._size_of(parts)
        if size < self.sift_bytes or size < self.sift_share * (
            size + self._size_of(others)
        ):
            return None
        day_expr = f"coalesce(unix_date(try_cast({self._time} AS DATE)), 0)"
        days = union_all(
            self._scan([part]).selectExpr(
                f"{day_expr} AS day", f"{part_index} AS place"
            )
            for part_index, part in enumerate((*parts, *others))
        )
        shared = aggregate(
            days, ["day"], "min(place) < max(place) AS is_shared"
        ).filter("is_shared")
        shared_days = [
            str(row.day) for row in shared.coalesce(1).take(_MAX_SHARED_DAYS + 1)
        ]
        if len(shared_days) > _MAX_SHARED_DAYS:
            return None
        return f"({day_expr} IN ({', '.join(shared_days)}))" if shared_days else "false"

    def _size_of(self, parts: Sequence[_Part]) -> int:
        return sum(self._folder.size_of(part.name) for part in parts)

    def _read(self, parts: Sequence[_Part]) -> DataFrame:
        if not (self._by_day and len(parts) > 1 and parts[0].is_bulk):
            df = self._scan(parts)
            overlap_filter = self._on_shared_days(parts)
            if not overlap_filter:
                return self._reconciled(df, parts)
            merged_df = self._reconciled(df.filter(overlap_filter), parts)
            return df.filter(f"NOT {overlap_filter}").unionByName(merged_df)
        is_updated_day = DaySpans.of(self._scan(parts[1:]), self.key[0]).contain(
            _DAY_COLUMN
        )
        unchanged_df = self._scan(parts[:1], f"{is_updated_day} IS NOT TRUE")
        return unchanged_df.unionByName(
            self._reconciled(self._scan(parts, is_updated_day), parts)
        )

    def _scan(self, parts: Sequence[_Part], day_filter: str | None = None) -> DataFrame:
        partitioned_parts = [part for part in parts if self._by_day and part.is_bulk]
        df = super()._scan([part for part in parts if part not in partitioned_parts])
        if not partitioned_parts and not day_filter:
            return df
        scans = map(self._day_folders, partitioned_parts)
        return (
            union_all([self._with_day(df), *scans])
            .filter(day_filter or "true")
            .drop(_DAY_COLUMN)
        )

    def _day_folders(self, part: _Part) -> DataFrame:
        """Read a day-partitioned part. Parts are immutable, so the file listing is cached."""
        if part not in self._listed:
            reader = self.spark.read.schema(to_ddl({**self.types, _DAY_COLUMN: "date"}))
            self._listed[part] = reader.parquet(f"{self.path}/{part.name}")
        return self._listed[part]

    def _reconciled(self, df: DataFrame, parts: Sequence[_Part]) -> DataFrame:
        if len(parts) <= 1:
            return df
        # Keys are unique within a part, so map-side aggregation gains little. Repartitioning first
        # avoids sorting large scans, and aggregation and deduplication can share the shuffle.
        if self.key and (n_tasks := estimate_task_count(df, copies=2)):
            # Spark normalizes floating-point grouping keys, which would trigger a second shuffle.
            non_float = [
                name for name in self.key if self.types[name] not in ("float", "double")
            ]
            df = df.repartition(n_tasks, *(non_float or self.key))
        elif self._combine and self._version and self.key:
            df = df.repartition(*self.key)
        return self._newest(self._combined(df))

    def _arrange(self, df: DataFrame, is_bulk: bool) -> DataFrame:
        order = [
            desc(name) if name in self._descending else asc(name) for name in self.key
        ]
        # Aggregate first to shrink hot keys before they are shuffled to a single task.
        # Deduplication by latest version then reuses the clustering shuffle.
        df = self._combined(df)
        if self._by_day and is_bulk:
            df = self._with_day(self._newest(df.repartitionByRange(self.key[0])))
            return df.sortWithinPartitions(_DAY_COLUMN, *order)
        df = self._newest(df.repartition(*self._together) if self._together else df)
        if self._in_ranges:
            df = df.repartitionByRange(*order)
        return df.sortWithinPartitions(*order) if order else df

    def _folder_columns(self, is_bulk: bool) -> tuple[str, ...]:
        return (_DAY_COLUMN,) if self._by_day and is_bulk else self._partition_by

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"CAST({self.key[0]} AS DATE) AS {_DAY_COLUMN}")

    def _rows_to_merge(self, parts: Sequence[_Part]) -> DataFrame:
        return self._scan(parts)

    def _combined(self, df: DataFrame) -> DataFrame:
        if not self._combine:
            return df
        agg_exprs = (f"{agg}({name}) AS {name}" for name, agg in self._combine.items())
        # Unlike a global aggregation, grouping by a constant returns no rows for empty input.
        grouping_keys = (*self.key, *self._version) or ("true",)
        return aggregate(df, grouping_keys, *agg_exprs).selectExpr(*self.types)

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self._version:
            return df
        version_order = [f"{name} DESC" for name in self._version]
        return first_per_group(df, self.key or ("true",), version_order)


def open_totals_table(
    spark: SparkSession,
    path: str,
    key_types: Mapping[str, str],
    sum_types: Mapping[str, str],
    version_types: Mapping[str, str] | None = None,
) -> KeyedTable:
    """Open a keyed table that sums the values written for the latest version of each key."""
    version_types = version_types or {}
    return KeyedTable(
        spark,
        path,
        {**key_types, **sum_types, **version_types},
        tuple(key_types),
        version=tuple(version_types),
        combine=dict.fromkeys(sum_types, "sum"),
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = ParquetTable(df.sparkSession, path, dict(df.dtypes))
    table.replace(df)
    return table.read()
