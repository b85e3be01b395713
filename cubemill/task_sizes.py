"""Task size limits, so that a larger input produces more tasks instead of larger ones.

Spark sizes tasks by compressed bytes. A trip takes about 12 bytes in Parquet and 200 in a sort or a
hash table, so a scan of the default 128 MB needs gigabytes of memory. A fixed number of shuffle
partitions leaves task size unbounded.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from cubemill.operators.frames import estimated_bytes
from cubemill.workspace import materialize

# Target Parquet input size per task. A larger row group is still read by a single task.
TASK_BYTES = 8 * 2**20
# Approximate ratio of shuffle size to Parquet size.
_SHUFFLE_GROWTH = 4

_SCAN_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_lock = Lock()
# Per session: its original settings and the task counts requested by active small_tasks blocks.
_active_overrides: dict[SparkSession, tuple[dict[str, str | None], list[int]]] = {}


def estimate_task_count(rows: DataFrame, copies: int = 1) -> int | None:
    """Estimate the task count, or return None if one per core is enough or the size is unknown.

    ``copies`` is the number of sorts and hash tables in which a task holds each row at once.
    """
    n_tasks = -(-copies * (estimated_bytes(rows) or 0) // TASK_BYTES)
    return (
        n_tasks if n_tasks > rows.sparkSession.sparkContext.defaultParallelism else None
    )


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Limit scan and shuffle task sizes for actions on ``rows`` inside the ``with`` block.

    Task sizes can only be configured per session, so three session settings are temporarily
    overridden. Blocks may overlap across threads; the last one to exit restores the settings.
    """
    spark = rows.sparkSession
    n_tasks = estimate_task_count(rows)
    if n_tasks is None:
        yield
        return
    with _lock:
        conf_keys = (_SCAN_BYTES_KEY, _SHUFFLE_BYTES_KEY, _INITIAL_PARTITIONS_KEY)
        current_settings = {key: spark.conf.get(key, None) for key in conf_keys}
        original_settings, task_counts = _active_overrides.setdefault(
            spark, (current_settings, [])
        )
        task_counts.append(n_tasks)
    try:
        with _lock:
            _apply_settings(
                spark,
                _compute_task_settings(spark, original_settings, max(task_counts)),
            )
        yield
    finally:
        with _lock:
            task_counts.remove(n_tasks)
            if not task_counts:
                del _active_overrides[spark]
                _apply_settings(spark, original_settings)


def materialize_summary(rows: DataFrame, summary: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``summary`` with a task count that scales with the size of its input ``rows``."""
    with small_tasks(rows):
        return materialize(summary, purpose)


def _compute_task_settings(
    spark: SparkSession, own: dict[str, str | None], n_tasks: int
) -> dict[str, int]:
    def cap_setting(key: str, size: int) -> int:
        return min(_parse_bytes(own[key]), size) if own[key] else size

    n_partitions = int(
        own[_INITIAL_PARTITIONS_KEY] or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return {
        _SCAN_BYTES_KEY: cap_setting(_SCAN_BYTES_KEY, TASK_BYTES),
        _SHUFFLE_BYTES_KEY: cap_setting(
            _SHUFFLE_BYTES_KEY, _SHUFFLE_GROWTH * TASK_BYTES
        ),
        _INITIAL_PARTITIONS_KEY: max(n_partitions, n_tasks),
    }


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``1024``, ``16m`` or ``64MB``, into bytes."""
    size = size.strip().lower().removesuffix("b")
    power = "kmgtp".find(size[-1]) + 1
    return int(size[:-1] if power else size) * 1024**power


def _apply_settings(spark: SparkSession, settings: dict) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
