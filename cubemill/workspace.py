"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cubemill.folders import Folder
from cubemill.operators.frames import estimated_bytes

# Compared with the optimizer's estimate, which reflects the compressed input size. The cached data
# is several times larger.
CACHE_BYTES_PER_CORE = 256 * 2**20

_MAX_THREADS = 8

_app_roots: dict[tuple[str, str], Folder] = {}


def new_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Return an unused folder path that all executors can access until the application ends."""
    root = _get_app_root(spark)
    return f"{root.path}/{root.new_name(purpose)}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared folder and read them back.

    This truncates lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the rows are broadcast in a join only if they really are small.
    """
    return _write_and_reload(rows, new_temp_folder(rows.sparkSession, purpose))


def iterate(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    n_iterations: int,
    checkpoint_interval: int,
) -> DataFrame:
    """Apply ``step`` repeatedly, truncating lineage every ``checkpoint_interval`` iterations."""
    for iteration in range(n_iterations):
        if iteration and iteration % checkpoint_interval == 0:
            rows = materialize(rows, "iteration")
        rows = step(rows)
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse by multiple actions inside the ``with`` block.

    Rows are persisted on the executors, where lost partitions are recomputed. Data that is large or
    of unknown size could fill the executors' disks, so it is written to the shared folder as
    Parquet instead and deleted when the block exits.
    """
    spark = rows.sparkSession
    size_bytes = estimated_bytes(rows)
    if (
        size_bytes is not None
        and size_bytes <= CACHE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    ):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()
    else:
        root = _get_app_root(spark)
        name = root.new_name("cached")
        try:
            yield _write_and_reload(rows, f"{root.path}/{name}")
        finally:
            root.remove_if_own(name)


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply ``action`` to each item in a thread pool, so that small jobs share the cluster.

    The threads inherit the caller's job group, so stopping a stream cancels their jobs too. All
    threads finish before this function returns or raises.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_app_root(spark: SparkSession) -> Folder:
    """Return this application's subfolder of the shared folder."""
    shared_root = _get_shared_root(spark)
    key = (spark.sparkContext.applicationId, shared_root)
    if key not in _app_roots:
        _app_roots[key] = Folder(
            spark, Folder(spark, shared_root).new_temporary_folder("cubemill")
        )
    return _app_roots[key]
