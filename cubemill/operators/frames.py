"""DataFrame helpers used throughout the library."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

_REPARTITION_BYTES_PER_TASK = 128 * 2**10
_MAX_REPARTITION_BYTES = 2**30
# Spark defaults to 8 EiB for an unknown size, and scales that down when columns are pruned.
_UNKNOWN_BYTES = 2**56


def aggregate(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Run a ``GROUP BY`` with keys and aggregates given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def aggregate_subsets(
    df: DataFrame,
    dimensions: Sequence[str],
    *aggregates: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by every subset of the dimensions, always grouping by the ``within`` columns.

    Dimensions outside the subset are null. Pre-aggregate the input to its finest grain, since
    Spark replicates each input row once per grouping set.
    """
    columns = {name: col(name) for name in (*within, *dimensions)}
    subsets = [list(within)]
    for dimension in dimensions:
        subsets += [[*subset, dimension] for subset in subsets]
    grouping_sets = [[columns[name] for name in subset] for subset in subsets]
    return df.groupingSets(grouping_sets, *columns.values()).agg(*map(expr, aggregates))


def with_subtotal_copies(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replicate each row once per subset of the dimensions, setting excluded dimensions to null."""
    for name in dimensions:
        df = df.selectExpr(
            f"* EXCEPT ({name})", f"explode(array({name}, NULL)) AS {name}"
        )
    return df


def compute_once(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add columns from expensive expressions, evaluating each only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions. It does not
    push one below a generator, so the columns are produced by a single-row generator.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the per-group limit in every input partition before the shuffle, so a skewed
    group is never sent to a single task in full.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {limit}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union DataFrames and sum every non-key column by key, treating missing values as 0."""
    combined = union_all(dfs)
    sums = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in combined.columns
        if name not in keys
    )
    return aggregate(combined, keys, *sums)


def empty_dataframe(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_exprs = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def estimated_bytes(df: DataFrame) -> int | None:
    """Return the optimizer's rough size estimate, or None if the source (e.g. Kafka) has none."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    # Joins are estimated as the product of both sides, so cap the estimate at the total input size.
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    size = min(plan.stats().sizeInBytes(), input_bytes)
    return size if size < _UNKNOWN_BYTES else None


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input that has too few partitions for expensive downstream work.

    Tiny inputs are returned unchanged, as are large ones, which already split into enough tasks.
    """
    size = estimated_bytes(df)
    if size is None or size > _MAX_REPARTITION_BYTES:
        return df
    target_partitions = min(
        size // _REPARTITION_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    should_repartition = (
        target_partitions > 1 and target_partitions >= 2 * df.rdd.getNumPartitions()
    )
    return df.repartition(target_partitions) if should_repartition else df
