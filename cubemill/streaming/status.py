"""Deployment progress and backlog metrics, computed from stored state alone."""

from pyspark.sql import DataFrame

from cubemill.operators.frames import aggregate, union_all
from cubemill.streaming.deployment import Deployment
from cubemill.workspace import materialize


def status(deployment: Deployment, messages: DataFrame) -> DataFrame:
    """Return status metrics as rows of ``metric``, ``topic``, ``partition_no``, ``metric_value``.

    Deployment-wide totals have a null topic and partition. Only the topic, partition and offset
    are read from the ``messages`` retained by the source. No stored state is modified.
    """
    cell_counts = deployment.cell_counts.report()
    metric_specs = {
        "trips_archived": (deployment.archive.read(), "count(*)"),
        "lines_quarantined": (deployment.quarantine.read(), "count(*)"),
    }
    for name, cube in deployment.cubes.items():
        metric_specs[f"{name}_cells_saved"] = (
            cell_counts.filter(f"cube_name = '{name}'"),
            "sum(n_cells)",
        )
        metric_specs[f"{name}_cells_stored"] = (cube.read(), "count(*)")
    global_metrics = (
        df.selectExpr(
            f"'{metric}' AS metric", f"coalesce({agg_expr}, 0) AS metric_value"
        )
        for metric, (df, agg_expr) in metric_specs.items()
    )
    metrics = union_all([*global_metrics, _compute_partition_lag(deployment, messages)])
    return metrics.select("metric", "topic", "partition_no", "metric_value")


def _compute_partition_lag(deployment: Deployment, messages: DataFrame) -> DataFrame:
    """Return the processed count, lag and last processed offset for each partition.

    Lag is the greater of two counts: messages past the last processed offset, and retained minus
    processed messages. The first is exact for a broker that has dropped old messages, and the
    second for a complete log whose files were read out of offset order.
    """
    partition_keys = ["topic", "partition_no"]
    progress = materialize(deployment.partition_counts.report(), "partitions")
    offsets = messages.select(*partition_keys, "msg_offset").join(
        progress, partition_keys, "left"
    )
    count_diff_expr = "count(*) - coalesce(max(messages_done), 0)"
    lag_expr = f"greatest(count_if(msg_offset > last_offset), {count_diff_expr}) AS n"
    partition_lag = aggregate(offsets, partition_keys, lag_expr)
    return partition_lag.join(progress, partition_keys, "full").selectExpr(
        *partition_keys,
        "stack(3, 'messages_done', coalesce(messages_done, 0), 'messages_waiting', coalesce(n, 0), "
        "'last_offset', last_offset) AS (metric, metric_value)",
    )
