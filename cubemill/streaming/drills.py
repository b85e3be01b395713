"""Fault injection to verify that a deployment recovers from a crash on its actual storage."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from cubemill.streaming.deployment import Deployment, Locations
from cubemill.streaming.runner import MicroBatch, Source


class FailingOutput:
    """An output that raises on the first micro-batch it receives."""

    def __init__(self):
        self.has_fired = False

    def write(self, micro_batch: MicroBatch) -> None:
        self.has_fired = True
        raise RuntimeError(f"rehearsed crash in {micro_batch.write_id}")


def crash_and_resume(
    spark: SparkSession, locations: Locations, source: Source, **options
) -> Deployment:
    """Fail the next micro-batch between the archive and cube writes, then restart and catch up.

    Returns the restarted deployment, opened with the given options.

    Raises:
        RuntimeError: If messages were processed without triggering the injected failure.
    """
    failing_output = FailingOutput()
    failing_deployment = Deployment(
        spark, locations, after_archive=[failing_output], **options
    )
    revision = failing_deployment.batch_counts.table.revision()
    try:
        failing_deployment.catch_up(source)
    except StreamingQueryException:
        if not failing_output.has_fired:
            raise
    deployment = Deployment(spark, locations, **options)
    deployment.catch_up(source)
    if (
        not failing_output.has_fired
        and deployment.batch_counts.table.revision() > revision
    ):
        raise RuntimeError("messages were read, but the rehearsed crash did not happen")
    return deployment
