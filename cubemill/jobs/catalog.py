"""Registry of built-in jobs by name, used by the CLI."""

import inspect

from cubemill.jobs import (
    audits,
    cubes,
    estimates,
    ingest,
    learning,
    monitors,
    olap,
    stages,
    upkeep,
)

JOBS = {
    name: job
    for module in (
        ingest,
        stages,
        cubes,
        monitors,
        upkeep,
        audits,
        olap,
        estimates,
        learning,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
