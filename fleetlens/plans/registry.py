"""Registry of jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlens.plans import (
    backups,
    capacity,
    cpu,
    fleet,
    hosts,
    reports,
    retention,
    statements,
    stays,
    streams,
    workload,
)

JOB_MODULES = (
    cpu,
    workload,
    capacity,
    statements,
    reports,
    hosts,
    fleet,
    backups,
    retention,
    stays,
    streams,
)

# Every public function defined in a job module is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
