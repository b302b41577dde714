"""Registry mapping job names to job functions."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockwright.plans import (
    backorders,
    catalogue,
    competitors,
    daily,
    demand,
    forecasts,
    ingest,
    inventory,
    kits,
    landing,
    live,
    loads,
    orders,
    pricing,
    sales,
    suppliers,
)

# Every public function defined in these modules is registered as a job.
_JOB_MODULES = (
    daily,
    inventory,
    demand,
    pricing,
    orders,
    backorders,
    kits,
    competitors,
    suppliers,
    catalogue,
    sales,
    forecasts,
    landing,
    ingest,
    loads,
    live,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
    if not name.startswith("_")
}
