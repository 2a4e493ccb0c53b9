"""Plan lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roomtide.plans import (
    delivery,
    estimates,
    fleet,
    ingestion,
    live,
    models,
    quality,
    reports,
    series,
    steps,
    upkeep,
)

_MODULES = (
    ingestion,
    quality,
    delivery,
    fleet,
    upkeep,
    reports,
    series,
    live,
    estimates,
    models,
    steps,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name in definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
