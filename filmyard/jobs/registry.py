"""Job registry: every public function of the job modules, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from filmyard.jobs import (
    analytics,
    catalogue,
    comparison,
    identity,
    movies,
    page_texts,
    pages,
    predictions,
    profiles,
    ratings,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions by name, in definition order, excluding imports."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
