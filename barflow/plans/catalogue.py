"""Job discovery by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barflow.plans import (
    backtests,
    evaluation,
    features,
    ingest,
    live,
    market,
    models,
    runs,
    series,
    signals,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingest,
    runs,
    series,
    features,
    signals,
    backtests,
    evaluation,
    market,
    models,
    live,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public job functions that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def _get_required_parameters(function: Job) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
