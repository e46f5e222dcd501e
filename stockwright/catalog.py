"""Registry of all queries, jobs and streams, with reference SQL for their results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from stockwright.jobs import (
    builds,
    daily,
    dashboard,
    decisions,
    forecast_log,
    forecasts,
    intake,
    mart_decisions,
    marts,
    promotion,
    shipment_batches,
    snapshots,
)
from stockwright.plans import (
    audit,
    demand_planning,
    procurement,
    reordering,
    service,
    staged,
    stock,
)
from stockwright.streaming import live_tables

_JOB_MODULES = (
    daily,
    builds,
    marts,
    snapshots,
    forecasts,
    forecast_log,
    promotion,
    decisions,
    mart_decisions,
    intake,
    shipment_batches,
    dashboard,
)
_QUERY_MODULES = (
    stock,
    reordering,
    demand_planning,
    service,
    procurement,
    audit,
    staged,
)


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions taking ``(spark, data_dir, ...)``: jobs, streams, then queries."""
    return {
        name: function
        for module in (*_JOB_MODULES, live_tables, *_QUERY_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def sql_definitions() -> dict[str, str]:
    """Return DuckDB SQL over the raw tables for each result that SQL can express exactly.

    The files live in a ``sql`` directory next to the code they describe. A ``{name}`` placeholder
    expands to the named query as a subquery. The queries serve as documentation and as reference
    implementations in the tests.
    """
    templates = {
        file.name.removesuffix(".sql"): file.read_text()
        for package in ("plans", "jobs", "streaming")
        for file in (files(f"stockwright.{package}") / "sql").iterdir()
    }

    def expand_template(name: str) -> str:
        return re.sub(
            r"\{(\w+)\}",
            lambda match: f"(\n{expand_template(match[1])})",
            templates[name],
        )

    return {name: expand_template(name) for name in sorted(templates)}
