"""Registry of plans by name: every public function in this package that takes (spark, data_dir)."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from quayside import plans

Plan = Callable[[SparkSession, str], DataFrame]


def _discover_plans() -> Iterator[Plan]:
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_public = inspect.isfunction(member) and not name.startswith("_")
            if is_public and list(inspect.signature(member).parameters) == [
                "spark",
                "data_dir",
            ]:
                yield member


PLANS = {plan.__name__: plan for plan in _discover_plans()}


def get_plan_description(name: str) -> str:
    """Return the one-line description of a plan."""
    return inspect.getdoc(PLANS[name]).partition("\n")[0]


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB query equivalent to a plan, or None if it has none."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
