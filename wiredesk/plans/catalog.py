"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wiredesk.plans import (
    audits,
    companies,
    gateway,
    lakehouse,
    live_counts,
    models,
    profile,
    sentiment,
    stories,
    topic,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    gateway,
    topic,
    lakehouse,
    live_counts,
    profile,
    sentiment,
    companies,
    stories,
    audits,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by name and in module order."""
    return {
        name: member
        for module in (*_PLAN_MODULES, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
