"""Plan discovery and lookup by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from wardline import plans

Plan = Callable[..., DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in each subpackage's ``queries`` module, keyed by name."""
    packages = (
        module_info.name
        for module_info in iter_modules(plans.__path__)
        if module_info.ispkg
    )
    return {
        name: function
        for module in (
            import_module(f"{plans.__name__}.{package}.queries") for package in packages
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_plan(name: str) -> Plan:
    """Return the plan with the given name, or raise ``ValueError`` if it does not exist."""
    plan = all_plans().get(name)
    if not plan:
        raise ValueError(f"there is no plan named {name!r}")
    return plan
