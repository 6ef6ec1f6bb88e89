"""Discovery of the built-in queries exposed by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from pacelake.models import queries as models
from pacelake.plans.dashboard import queries as dashboard
from pacelake.plans.features import queries as features
from pacelake.plans.history import queries as history
from pacelake.plans.posts import queries as posts
from pacelake.plans.timing import queries as timing
from pacelake.plans.weather import queries as weather
from pacelake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_queries() -> dict[str, Query]:
    """Find all public functions in the ``queries`` modules that are annotated to return a DataFrame."""
    return {
        name: function
        for module in (
            history,
            timing,
            features,
            models,
            posts,
            weather,
            dashboard,
            streaming,
        )
        for name, function in get_public_functions(module).items()
        if inspect.signature(function).return_annotation is DataFrame
    }


def get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
