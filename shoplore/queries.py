"""Discovery of the built-in queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplore.plans.customers import queries as customers
from shoplore.plans.engagement import queries as engagement
from shoplore.plans.ingest import queries as ingest
from shoplore.plans.recommendations import queries as recommendations
from shoplore.plans.refresh import queries as refresh
from shoplore.plans.sales import queries as sales
from shoplore.plans.tracking import queries as tracking
from shoplore.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public `(spark, data_dir)` functions of the `queries` modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            refresh,
            customers,
            sales,
            engagement,
            recommendations,
            tracking,
            streaming,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _has_query_signature(function)
    }


def _has_query_signature(function: Callable) -> bool:
    argspec = inspect.getfullargspec(function)
    return argspec.args == ["spark", "data_dir"] and argspec.varargs is None
