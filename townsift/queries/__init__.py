"""Entry points that expose each job as a function of ``(spark, data_dir)``, where ``data_dir`` holds the input tables.

These functions only wire tables to jobs. Output is written to a new directory under the session's
checkpoint directory; call the job directly to choose the location. Independent DuckDB reference SQL
is kept alongside the functions, and the tests compare the results of the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "files",
    "spend",
    "searches",
    "crawl",
    "postings",
    "streams",
    "learning",
    "steps",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in module order."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
