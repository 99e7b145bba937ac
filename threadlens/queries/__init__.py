"""Predefined queries over a site's data. Each takes a SparkSession and a folder of input tables.

Queries that write tables use a new folder under ``spark.checkpoint.dir``; call the underlying job
directly to choose the folder. Queries that can be expressed in plain SQL have a DuckDB reference
query alongside them. It is written for clarity, not for scale, and the tests compare the results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return this package's queries by name: the functions that take ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
        for name, member in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
