"""Ready-to-run jobs. Each is a function `job(spark, data_dir, **options) -> DataFrame`.

`data_dir` contains the input tables (see `sources.tables`). Jobs that write output take
`output_dir`, which defaults to a new folder under `spark.checkpoint.dir`, and return the rows
read back from it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs in this package and return them keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs
