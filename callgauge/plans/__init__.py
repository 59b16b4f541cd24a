"""Built-in jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. If a result can be expressed in plain SQL, a DuckDB reference query with
the same name is stored next to the job, and the tests compare the job's output against it.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    modules = [
        import_module(f"{__name__}.{package.name}.jobs")
        for package in iter_modules(__path__)
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for ``job``, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
