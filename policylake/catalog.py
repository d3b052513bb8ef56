"""Discovery of the jobs that run on a data directory, and of their reference SQL queries."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent
_JOB_PACKAGES = ("policylake.plans", "policylake.streaming", "policylake.models")


def jobs() -> dict[str, Job]:
    """Return every ``run_<name>(spark, data_dir)`` function in the library, keyed by job name."""
    jobs_by_name = {}
    for package in map(import_module, _JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("run_"):
                    jobs_by_name[name.removeprefix("run_")] = function
    return dict(sorted(jobs_by_name.items()))


def load_sql_statement(name: str) -> str:
    """Load the DuckDB SQL in ``<name>.sql``, recursively expanding ``{{other}}`` file includes.

    The query references tables by their own names and assumes a UTC time zone.
    """
    (path,) = _ROOT.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_sql_statement(match[1]), template
    )


def load_sql_statements() -> dict[str, str]:
    """Load the reference query for each job whose full result can be expressed in SQL."""
    sql_names = {path.stem for path in _ROOT.rglob("*.sql")}
    return {name: load_sql_statement(name) for name in jobs() if name in sql_names}
