"""Discovery of jobs that run on a directory of Parquet tables, used by the CLI and the tests."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stormledger import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = (plans, streaming)


def discover_jobs() -> dict[str, Job]:
    """Find all public functions that require only `spark` and `data_dir` and return a DataFrame, keyed by name."""
    jobs = {}
    for package in PACKAGES:
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs.update(
                inspect.getmembers(importlib.import_module(module.name), _is_job)
            )
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
