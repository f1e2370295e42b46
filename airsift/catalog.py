"""Job discovery. A job is a public function whose only required parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("airsift.plans", "airsift.streaming", "airsift.reports", "airsift.models")


def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    registry = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).items()
            registry |= {
                name: member
                for name, member in members
                if _has_job_signature(member) and member.__module__ == module_info.name
            }
    return registry


def _has_job_signature(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
