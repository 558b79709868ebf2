"""Job discovery and lookup by name."""

import importlib
import pkgutil

from tillsight import plans, streaming
from tillsight.job import Job


def all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    getattr(member, "is_job", False)
                    and member.__module__ == module_info.name
                ):
                    jobs[name] = member
    return jobs
