"""Discovery and lookup of the library's queries and streaming jobs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tagtide.streaming.job import StreamJob

_PACKAGES = ("tagtide.streaming", "tagtide.plans", "tagtide.learning")


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query packages' public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return the streaming job classes, keyed by the name of the query that runs each over a stored table."""
    job_classes = (
        member
        for _, member in _iter_public_members()
        if inspect.isclass(member) and issubclass(member, StreamJob)
    )
    return {
        job_class.name: job_class
        for job_class in job_classes
        if "name" in vars(job_class)
    }


def get_query_summary(query: Callable) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).partition("\n")[0].replace("``", "")


def _iter_public_members() -> Iterator[tuple[str, object]]:
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and getattr(member, "__module__", None) == module_info.name
                ):
                    yield name, member
