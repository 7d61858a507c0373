"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.plans import (
    archive,
    audits,
    indicators,
    jobs,
    messages,
    models,
    rankings,
    streams,
    windows,
)

MODULES = (
    jobs,
    messages,
    audits,
    windows,
    rankings,
    streams,
    archive,
    indicators,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
