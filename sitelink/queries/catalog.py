"""Registry of all queries by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sitelink.queries import (
    builds,
    changes,
    checks,
    compliance,
    duplicates,
    ingestion,
    learning,
    marts,
    matching,
    staging,
    streams,
)

MODULES = (
    ingestion,
    staging,
    matching,
    marts,
    compliance,
    duplicates,
    checks,
    builds,
    changes,
    streams,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
