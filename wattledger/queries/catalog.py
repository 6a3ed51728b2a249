"""Registry of all queries, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattledger.queries import (
    attribution,
    audits,
    calculation,
    collection,
    estimates,
    inventory,
    learning,
    reports,
    sites,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    calculation,
    collection,
    attribution,
    sites,
    reports,
    audits,
    inventory,
    estimates,
    learning,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
