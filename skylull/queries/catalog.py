"""Registry of queries and their SQL equivalents, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from skylull.queries import (
    delays,
    estimates,
    feeds,
    files,
    networks,
    operations,
    recovery,
    streams,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    traffic,
    delays,
    files,
    feeds,
    recovery,
    operations,
    networks,
    estimates,
    streams,
)


def get_topic_queries(topic: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a topic module, in definition order."""
    return {
        name: member
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }


def get_all_statements() -> dict[str, str]:
    """Return DuckDB statements by query name, read from constants with that name in uppercase."""
    statements = {}
    for topic in TOPICS:
        if find_spec(f"{topic.__name__}_sql"):
            constants = vars(import_module(f"{topic.__name__}_sql"))
            for name in get_topic_queries(topic):
                if name.upper() in constants:
                    statements[name] = constants[name.upper()]
    return statements
