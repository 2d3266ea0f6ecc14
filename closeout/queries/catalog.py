"""Query registry for tools that look up a query by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closeout.queries import (
    audits,
    closures,
    cycles,
    migrations,
    profiles,
    reviews,
    samples,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        closures,
        cycles,
        reviews,
        profiles,
        audits,
        migrations,
        samples,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
