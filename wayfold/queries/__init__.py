"""Predefined queries over a folder of input tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Queries that
persist data write it to ``output``, or to a new folder under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wayfold.queries import (
    addresses,
    jobs,
    maps,
    models,
    points,
    recordings,
    reports,
    streams,
    tracks,
    trips,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (
        recordings,
        points,
        trips,
        addresses,
        jobs,
        reports,
        tracks,
        maps,
        streams,
        models,
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
