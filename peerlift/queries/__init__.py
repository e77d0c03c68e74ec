"""Named queries over a folder of input tables.

Each query takes a SparkSession, the input folder and an optional `RunConfig`, and returns a DataFrame. If a
query has a plain SQL equivalent, it is defined after the function as the constant `<NAME>_SQL`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from peerlift.queries import (
    attribution,
    attribution_steps,
    extracts,
    feature_steps,
    features,
    lift,
    models,
    quality,
    segments,
    table_steps,
)

MODULES = (
    attribution,
    extracts,
    features,
    segments,
    lift,
    quality,
    models,
    table_steps,
    feature_steps,
    attribution_steps,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by name. These are the public functions defined in `MODULES`."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
