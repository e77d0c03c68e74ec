"""General helpers for building column expressions."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, zeroifnull

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, keeping query plans small regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def total(column: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zeroifnull(F.sum(column))
