"""Column expressions for cleansing text, dates and amounts. All of them run inside the JVM."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def number_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build a constant array, sent to the JVM as one JSON literal instead of element by element."""
    return from_json(lit(json.dumps(list(numbers))), f"array<{element_type}>")
