"""Key and code cleansing expressions. "Space" always means U+0020; other whitespace is kept."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nullif,
    regexp_replace,
    rtrim,
    substr,
    substring,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

from smeltery.functions import ColumnOrName, as_column

UNKNOWN = "N/A"


def normalize_key(column: ColumnOrName) -> Column:
    """Normalize a string key for comparison by uppercasing it and trimming trailing spaces.

    Unlike a collation, normalizing the key still allows hash joins and hash aggregation.
    """
    return upper(rtrim(column))


def alphanumeric_key(column: ColumnOrName, prefix: str = "") -> Column:
    """Return a key's uppercased letters and digits without any ``prefix``, or null if none remain.

    This is far looser than :func:`normalize_key` and matches keys that are formatted differently.
    """
    cleaned = regexp_replace(upper(column), r"[^\p{L}\p{N}]", "")
    if prefix:
        cleaned = regexp_replace(cleaned, f"^(?:{re.escape(prefix.upper())})++", "")
    return blank_to_null(cleaned)


def decode(
    column: ColumnOrName,
    labels: Mapping[str, str],
    default: str = UNKNOWN,
    passthrough: bool = False,
) -> Column:
    """Map a code to its label, ignoring case and leading or trailing spaces.

    Blank and null codes map to ``default``. So do unmapped codes, unless ``passthrough`` is set,
    in which case they are returned trimmed.
    """
    code = trim(column)
    entries = [
        lit(text) for key, label in labels.items() for text in (key.upper(), label)
    ]
    candidates = [try_element_at(create_map(*entries), upper(code))]
    if passthrough:
        candidates.append(blank_to_null(code))
    return coalesce(*candidates, lit(default))


def blank_to_null(column: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(column), lit(""))


def key_part(
    column: ColumnOrName,
    start: int,
    length: int | None = None,
    replace: tuple[str, str] | None = None,
) -> Column:
    """Extract a substring of a composite key (1-based), with an optional string replacement."""
    part = substr(column, lit(start), None if length is None else lit(length))
    return part if replace is None else F.replace(part, *map(lit, replace))


def strip_prefix(column: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix``, ignoring case."""
    has_prefix = upper(substring(column, 1, len(prefix))) == prefix.upper()
    return when(has_prefix, key_part(column, len(prefix) + 1)).otherwise(
        as_column(column)
    )


def remove_chars(column: ColumnOrName, chars: str) -> Column:
    """Remove all occurrences of the characters in ``chars``."""
    return translate(column, chars, "")


def coalesce_known(
    primary: ColumnOrName, fallback: ColumnOrName, unknown: str = UNKNOWN
) -> Column:
    """Return ``primary`` unless it is null or ``unknown``, then ``fallback``, then ``unknown``."""
    return coalesce(nullif(as_column(primary), lit(unknown)), fallback, lit(unknown))


def has_outer_space(column: ColumnOrName) -> Column:
    """Check whether the value has a leading or trailing space."""
    return as_column(column) != trim(column)
