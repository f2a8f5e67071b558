"""Validate feed file lines and parse them into typed rows.

Fields are split at every comma and mapped to columns by position. Quotes and spaces are ordinary
characters, an empty field is null, and one trailing carriage return is ignored.

Each type has a regex that matches exactly its valid representations. A single match therefore
validates the whole line, and casting the fields of a valid line cannot fail.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, get, split, when
from pyspark.sql.types import DataType, StructType

from smeltery.functions.text import blank_to_null
from smeltery.schemas import BIGINT, DATE, INT, TEXT, DEFAULT_TEXT_WIDTH, TIMESTAMP

_LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_MONTH_DAY_PATTERN = (
    r"(?!02-29|02-30|0[2469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_DATE_PATTERN = (
    rf"(?!0000)(?:\d{{4}}-{_MONTH_DAY_PATTERN}|(?:{_LEAP_YEAR_PATTERN})-02-29)"
)
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Reject reasons in evaluation order, mapped to the data types that each one checks.
REJECT_REASONS = {
    "field_count": (),
    "bad_integer": (INT, BIGINT),
    "bad_date": (DATE, TIMESTAMP),
    "too_long": (TEXT,),
}


def line_text() -> Column:
    """Return the ``line`` column without its trailing carriage return."""
    return expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")


def is_data_line() -> Column:
    """Return a predicate that excludes headers and empty lines. Requires a ``line_no`` column."""
    return (col("line_no") != 1) & ~col("line").isin("", "\r")


@dataclass(frozen=True)
class LineFormat:
    """Validator and parser for a ``line`` column containing the fields of ``schema``.

    ``width`` is the maximum length of a text field in characters, or None for no limit.
    """

    schema: StructType
    width: int | None = DEFAULT_TEXT_WIDTH

    def fits(self) -> Column:
        """Return a predicate that is true for valid lines."""
        return self._matches([column.dataType for column in self.schema])

    def reason(self) -> Column:
        """Return the first of ``REJECT_REASONS`` that applies, or null if the line is valid."""
        failures = [
            when(~self._matches(types), reason)
            for reason, types in REJECT_REASONS.items()
        ]
        return coalesce(*failures)

    def rows(self, lines_df: DataFrame) -> DataFrame:
        """Parse each valid line in ``lines_df`` into a typed row."""
        # Exploding a single element stops the optimizer from repeating the split for every field.
        fields = explode(array(split(line_text(), ","))).alias("fields")
        typed_cols = [
            blank_to_null(get("fields", index)).cast(column.dataType).alias(column.name)
            for index, column in enumerate(self.schema)
        ]
        return lines_df.filter(self.fits()).select(fields).select(typed_cols)

    def _matches(self, checked_types: Collection[DataType]) -> Column:
        """Return a predicate that validates the field count and all fields of ``checked_types``."""
        patterns = [
            (
                self._spelling(column.dataType)
                if column.dataType in checked_types
                else "[^,]*"
            )
            for column in self.schema
        ]
        # Atomic groups prevent backtracking into earlier fields when a later field fails to match.
        prefix = "".join(f"(?>{pattern},)" for pattern in patterns[:-1])
        return col("line").rlike(rf"\A{prefix}{patterns[-1]}\r?\z")

    def _spelling(self, data_type: DataType) -> str:
        if data_type == TEXT:
            return "[^,]*" if self.width is None else f"[^,]{{0,{self.width}}}"
        patterns = {
            INT: _integer_pattern(32),
            BIGINT: _integer_pattern(64),
            DATE: _DATE_PATTERN,
            TIMESTAMP: f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
        }
        return f"(?:{patterns[data_type]}|)"


def _integer_pattern(bits: int) -> str:
    """Build a regex for signed integers of the given bit width, allowing leading zeros.

    A number is in range if it has fewer digits than the maximum, equals it, or has a lower digit at
    the first position where the two differ. The minimum has no positive counterpart, so it is
    matched separately.
    """
    abs_min = 2 ** (bits - 1)
    max_str = str(abs_min - 1)
    last_index = len(max_str) - 1
    shorter_pattern = rf"\d{{1,{last_index}}}+"
    below_max_patterns = [
        rf"{max_str[:index]}[0-{int(digit) - 1}]\d{{{last_index - index}}}"
        for index, digit in enumerate(max_str)
        if digit != "0"
    ]
    return f"-?0*(?:{'|'.join([shorter_pattern, *below_max_patterns, max_str])})|-0*{abs_min}"
