"""Tests for the line validation regexes, using Python's own parsing as the reference."""

from itertools import product

import pytest

from smeltery.schemas import BIGINT, BRONZE, DATE, INT, SALES, TEXT, TIMESTAMP, columns
from smeltery.sources.lines import LineFormat
from tests.brute_force import parse_field
from tests.support import to_multiset, make_df, collect_rows


def generate_integer_boundary_cases(bits: int) -> list[str]:
    """Return single-digit variants of the limit, with signs and padding, plus malformed values."""
    limit = str(2 ** (bits - 1))
    limit_variants = [
        f"{limit[:position]}{digit}{limit[position + 1 :]}"
        for position, digit in product(range(len(limit)), range(10))
    ]
    numbers = [
        *limit_variants,
        limit[1:],
        f"{limit}0",
        "9" * (len(limit) - 1),
        "0",
        "7",
    ]
    formatted_numbers = map("".join, product(["", "-"], ["", "0", "0" * 30], numbers))
    return [
        *formatted_numbers,
        "",
        "-",
        "+1",
        " 1",
        "1 ",
        "1.0",
        "1e3",
        "٣",
        "--1",
        "1\n",
    ]


YEARS = [
    "0000",
    "0001",
    "0004",
    "0400",
    "1582",
    "1900",
    "2000",
    "2023",
    "2024",
    "9999",
    "999",
]
TIMES = [
    "",
    " 00:00:00",
    " 23:59:59",
    " 24:00:00",
    " 12:60:00",
    " 12:00:60",
    " 1:00:00",
    " ",
    "T",
]

# The invalid values are synthetic test data.
FIELD_CASES = {
    INT: generate_integer_boundary_cases(32),
    BIGINT: generate_integer_boundary_cases(64),
    DATE: [
        *(
            f"{year}-{month:02}-{day:02}"
            for year, month, day in product(YEARS, *[range(33)] * 2)
        ),
        *(f"{year:04}-02-29" for year in range(10_000)),
    ],
    TIMESTAMP: list(
        map("".join, product(["2024-02-29", "2023-02-29", "0001-01-01", ""], TIMES))
    ),
    TEXT: [
        "",
        " ",
        '"',
        "\r",
        "a\nb",
        "🚲" * 50,
        "🚲" * 51,
        "x" * 49 + "\r",
        "x" * 50 + "\r",
    ],
}


@pytest.mark.parametrize(
    "layout", ["{},1", "1,{}\r"], ids=["first field", "last field"]
)
@pytest.mark.parametrize("kind", FIELD_CASES, ids=str)
def test_field_validation_matches_reference_parser(spark, kind, layout):
    is_first = layout.startswith("{")
    schema = (
        columns(value=kind, other=INT) if is_first else columns(other=INT, value=kind)
    )
    expected = {
        layout.format(field): parse_field(field, kind) for field in FIELD_CASES[kind]
    }
    lines_df = make_df(spark, zip(expected), "line string")
    line_format = LineFormat(schema)

    reject_reasons = dict(collect_rows(lines_df.select("line", line_format.reason())))
    assert reject_reasons == {line: reason for line, (_, reason) in expected.items()}
    parsed_df = line_format.rows(lines_df).select("value")
    assert to_multiset(parsed_df) == to_multiset(
        (value,) for value, reason in expected.values() if reason is None
    )


def test_invalid_field_after_padded_numbers_avoids_catastrophic_backtracking(spark):
    lines_df = make_df(spark, [("A,B," + f"{'0' * 5000}1," * 6 + "x",)], "line string")
    assert collect_rows(lines_df.select(LineFormat(BRONZE[SALES]).reason())) == [
        ("bad_integer",)
    ]
