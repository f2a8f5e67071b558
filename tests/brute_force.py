"""Brute-force reference implementations for jobs whose results cannot be expressed in SQL."""

import re
from datetime import date, datetime

from smeltery.schemas import BIGINT, BRONZE, DATE, INT, TEXT
from tests.support import read_dataset_rows

REJECT_REASONS = ["field_count", "bad_integer", "bad_date", "too_long"]


def normalize_key(key):
    return key.rstrip(" ").upper() if isinstance(key, str) else key


def parse_field(text: str, kind) -> tuple[object, str | None]:
    """Parse a field and return its value and rejection reason (``None`` if valid)."""
    if text == "":
        return None, None
    if kind == TEXT:
        return text, "too_long" if len(text) > 50 else None
    if kind in (INT, BIGINT):
        limit = 2**31 if kind == INT else 2**63
        if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit:
            return int(text), None
        return None, "bad_integer"
    if not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII):
        return None, "bad_date"
    try:
        if kind == DATE:
            return date.fromisoformat(text), None
        return datetime(*map(int, re.findall(r"\d+", text))), None
    except ValueError:
        return None, "bad_date"


def parse_feeds(data_dir: str) -> tuple[dict[str, list[tuple]], list[tuple]]:
    """Parse a dataset's feed lines and return the typed rows per feed and the rejected lines."""
    tables = {feed: [] for feed in BRONZE}
    rejected = []
    for file_name, line_no, feed, line in read_dataset_rows(data_dir, "feed_lines"):
        text = line.removesuffix("\r")
        if feed not in BRONZE or line_no == 1 or not text:
            continue
        fields = text.split(",")
        data_types = [column.dataType for column in BRONZE[feed]]
        values, errors = zip(*map(parse_field, fields, data_types))
        if len(fields) != len(data_types):
            errors = ["field_count"]
        if reason := next(
            (reason for reason in REJECT_REASONS if reason in errors), None
        ):
            rejected.append((file_name, line_no, feed, line, reason))
        else:
            tables[feed].append(values)
    return tables, rejected


def merge_batches(
    target: list[tuple], staged: list[tuple], num_columns: int
) -> list[tuple]:
    """Upsert the first ``num_columns`` columns batch by batch, keyed on the first column.

    A batch is skipped if more than one of its rows matches the same target key.
    """
    for batch_no in sorted({row[-1] for row in staged}):
        batch = [row[:num_columns] for row in staged if row[-1] == batch_no]
        target_keys = {normalize_key(row[0]) for row in target} - {None}
        matched_rows = [row for row in batch if normalize_key(row[0]) in target_keys]
        updates = {normalize_key(row[0]): row[1:] for row in matched_rows}
        if len(updates) == len(matched_rows):
            target = [
                (row[0], *updates.get(normalize_key(row[0]), row[1:])) for row in target
            ]
            target += [row for row in batch if normalize_key(row[0]) not in target_keys]
    return target


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        current = [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous[column] + (source_char != target_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[column] + 1)
            )
        previous = current
    return previous[-1]


def find_connected_components(edges: list[tuple]) -> dict[object, set]:
    """Map each node to its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components
