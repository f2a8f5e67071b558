"""Extract fields from source lines by header name instead of by position.

This tolerates schema drift: a source can reorder, add or drop columns, or switch to semicolons,
without values ending up in the wrong column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    ltrim,
    size,
    split,
    transform,
    trim,
    when,
)

from smeltery.functions.text import blank_to_null
from smeltery.operators.checks import any_of
from smeltery.operators.joins import skew_join
from smeltery.sources.lines import is_data_line, line_text
from smeltery.sources.scratch import materialize


def extract_fields_by_name(
    lines_df: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Extract ``field_names`` as strings from each numbered data line and add an ``is_bound`` flag.

    Header matching ignores case and surrounding spaces, and uses the first of any duplicate names.
    A field that is empty or missing from the header is null. ``is_bound`` is true if the line has
    as many fields as its header and at least one requested field is non-null.
    """
    header = ltrim(line_text(), lit("\N{BYTE ORDER MARK}"))
    separator = when(header.contains(";") & ~header.contains(","), ";").otherwise(",")
    header_names = transform(split(header, separator), lambda name: lower(trim(name)))
    headers_df = lines_df.filter("line_no = 1").select(
        "file_name",
        separator.alias("separator"),
        size(header_names).alias("field_count"),
        array(
            [array_position(header_names, name).cast("int") - 1 for name in field_names]
        ).alias("places"),
    )
    fields = explode(array(split(line_text(), col("separator"))))
    data_df = skew_join(
        lines_df.filter(is_data_line()),
        materialize(headers_df),
        "file_name",
        "file_name",
    )
    field_cols = {
        name: blank_to_null(get("fields", get("places", index)))
        for index, name in enumerate(field_names)
    }
    matches_header = size("fields").eqNullSafe(col("field_count")) & any_of(
        map(isnotnull, field_names)
    )
    parsed_df = data_df.withColumn("fields", fields).withColumns(field_cols)
    return parsed_df.select(
        *lines_df.columns, *field_names, matches_header.alias("is_bound")
    )
