"""Data profiling for the feeds: column statistics, hot keys and join key overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    theta_intersection_agg,
    theta_sketch_estimate,
    when,
)

from smeltery.functions.text import normalize_key
from smeltery.operators.columns import add_label_columns, union_all
from smeltery.operators.joins import normalize_join_key
from smeltery.operators.sketches import find_frequent_values, set_sketch, summarize
from smeltery.plans.cleansing import read_silver
from smeltery.quality.lookups import LOOKUPS, get_lookup_sources
from smeltery.schemas import SALES, DEFAULT_TEXT_WIDTH, text_columns
from smeltery.sources.dataset import Layer, read_bronze, read_table

# Minimum estimated share of all lines for a key to be reported as hot. The sketch's error is well
# within the margin, so no key with at least 1% is missed and none below 0.5% is reported.
HOT_KEY_MIN_SHARE = 0.0075


def profile_table(df: DataFrame, width: int = DEFAULT_TEXT_WIDTH) -> DataFrame:
    """Return one row per column with null and exact distinct counts, plus string length metrics.

    All columns are counted in one scan, and lengths are measured once per distinct value.
    """
    # Add a zero-count placeholder row per column so that an empty table is still profiled.
    positions = df.sparkSession.range(len(df.columns), numPartitions=1)
    placeholders = positions.selectExpr("int(id) AS position", "0L AS rows")
    column_name = lit(df.columns)[col("position")]
    is_text = column_name.isin(text_columns(df.schema))
    text_metrics = {
        "blank_count": expr("sum(if(trim(text) = '', rows, 0))"),
        "too_long_count": expr(f"sum(if(length(text) > {width}, rows, 0))"),
        "max_length": expr("coalesce(max(length(text)), 0)"),
    }
    return (
        union_all([_value_counts(df), placeholders])
        .groupBy("position")
        .agg(
            column_name.alias("column_name"),
            F.sum("rows").alias("row_count"),
            expr("sum(if(number IS NULL AND text IS NULL, rows, 0))").alias(
                "null_count"
            ),
            expr("count(number) + count(text)").alias("distinct_count"),
            *(
                when(is_text, metric).alias(name)
                for name, metric in text_metrics.items()
            ),
        )
        .drop("position")
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count ``rows`` per column ``position`` and value (``number`` for integers, else ``text``)."""
    stack_args = [
        (
            f"{position}, bigint(`{name}`), string(NULL)"
            if dtype in ("int", "bigint")
            else f"{position}, bigint(NULL), string(`{name}`)"
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    return (
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, number, text)"
        )
        .groupBy("position", "number", "text")
        .agg(count("*").alias("rows"))
    )


def profile_layer(layer: Layer) -> DataFrame:
    """Run :func:`profile_table` on every table and label the results with ``table_name``."""
    return union_all(
        add_label_columns(profile_table(df), table_name=name)
        for name, df in layer.items()
    )


def estimate_hot_keys(raw_sales: DataFrame) -> DataFrame:
    """Estimate the hot customer and product keys in sales using frequent-item sketches."""
    keys = raw_sales.select(
        "sls_cust_id", normalize_key("sls_prd_key").alias("sls_prd_key")
    )
    return find_frequent_values(keys, HOT_KEY_MIN_SHARE).toDF(
        "column_name", "key_value", "line_count"
    )


def estimate_key_overlap(silver: Layer) -> DataFrame:
    """Estimate the left, right and shared distinct key counts for each star schema lookup.

    Each table is scanned once to build theta sketches, which are intersected to avoid a join.
    """
    sketches = union_all(
        _build_key_sketches(name, df) for name, df in get_lookup_sources(silver).items()
    )
    return sketches.groupBy("lookup_name").agg(
        expr("max(theta_sketch_estimate(keys)) FILTER (WHERE is_left)").alias(
            "left_keys"
        ),
        expr("max(theta_sketch_estimate(keys)) FILTER (WHERE NOT is_left)").alias(
            "right_keys"
        ),
        theta_sketch_estimate(theta_intersection_agg("keys")).alias("shared_keys"),
    )


def _build_key_sketches(table: str, df: DataFrame) -> DataFrame:
    """Return one row per lookup side that uses ``table``, with a sketch of its ``keys``."""
    sketches, join_sides = {}, []
    for name, lookup in LOOKUPS.items():
        for is_left, (source, key) in ((True, lookup.using), (False, lookup.found_in)):
            if source == table:
                sketches[key] = set_sketch(normalize_join_key(df, key))
                join_sides.append(
                    struct(lit(name), lit(is_left), col(key).alias("keys"))
                )
    sketches_by_side = summarize(df, [], **sketches).select(inline(array(join_sides)))
    return sketches_by_side.toDF("lookup_name", "is_left", "keys")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct, blank and overlong values in every bronze column of a dataset."""
    return profile_layer(read_bronze(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers and products with about 1% or more of a dataset's sales lines."""
    return estimate_hot_keys(read_table(spark, data_dir, SALES))


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate join key overlap for a dataset's five lookups without building the gold layer."""
    return estimate_key_overlap(read_silver(spark, data_dir))
