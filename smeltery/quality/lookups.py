"""Detect join fan-out and near-miss join keys in the star schema's lookups."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, count_if, expr, isnotnull, lit

from smeltery.functions.text import alphanumeric_key, normalize_key
from smeltery.operators.columns import filter_computed, add_label_columns, union_all
from smeltery.operators.joins import skew_join, semi_join
from smeltery.operators.versions import filter_current_versions
from smeltery.plans.cleansing import ERP_ID_PREFIX, read_silver
from smeltery.plans.gold import Star
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smeltery.sources.dataset import Layer
from smeltery.sources.scratch import materialize


class Lookup(NamedTuple):
    """A foreign key from ``using`` to ``found_in``, each a silver ``(table, column)`` pair."""

    using: tuple[str, str]
    found_in: tuple[str, str]


TEXT_LOOKUPS = {
    "demographics": Lookup((CUSTOMERS, "cst_key"), (DEMOGRAPHICS, "cid")),
    "locations": Lookup((CUSTOMERS, "cst_key"), (LOCATIONS, "cid")),
    "categories": Lookup((PRODUCTS, "cat_id"), (CATEGORIES, "id")),
    "products": Lookup((SALES, "sls_prd_key"), (PRODUCTS, "prd_key")),
}
LOOKUPS = TEXT_LOOKUPS | {
    "customers": Lookup((SALES, "sls_cust_id"), (CUSTOMERS, "cst_id"))
}


def get_lookup_sources(silver: Layer) -> Layer:
    """Return the silver tables as used in lookups, with products filtered to current versions."""
    return silver | {PRODUCTS: filter_current_versions(silver[PRODUCTS], "prd_end_dt")}


def count_keys(join_sides: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Count ``lookup_rows`` and ``using_rows`` per ``lookup_name`` and normalized ``lookup_key``.

    ``join_sides`` maps each lookup name to two single-column DataFrames: the join keys of the
    referencing table and those of the lookup table.
    """
    keys = union_all(
        add_label_columns(df.toDF("key"), lookup_name=name, is_using=is_referencing)
        for name, (foreign_keys, lookup_keys) in join_sides.items()
        for df, is_referencing in ((foreign_keys, True), (lookup_keys, False))
    )
    return (
        keys.filter("key IS NOT NULL")
        .groupBy("lookup_name", normalize_key("key").alias("lookup_key"))
        .agg(
            expr("count_if(NOT is_using)").alias("lookup_rows"),
            count_if("is_using").alias("using_rows"),
        )
    )


def _select_key_columns(silver: Layer) -> dict[str, tuple[DataFrame, DataFrame]]:
    tables = get_lookup_sources(silver)
    return {
        name: tuple(tables[table].select(key) for table, key in lookup)
        for name, lookup in TEXT_LOOKUPS.items()
    }


def compute_join_fanout(star: Star) -> DataFrame:
    """Return duplicate lookup keys and the ``extra_rows`` that each adds to the star schema.

    Surrogate keys are assigned after the joins, so their uniqueness checks cannot detect fan-out.
    Sales join to the final product dimension, which includes any fan-out from duplicate categories.
    """
    product_keys = star.silver[SALES].select("sls_prd_key"), star.products.select(
        "product_number"
    )
    return (
        count_keys(_select_key_columns(star.silver) | {"products": product_keys})
        .filter("lookup_rows > 1")
        .withColumn("extra_rows", expr("using_rows * (lookup_rows - 1)"))
    )


def find_key_repairs(silver: Layer) -> DataFrame:
    """Find join keys that fail to match only because of whitespace, punctuation or the ERP prefix.

    For each key, report the ``using_rows`` that would match after a fix at the source, the number
    of ``candidates`` in the lookup table, and the lowest candidate as ``suggested_key``.
    """
    counts = materialize(count_keys(_select_key_columns(silver)))
    match_key = concat(
        "lookup_name", lit(":"), alphanumeric_key("lookup_key", ERP_ID_PREFIX)
    )
    keys = counts.withColumn("likeness", match_key)
    unmatched = keys.filter("lookup_rows = 0").transform(
        filter_computed, isnotnull("likeness")
    )
    candidates = (
        semi_join(keys.filter("lookup_rows > 0"), unmatched, "likeness")
        .groupBy("likeness")
        .agg(F.min("lookup_key").alias("suggested_key"), count("*").alias("candidates"))
    )
    return skew_join(
        unmatched, materialize(candidates), "likeness", "likeness", "inner"
    ).select("lookup_name", "lookup_key", "using_rows", "suggested_key", "candidates")


def lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate lookup keys that cause join fan-out in a dataset's star schema."""
    return compute_join_fanout(Star.of_dataset(spark, data_dir))


def suggest_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for a dataset's join keys that fail to match only due to formatting."""
    return find_key_repairs(read_silver(spark, data_dir))
