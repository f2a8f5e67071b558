"""Tests that customers join both ERP tables in one shuffle and hot keys do not cause skew."""

from collections.abc import Callable
from datetime import date, timedelta
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, spark_partition_id

from smeltery.identity.duplicates import similar_customers
from smeltery.operators import joins
from smeltery.plans import gold
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from tests.support import (
    assert_matches,
    to_multiset,
    query_expected,
    collect_rows,
    override_spark_conf,
    write_dataset,
)


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of shuffle records it writes."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for info in jobs for stage_id in info.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in stage_ids
    )


def make_customer_tables(
    customer_keys: list, demographic_keys: list, location_keys: list
) -> dict[str, list[tuple]]:
    """Build the three customer tables, each with one synthetic row per given key."""
    return {
        CUSTOMERS: [
            (n, key, "Ann", "Lee", "S", None, None)
            for n, key in enumerate(customer_keys)
        ],
        DEMOGRAPHICS: [
            (key, date(1970, 1, 1) + timedelta(n), "F")
            for n, key in enumerate(demographic_keys)
        ],
        LOCATIONS: [(key, "DE") for key in location_keys],
    }


def test_similar_customers_shuffles_once_by_id_and_once_by_join_key(spark, tmp_path):
    keys = [f"KU{n}" for n in range(2000)]
    data_dir = write_dataset(
        tmp_path, **make_customer_tables([*keys, "ku7 "], keys, keys)
    )

    def run_search() -> None:
        assert to_multiset(similar_customers(spark, data_dir)) == to_multiset(
            [(7, 2000, 0)]
        )

    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_rows = count_shuffled_rows(spark, run_search)
    # Two shuffles of the customers, one of each ERP table, and two to count and group the blocks.
    assert shuffled_rows == pytest.approx(6 * len(keys), rel=0.01)


@pytest.mark.parametrize("small_lookup", [None, "bdate", "cntry"])
@pytest.mark.parametrize("hot_in", [(0,), (1,), (2,), (0, 1, 2)])
def test_dim_customers_handles_hot_duplicate_and_missing_keys(
    spark, tmp_path, at_scale, monkeypatch, hot_in, small_lookup
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 12)
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: small_lookup in df.columns)
    common = ["KU1", "ku1 ", "KU2", "KU2", None, None]
    table_keys = [
        [*common, "KU3", "KU4", *["KU5"] * 12],
        [*common, "KU3"],
        [*common, "KU4", "KU6"],
    ]
    for table_index in hot_in:
        table_keys[table_index] += ["KU1"] * 12
    data_dir = write_dataset(tmp_path, **make_customer_tables(*table_keys))
    assert_matches(
        gold.dim_customers(spark, data_dir), query_expected(data_dir, "dim_customers")
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_enrich_many_spreads_hot_key_across_partitions(
    spark, at_scale, monkeypatch, hot_key
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    df = spark.range(0, 6400, numPartitions=64)
    skewed = df.selectExpr("id AS n", f"if(id % 2 = 0, {hot_key}, id) AS key")
    lookups = [(df, [col("id").alias(name)]) for name in "ab"]
    joined = joins.enrich_many(skewed, lookups, "key", "id", row_id="n")
    by_partition = joined.withColumn("task", spark_partition_id()).groupBy("task")
    partition_sizes = [count for _, count in collect_rows(by_partition.count())]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 6400 / 4
