"""Reproducible stratified sampling with an exact sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct, to_json, xxhash64

from smeltery.operators.versions import top_per_group
from smeltery.sources.scratch import materialize

# Each stratum is hashed into this many buckets, and only the sampled buckets are shuffled.
NUM_BUCKETS = 1024


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per stratum (all, if it has fewer), uniformly and without replacement.

    Adds ``draw_no``, which starts at 1 in each stratum, and ``stratum_rows``. Randomness comes from
    hashing the values, so the sample does not depend on row order; duplicate rows still count as
    separate candidates. Each draw first selects a bucket, weighted by its remaining rows, and then
    a row from that bucket.
    """
    bucket = pmod(xxhash64(lit(seed), *df.columns), lit(NUM_BUCKETS)).alias("_bucket")
    bucket_counts = (
        df.groupBy(*strata, bucket)
        .agg(count("*").alias("_copies"))
        .withColumn("stratum_rows", F.sum("_copies").over(Window.partitionBy(*strata)))
    )
    bucket_key = struct(*strata, "_bucket")
    bucket_draws = materialize(
        _sample_without_replacement(
            bucket_counts, strata, [*strata, "_bucket"], size, seed
        ).select(
            bucket_key.alias("_place"),
            col("_copy").alias("_pick"),
            "draw_no",
            "stratum_rows",
        )
    )
    candidates = (
        df.withColumn("_place", struct(*strata, bucket))
        .join(bucket_draws, "_place", "left_semi")
        .groupBy("_place", *df.columns)
        .agg(count("*").alias("_copies"))
    )
    other_cols = [name for name in df.columns if name not in strata]
    return (
        _sample_without_replacement(candidates, ["_place"], df.columns, size, seed)
        .withColumnRenamed("draw_no", "_pick")
        .join(bucket_draws, ["_place", "_pick"])
        .select(*strata, "draw_no", "stratum_rows", *other_cols)
    )


def _sample_without_replacement(
    groups: DataFrame,
    partition_by: Sequence[str],
    id_cols: Sequence[str],
    size: int,
    seed: int,
) -> DataFrame:
    """Sample from groups of ``_copies`` members, returning one row per draw with its ``_copy``.

    Each member gets an exponentially distributed arrival time, and the earliest are selected. With
    n members remaining, the gap to the next arrival is exponential with rate n, so a group is never
    exploded beyond ``size`` rows. Only the groups with the earliest first arrivals can contribute.
    """
    seeded = groups.withColumn("_luck", xxhash64(lit(seed), to_json(struct(*id_cols))))
    candidates = top_per_group(
        seeded,
        partition_by,
        [expr(_exponential_gap_sql("1")), *id_cols],
        size,
        "draw_no",
    )
    copy_index = expr(f"explode(sequence(1, int(least(_copies, {size}))))")
    members = candidates.withColumn("_copy", copy_index)
    arrival_time = expr(
        f"aggregate(sequence(1, _copy), 0D, (waited, nth) -> waited + {_exponential_gap_sql('nth')})"
    )
    return top_per_group(
        members, partition_by, [arrival_time, *id_cols, "_copy"], size, "draw_no"
    )


def _exponential_gap_sql(index_sql: str) -> str:
    """Build SQL for the time between a group's arrival at ``index_sql`` and the previous one."""
    uniform = f"(shiftrightunsigned(xxhash64(_luck, {index_sql}), 11) + 1) / pow(2, 53)"
    return f"-ln({uniform}) / (_copies - {index_sql} + 1)"
