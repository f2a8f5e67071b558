"""Skew-resistant equi-joins for inputs where one key holds a large share of either side."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from smeltery.functions import ColumnOrName, as_column
from smeltery.functions.text import normalize_key
from smeltery.operators.columns import union_all
from smeltery.operators.inspection import fits_broadcast, has_deterministic_order
from smeltery.schemas import text_columns
from smeltery.sources.scratch import materialize_with_count

# A hot key is split across at most this many salt buckets, assigned in runs of 2 ** 12 rows.
NUM_SALT_BUCKETS = 1024
_RUN_BITS = 12
_PINNED_SALT_COLUMN = "_pinned_slice"

# A key is hot if it has at least this many rows, as estimated from a sample. Only the hottest keys
# need salting: no remaining key can hold more than about 1 / _MAX_HOT_KEYS of the rows.
HOT_KEY_ROWS = 100_000
_HOT_KEY_SAMPLE_ROWS = 50
_MAX_HOT_KEYS = 1000

# Approximate number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 256
_SAMPLE_ROWS_PER_TILE = 8


def compute_salt(rows: DataFrame) -> Column:
    """Return a salt that distributes any group of ``rows``, even if the rows are identical.

    Unlike a random salt, it is deterministic across task retries. It is derived from the partition
    ID and, unless a shuffle has made row order nondeterministic, the position in the partition.
    """
    if _PINNED_SALT_COLUMN in rows.columns:
        return col(_PINNED_SALT_COLUMN)
    if not has_deterministic_order(rows):
        return spark_partition_id() % NUM_SALT_BUCKETS
    run_id = shiftright(monotonically_increasing_id(), _RUN_BITS)
    return ((spark_partition_id() + run_id) % NUM_SALT_BUCKETS).cast("int")


def pin_salt(rows: DataFrame) -> DataFrame:
    """Store each row's current salt in a column so it stays fixed across a series of joins."""
    return rows.withColumn(_PINNED_SALT_COLUMN, compute_salt(rows))


def salt_if_hot(rows: DataFrame, key: str, keys_like: DataFrame) -> Column:
    """Return the salt for rows whose ``key`` is hot or null, and null for all other rows.

    Hot keys are detected from the only column of ``keys_like``, which should be cheap to sample.
    """
    hot_keys, _ = _find_hot_keys(keys_like, keys_like.limit(0))
    return when(col(key).isin(hot_keys) | isnull(key), compute_salt(rows))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_key: ColumnOrName,
    right_key: str,
    how: str = "left",
    *,
    also: Column | None = None,
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join on a single key, salting hot keys to avoid skew. ``right_key`` is dropped.

    A join within Spark's broadcast threshold is left to Spark and needs no shuffle. Otherwise each
    hot key is salted on the side where it is more frequent, and its rows on the other side are
    replicated to every salt bucket. Hot key sampling affects only load balancing, never the result.
    The join strategy for the shuffled sides is left to adaptive query execution (AQE).

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``. The last two expect distinct
            right keys.
        also: an additional join condition.
        nulls_match: whether to compare keys with null-safe equality.
        keys_like: a DataFrame that has the same hot keys as ``left`` and is cheaper to sample.
        partitions: the partition count for a shuffle join, overriding the session setting.
    """
    # Project the key so it is computed once per row instead of once per comparison.
    keyed_left = left.withColumn("_left_key", as_column(left_key))
    keyed_right = right.withColumnRenamed(right_key, "_right_key")
    left_col = col("_left_key")
    right_col = col("_right_key")
    condition = left_col.eqNullSafe(right_col) if nulls_match else left_col == right_col
    if also is not None:
        condition &= also
    if fits_broadcast(right) or (how == "inner" and fits_broadcast(left)):
        return keyed_left.join(keyed_right, condition, how).drop(
            "_left_key", "_right_key"
        )

    # In other joins, there is no way to tell if a replicated left row matched in another bucket.
    can_replicate_left = how == "inner" or (how == "left" and also is None)
    hot_left, hot_right = _find_hot_keys(
        (left if keys_like is None else keys_like).select(left_key),
        right.select(right_key).filter(lit(can_replicate_left)),
    )

    def is_hot_left(value: Column) -> Column:
        return value.isin(hot_left) | value.isNull()

    if not nulls_match:
        keyed_right = keyed_right.filter(right_col.isNotNull())
    salted_left = _add_salt(
        keyed_left, "_left_slice", is_hot_left(left_col), left_col.isin(hot_right)
    )
    salted_right = _add_salt(
        keyed_right, "_right_slice", right_col.isin(hot_right), is_hot_left(right_col)
    )
    if partitions:
        salted_left = salted_left.repartition(partitions, left_col, "_left_slice")
        salted_right = salted_right.repartition(partitions, right_col, "_right_slice")
    joined = salted_left.join(
        salted_right, condition & expr("_left_slice = _right_slice"), how
    )
    if how == "left" and hot_right:
        # These keys are known to match, so drop unmatched replicas from empty salt buckets.
        joined = joined.filter(
            right_col.isNotNull() | left_col.isNull() | ~left_col.isin(hot_right)
        )
    return joined.drop("_left_key", "_right_key", "_left_slice", "_right_slice")


def _find_hot_keys(
    left_keys: DataFrame, right_keys: DataFrame
) -> tuple[list[Column], list[Column]]:
    """Return the hot keys as ``(left, right)``, split by the side where each is more frequent."""
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / HOT_KEY_ROWS)
    left_sample, right_sample = (
        _sample_keys(keys, fraction).withColumn("lean", lit(side_sign))
        for keys, side_sign in ((left_keys, 1), (right_keys, -1))
    )
    hot_keys = (
        left_sample.union(right_sample)
        .dropna()
        .groupBy("key")
        .agg(count("*").alias("rows"), F.sum("lean").alias("lean"))
        .filter(col("rows") >= HOT_KEY_ROWS * fraction)
        .orderBy(desc("rows"))
        .take(_MAX_HOT_KEYS)
    )
    return (
        [lit(row.key) for row in hot_keys if row.lean >= 0],
        [lit(row.key) for row in hot_keys if row.lean < 0],
    )


def _sample_keys(keys: DataFrame, fraction: float) -> DataFrame:
    """Sample the first column, by hashing the row IDs in the second column if there is one.

    Spark computes every row before taking a random sample. A filter on the IDs can be pushed down
    below a shuffle on those IDs, so only the sampled rows are shuffled.
    """
    if len(keys.columns) == 1:
        return keys.toDF("key").sample(fraction, seed=0)
    normalized_hash = pmod(xxhash64("row_id"), lit(2**32)) / 2**32
    return keys.toDF("key", "row_id").filter(normalized_hash < fraction).select("key")


def _add_salt(
    rows: DataFrame, name: str, should_salt: Column, should_replicate: Column
) -> DataFrame:
    """Add the salt column ``name``, computed for ``should_salt`` rows and 0 otherwise.

    Rows matching ``should_replicate`` are instead replicated to every salt bucket.
    """
    salted = rows.withColumn(name, when(should_salt, compute_salt(rows)).otherwise(0))
    salts = when(
        should_replicate, sequence(lit(0), lit(NUM_SALT_BUCKETS - 1))
    ).otherwise(array(name))
    return salted.withColumn(name, explode(salts))


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a many-to-many key that may produce far more output rows than input rows.

    Such a key has too few input rows for :func:`skew_join` or AQE to detect as skewed. Its matches
    are split into a grid of tiles, which are distributed across tasks. As in :func:`skew_join`,
    sampling affects only load balancing.
    """
    fraction = min(1.0, _SAMPLE_ROWS_PER_TILE / TILE_ROWS)
    left_sample, right_sample = (
        rows.select(key, lit(is_left).alias("is_left")).sample(fraction, seed=0)
        for rows, is_left in ((left, True), (right, False))
    )

    def estimate_splits(side_filter: Column) -> Column:
        return greatest(ceil(count_if(side_filter) / fraction / TILE_ROWS), lit(1))

    grid_sizes, num_tiled_keys = materialize_with_count(
        left_sample.union(right_sample)
        .groupBy(key)
        .agg(
            estimate_splits(col("is_left")).alias("_rows"),
            estimate_splits(~col("is_left")).alias("_columns"),
        )
        .filter("_rows > 1 OR _columns > 1")
    )

    def assign_tiles(rows: DataFrame, split_axis: str, replica_axis: str) -> DataFrame:
        if not num_tiled_keys:
            return rows.withColumns({split_axis: lit(0), replica_axis: lit(0)})
        split_id = pmod(xxhash64(*rows.columns), coalesce(split_axis, lit(1)))
        replica_id = explode(sequence(lit(0), coalesce(replica_axis, lit(1)) - 1))
        return (
            skew_join(rows, grid_sizes, key, key)
            .withColumn(split_axis, split_id)
            .withColumn(replica_axis, replica_id)
        )

    # An explicit partition count prevents AQE from coalescing these small input partitions.
    tile_cols = [key, "_rows", "_columns"]
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = assign_tiles(left, "_rows", "_columns").repartition(partitions, *tile_cols)
    right = assign_tiles(right, "_columns", "_rows").repartition(partitions, *tile_cols)
    return left.join(right.hint("merge"), tile_cols).drop("_rows", "_columns")


def semi_join(
    rows: DataFrame, others: DataFrame, key: ColumnOrName, nulls_match: bool = False
) -> DataFrame:
    """Return the ``rows`` whose ``key`` also occurs in ``others``."""
    keys = others.select(as_column(key).alias("key")).distinct()
    return skew_join(rows, keys, key, "key", "left_semi", nulls_match=nulls_match)


def anti_join(
    rows: DataFrame, others: DataFrame, key: ColumnOrName, nulls_match: bool = False
) -> DataFrame:
    """Return the ``rows`` whose ``key`` does not occur in ``others``."""
    keys = others.select(as_column(key).alias("key")).distinct()
    return skew_join(rows, keys, key, "key", "left_anti", nulls_match=nulls_match)


def normalize_join_key(rows: DataFrame, name: str) -> Column:
    """Return the join key for lookups, normalizing strings and leaving other types unchanged."""
    return normalize_key(name) if name in text_columns(rows.schema) else col(name)


def enrich(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    lookup_cols: Sequence[ColumnOrName],
    keys_like: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Left join ``lookup`` to add ``lookup_cols``, which are null for unmatched rows.

    String keys match ignoring case and trailing spaces; null keys never match. Duplicate lookup
    keys produce one output row per match.
    """
    keyed_lookup = lookup.select(
        normalize_join_key(lookup, lookup_key).alias("_lookup_key"), *lookup_cols
    )
    join_key = normalize_join_key(rows, key)
    return skew_join(
        rows,
        keyed_lookup,
        join_key,
        "_lookup_key",
        keys_like=keys_like,
        partitions=partitions,
    )


def enrich_many(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[ColumnOrName]]],
    key: str,
    lookup_key: str,
    row_id: str,
) -> DataFrame:
    """Like :func:`enrich`, but join several ``(lookup, columns)`` pairs on the same key.

    ``rows`` are salted and shuffled once for all lookups. If a key is hot in the lookups, they are
    joined one at a time instead, because the rows must be redistributed after each fan-out.

    Args:
        row_id: a column that identifies each row. It is used to sample hot keys, so duplicates
            affect only load balancing.
    """
    left_col = col("_left_key")
    right_col = col("_right_key")
    keyed_left = rows.withColumn("_left_key", normalize_join_key(rows, key))
    tables = [
        lookup.select(
            normalize_join_key(lookup, lookup_key).alias("_right_key"), *lookup_cols
        )
        for lookup, lookup_cols in lookups
    ]
    shuffled_keys = [
        table.select(right_col) for table in tables if not fits_broadcast(table)
    ]
    hot_left, hot_right = [], []
    if shuffled_keys:
        hot_left, hot_right = _find_hot_keys(
            keyed_left.select(left_col, row_id), union_all(shuffled_keys)
        )
    if hot_right or not shuffled_keys:
        joined = rows
        for lookup, lookup_cols in lookups:
            joined = enrich(
                joined, lookup, key, lookup_key, lookup_cols, keys_like=rows
            )
        return joined

    joined = _add_salt(
        keyed_left,
        "_left_slice",
        left_col.isin(hot_left) | left_col.isNull(),
        lit(False),
    )
    for table in tables:
        keyed_lookup = table.filter(right_col.isNotNull())
        condition = left_col == right_col
        if not fits_broadcast(table):
            keyed_lookup = _add_salt(
                keyed_lookup, "_right_slice", lit(False), right_col.isin(hot_left)
            )
            condition &= expr("_left_slice = _right_slice")
        joined = joined.join(keyed_lookup, condition, "left").drop(
            "_right_key", "_right_slice"
        )
    return joined.drop("_left_key", "_left_slice")


def count_matches(
    lookup: DataFrame, key: str, lookup_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the ``matches`` that :func:`enrich` would find per ``key`` and ``lookup_cols``."""
    grouped = lookup.groupBy(normalize_join_key(lookup, key).alias("key"), *lookup_cols)
    return grouped.agg(count("*").alias("matches"))


def with_dimensions(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join ``fact`` to each of ``dimensions``, a mapping of join key to dimension table."""
    enriched = fact
    for key, dimension in dimensions.items():
        enriched = skew_join(enriched, dimension, key, key, keys_like=fact)
    return enriched
