"""Exact frequent itemset mining for baskets of any size.

Only frequent itemsets are extended, one item at a time. An ordinary basket is a short sorted array,
and each itemset it contains is extended with the items that follow. An oversized basket is never
collected into an array or expanded: it stays at one row per item and is only checked against
candidate itemsets. MLlib's FP-growth would require each basket as a single array, however large.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_set,
    desc,
    element_at,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from smeltery.functions.amounts import total
from smeltery.operators.columns import union_all
from smeltery.operators.inspection import estimate_num_partitions
from smeltery.operators.joins import salt_if_hot, skew_join
from smeltery.operators.versions import top_per_group
from smeltery.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# A basket with more lines than this is oversized.
ORDINARY_LINES = 512


class Baskets:
    """Line items with non-null ``basket`` and ``item`` columns. Duplicate items are allowed."""

    def __init__(self, lines: DataFrame):
        self._lines = lines
        is_oversized = col("lines") > ORDINARY_LINES
        basket_sizes = lines.groupBy("basket").agg(F.count("*").alias("lines"))
        # Group ordinary baskets under a single null key, since only their count is needed.
        basket_stats, metrics = materialize_with_metrics(
            basket_sizes.groupBy(when(is_oversized, col("basket")).alias("basket")).agg(
                F.count("*").alias("baskets"), F.max("lines").alias("lines")
            ),
            baskets=total("baskets"),
            oversized=F.count("basket"),
        )
        self._oversized = basket_stats.filter(is_oversized).select("basket", "lines")
        self._oversized_count = metrics["oversized"]
        self.count: int = metrics["baskets"]

    def frequent_sets(
        self, min_support: int, max_size: int | None = None
    ) -> list[DataFrame]:
        """Return itemsets in at least ``min_support`` baskets: single items, then pairs, and so on.

        Each DataFrame has a sorted ``items`` array and its support count, ``baskets``. The result
        always contains at least two DataFrames.
        """
        ordinary, oversized = self._lines, None
        if self._oversized_count:
            ordinary = skew_join(
                ordinary, self._oversized, "basket", "basket", "left_anti"
            )
            oversized_lines = skew_join(
                self._lines, self._oversized, "basket", "basket", "inner"
            )
            oversized = _OversizedBaskets(
                oversized_lines.distinct(), self._oversized_count, min_support
            )

        # Start from the empty itemset. Each occurrence carries its basket's suffix in ``later``.
        all_items = sort_array(collect_set("item")).alias("later")
        suffix_length = F.size("later").cast("long")
        basket_arrays, metrics = materialize_with_metrics(
            ordinary.groupBy("basket").agg(all_items).drop("basket"),
            singles=total(suffix_length),
            pairs=total(shiftright(suffix_length * (suffix_length - 1), 1)),
        )
        prefixes = basket_arrays.withColumn("items", F.slice("later", 1, 0))
        occurrences = metrics["singles"]
        min_ordinary_support = min_support - self._oversized_count
        levels: list[DataFrame] = []
        for size in count(1):
            candidates = _extend_itemsets(prefixes)
            counts = _count_frequent_itemsets(
                candidates.select("items"), occurrences, min_ordinary_support
            )
            if oversized:
                counts = oversized.add_to(counts, levels)
            frequent, num_frequent = materialize_with_count(
                counts.filter(col("baskets") >= min_support)
            )
            levels.append(frequent)
            # A frequent itemset of size + 1 items requires size + 1 frequent subsets at this level.
            if size == max_size or (size > 1 and num_frequent <= size):
                return [level.select("items", "baskets") for level in levels]
            extensible = candidates.filter(F.size("later") > 0)
            itemsets = frequent.select("items")
            prefixes = skew_join(extensible, itemsets, "items", "items", "left_semi")
            if size == 1:
                occurrences = metrics["pairs"]
            else:
                prefixes, prefix_metrics = materialize_with_metrics(
                    prefixes, items=total(suffix_length)
                )
                occurrences = prefix_metrics["items"]


def _count_frequent_itemsets(
    candidates: DataFrame, occurrences: int, min_support: int
) -> DataFrame:
    """Return the itemsets that occur at least ``min_support`` times, with their counts.

    ``occurrences`` is an upper bound on the input row count. Most itemsets occur once, so map-side
    aggregation would buffer nearly all of a task's output. They are aggregated after the shuffle
    instead, in partitions of bounded size. Hot itemsets are salted.
    """
    return (
        candidates.withColumn("slice", salt_if_hot(candidates, "items", candidates))
        .repartition(
            estimate_num_partitions(candidates.sparkSession, occurrences),
            "items",
            "slice",
        )
        .groupBy("items", "slice")
        .agg(F.count("*").alias("baskets"))
        .filter(f"baskets >= {min_support} OR slice IS NOT NULL")
        .groupBy("items")
        .agg(total("baskets").alias("baskets"))
        .filter(f"baskets >= {min_support}")
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each itemset occurrence with each subsequent item in its basket."""
    return prefixes.select("*", posexplode("later")).selectExpr(
        "array_append(items, col) AS items",
        "slice(later, pos + 2, size(later)) AS later",
    )


class _OversizedBaskets:
    """Oversized baskets as distinct rows of ``basket``, ``item`` and basket size (``lines``)."""

    def __init__(self, basket_items: DataFrame, baskets: int, min_support: int):
        self._baskets = baskets
        self._min_baskets = min_support
        self._members = materialize(basket_items)
        self._item_counts = materialize(
            self._members.groupBy("item").agg(F.count("*").alias("oversized"))
        )

    def add_to(self, ordinary_counts: DataFrame, levels: list[DataFrame]) -> DataFrame:
        """Add these baskets' support to the next level's counts, and report it as ``oversized``.

        A frequent itemset either occurs in an ordinary basket or is frequent in oversized baskets
        alone.
        """
        if levels:
            can_be_frequent = col("baskets") + self._baskets >= self._min_baskets
            ordinary_counts = materialize(ordinary_counts.filter(can_be_frequent))
            candidates = ordinary_counts.select("items")
            if self._baskets >= self._min_baskets:
                candidates = candidates.union(self._own_candidates(levels)).distinct()
            oversized_counts = self._count(candidates)
        else:
            oversized_counts = self._item_counts.select(
                array("item").alias("items"), "oversized"
            )
        return (
            union_all([ordinary_counts, oversized_counts])
            .groupBy("items")
            .agg(
                (total("baskets") + total("oversized")).alias("baskets"),
                total("oversized").alias("oversized"),
            )
        )

    def _count(self, candidates: DataFrame) -> DataFrame:
        """Count each candidate's support, checking only baskets that contain its rarest item."""
        exploded_item = explode("items").alias("item")
        has_all_items = col("present") == F.size("items")
        rarest_items = materialize(
            candidates.select("items", exploded_item)
            .transform(skew_join, self._item_counts, "item", "item", "inner")
            .groupBy("items")
            .agg(
                min_by("item", "oversized").alias("item"), F.count("*").alias("present")
            )
            .filter(has_all_items)
        )
        return (
            skew_join(rarest_items, self._members, "item", "item", "inner")
            .select("items", "basket", exploded_item)
            .join(self._members, ["basket", "item"], "left_semi")
            .groupBy("items", "basket")
            .agg(F.count("*").alias("present"))
            .filter(has_all_items)
            .groupBy("items")
            .agg(F.count("*").alias("oversized"))
        )

    def _own_candidates(self, levels: list[DataFrame]) -> DataFrame:
        if len(levels) == 1:
            return self._own_pairs()
        is_frequent_in_oversized = col("oversized") >= self._min_baskets
        frequent_pairs = (
            levels[1]
            .filter(is_frequent_in_oversized)
            .selectExpr("items[0] AS last", "items[1] AS next")
        )
        prefixes = levels[-1].filter(is_frequent_in_oversized)
        extensions = skew_join(
            prefixes, frequent_pairs, element_at("items", -1), "last", "inner"
        )
        return extensions.select(array_append("items", col("next")).alias("items"))

    def _own_pairs(self) -> DataFrame:
        """Use prefix filtering to find pairs that may be frequent in oversized baskets alone.

        Two items that share n baskets still share one after excluding each item's n - 1 largest,
        so the largest baskets generate no pairs. The rest are self-joined in tiles of bounded size.
        """
        largest_first = [desc("lines"), "basket"]
        num_excluded = self._min_baskets - 1
        excluded = top_per_group(
            self._members, ["item"], largest_first, num_excluded, "rank"
        )
        remaining = self._members.join(excluded, ["basket", "item"], "left_anti")
        num_tiles = ceil(col("lines") / ORDINARY_LINES)
        left = remaining.select(
            "basket", "item", pmod(xxhash64("item"), num_tiles).alias("tile")
        )
        exploded_tile = explode(sequence(lit(0), num_tiles - 1)).alias("tile")
        right = remaining.select("basket", col("item").alias("other"), exploded_tile)
        pairs = left.join(right.hint("merge"), ["basket", "tile"]).filter(
            "item < other"
        )
        return pairs.select(array("item", "other").alias("items"))
