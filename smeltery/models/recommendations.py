"""Product recommendations based on purchases by customers in the same preference cluster.

Clusters (the ``taste`` column) are learned by label propagation on the bipartite customer-product
graph. Each customer joins the cluster with the highest total vote from their products, and each
product votes for the cluster most overrepresented among its buyers. Purchases are unweighted, and
the cost is linear in the number of purchases, regardless of customer or product skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from smeltery.functions.amounts import default_if_null
from smeltery.functions.text import normalize_key
from smeltery.operators.columns import filter_computed, union_all
from smeltery.operators.inspection import estimate_num_partitions
from smeltery.operators.joins import skew_join, semi_join
from smeltery.operators.ordering import assign_sequential_keys
from smeltery.operators.versions import (
    filter_current_versions,
    keep_first,
    top_per_group,
)
from smeltery.plans.cleansing import silver_products, silver_sales
from smeltery.session import run_in_parallel
from smeltery.sources.scratch import materialize, materialize_with_count

NUM_RECOMMENDATIONS = 10

# Label propagation iterations, and the smoothing prior: the number of average pseudo-customers
# added to each cluster. Both were tuned on hits in the first half of 2025, after training on
# earlier sales.
NUM_ITERATIONS = 4
PRIOR_CUSTOMER_COUNT = 20

# Votes are summed as fixed-point integers so that totals do not depend on summation order.
_VOTE_SCALE = 10**9

# Approximate number of ranking entries, or purchases of one customer or product, stored per row.
_RANKS_PER_ROW = 512


def build_recommendations(
    sales: DataFrame,
    products: DataFrame,
    cutoff: date,
    limit: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend ``limit`` current products to each customer with a purchase before ``cutoff``.

    Candidates are products that only other customers had bought. A customer gets fewer than
    ``limit`` only if there are not enough candidates. ``rec_rank`` 1 is the best.
    """
    purchases, purchase_count = materialize_with_count(
        _get_first_purchases(sales, products, cutoff)
    )
    spark = purchases.sparkSession
    row_count = count("*")
    buyer_counts = purchases.groupBy("product_number").agg(row_count.alias("buyers"))
    # Surrogate keys follow sort order, so ``product`` breaks ties as ``product_number`` would.
    popularity, (basket_sizes, customer_count) = run_in_parallel(
        spark,
        lambda: assign_sequential_keys(buyer_counts, ["product_number"], "product"),
        lambda: materialize_with_count(
            purchases.groupBy("customer_id").agg(row_count.alias("owned"))
        ),
    )
    links = materialize(
        skew_join(purchases, popularity, "product_number", "product_number", "inner")
        .drop("product_number")
        .transform(
            skew_join,
            basket_sizes,
            "customer_id",
            "customer_id",
            "inner",
            keys_like=purchases,
        )
    )
    baskets, product_buyers = run_in_parallel(
        spark,
        lambda: _build_adjacency_lists(
            links, ("customer_id", "owned"), ("product", "buyers")
        ),
        lambda: _build_adjacency_lists(
            links, ("product", "buyers"), ("customer_id", "owned")
        ),
    )
    num_partitions = estimate_num_partitions(spark, purchase_count)
    assignments, cluster_product_counts = _fit_preference_clusters(
        baskets, product_buyers, popularity, customer_count, num_partitions
    )

    # A null ``taste`` marks the global ranking, the fallback for products a cluster never bought.
    prior = PRIOR_CUSTOMER_COUNT * col("buyers") / max(customer_count, 1)
    score = (prior + default_if_null("fans")).alias("score")
    cluster_products = skew_join(
        cluster_product_counts,
        popularity.drop("buyers"),
        "product",
        "product",
        keys_like=links,
    )
    scores = union_all([cluster_products, popularity]).select(
        "taste", "product", "product_number", score
    )
    scores, clustered_baskets = run_in_parallel(
        spark,
        lambda: materialize(scores),
        lambda: materialize(
            skew_join(baskets, assignments, "customer_id", "customer_id", "inner")
        ),
    )
    is_light_buyer = col("owned") + limit <= _RANKS_PER_ROW
    recommendations = _recommend_for_light_buyers(
        clustered_baskets.filter(is_light_buyer), scores, limit
    )
    if not clustered_baskets.filter(~is_light_buyer).isEmpty():
        recommendations = recommendations.union(
            _recommend_for_heavy_buyers(
                clustered_baskets.filter(~is_light_buyer), scores, limit
            )
        )
    return recommendations


def _get_first_purchases(
    sales: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    current_products = filter_current_versions(products, "prd_end_dt").withColumn(
        "product_number", normalize_key("prd_key")
    )
    return (
        sales.filter("sls_cust_id IS NOT NULL")
        .transform(filter_computed, col("sls_order_dt") < cutoff)
        .select("sls_cust_id", normalize_key("sls_prd_key"))
        .toDF("customer_id", "product_number")
        .transform(
            semi_join,
            materialize(current_products.select("product_number")),
            "product_number",
        )
        .distinct()
    )


def _slice(value: str, group_size: str) -> Column:
    """Hash ``value`` into a bucket, with more buckets for larger groups; most need only one."""
    return pmod(xxhash64(value), ceil(col(group_size) / _RANKS_PER_ROW)).alias("slice")


def _build_adjacency_lists(
    links: DataFrame, node: tuple[str, str], other: tuple[str, str]
) -> DataFrame:
    """Collect each customer's or product's purchases into short arrays, which are cheap to join.

    ``node`` and ``other`` name the (key, purchase count) columns of the grouping side and the
    neighbor side of each edge in ``links``.
    """
    buckets = links.groupBy(*node, _slice(other[0], node[1]))
    neighbors = buckets.agg(collect_list(struct(*other)).alias("ends"))
    return materialize(
        neighbors.select(*node, *(col("ends")[name].alias(name) for name in other))
    )


def _fit_preference_clusters(
    baskets: DataFrame,
    product_buyers: DataFrame,
    popularity: DataFrame,
    customers: int,
    num_partitions: int,
) -> tuple[DataFrame, DataFrame]:
    """Return cluster assignments (``taste``) and buyer counts (``fans``) per product and cluster.

    Each product starts as its own cluster, and rare products are weighted higher because they are
    more informative. An iteration shuffles individual purchases twice: the task that aggregates a
    bucket also selects its top cluster.
    """
    votes = popularity.selectExpr(
        "product", "product AS taste", "1 / sqrt(buyers) AS vote"
    )
    vote_order = [desc("vote"), "taste"]
    for iteration in range(1, NUM_ITERATIONS + 1):
        vote_totals = (
            product_buyers.join(votes, "product")
            .select("taste", "vote", inline(arrays_zip("customer_id", "owned")))
            .select("customer_id", _slice("taste", "owned"), "taste", "vote")
            .repartition(num_partitions, "customer_id", "slice")
            .groupBy("customer_id", "slice", "taste")
            .agg(F.sum(floor(col("vote") * _VOTE_SCALE)).alias("vote"))
        )
        top_clusters = keep_first(vote_totals, ["customer_id"], vote_order)
        assignments = materialize(top_clusters.select("customer_id", "taste"))

        cluster_sizes = materialize(
            assignments.groupBy("taste").agg(count("*").alias("members"))
        )
        cluster_product_counts = (
            baskets.join(
                skew_join(assignments, cluster_sizes, "taste", "taste", "inner"),
                "customer_id",
            )
            .select("taste", "members", inline(arrays_zip("product", "buyers")))
            .select("*", _slice("taste", "buyers"))
            .repartition(num_partitions, "product", "slice")
            .groupBy("product", "slice", "buyers", "taste", "members")
            .agg(count("*").alias("fans"))
        )
        if iteration < NUM_ITERATIONS:
            excess_share = expr(f"fans / buyers - members / {customers}").alias("vote")
            candidate_votes = cluster_product_counts.select(
                "product", "taste", excess_share
            )
            votes = materialize(keep_first(candidate_votes, ["product"], vote_order))
    return assignments, cluster_product_counts


def _recommend_for_light_buyers(
    clustered_baskets: DataFrame, scores: DataFrame, limit: int
) -> DataFrame:
    """Recommend products to customers with few enough purchases to use a truncated ranking.

    Each list is built with array operations within the customer's own row.
    """
    entry = struct((-col("score")).alias("order"), "product", "product_number")
    top_products = materialize(
        top_per_group(
            scores, ["taste"], [desc("score"), "product"], _RANKS_PER_ROW, "place"
        )
        .groupBy("taste")
        .agg(sort_array(collect_list(entry)).alias("head"))
    )
    unpurchased_exprs = (
        f"""slice(filter(slice({ranking_col}, 1, int(owned) + {limit}),
                         offer -> NOT array_contains(product, offer.product)), 1, {limit})"""
        for ranking_col in ("head", "common_head")
    )
    ranked_products = sort_array(concat(*map(expr, unpurchased_exprs)))[
        "product_number"
    ]
    return (
        skew_join(clustered_baskets, top_products, "taste", "taste", "inner")
        .withColumn(
            "common_head", top_products.filter("taste IS NULL").select("head").scalar()
        )
        .select(
            "customer_id",
            posexplode(F.slice(array_distinct(ranked_products), 1, limit)),
        )
        .selectExpr("customer_id", "pos + 1 AS rec_rank", "col AS product_number")
    )


def _recommend_for_heavy_buyers(
    clustered_baskets: DataFrame, scores: DataFrame, limit: int
) -> DataFrame:
    """Recommend products to customers with any number of purchases, using one row per candidate."""
    cluster_and_global = expr("explode(array(taste, NULL))")
    buyers = clustered_baskets.select("customer_id", "owned", "taste").distinct()
    buyers = materialize(buyers.withColumn("taste", cluster_and_global))
    relevant_scores = semi_join(scores, buyers, "taste", nulls_match=True)
    purchased = clustered_baskets.select(
        "customer_id", explode("product").alias("product")
    )
    unpurchased = (
        _get_top_candidates(buyers, relevant_scores, limit)
        .join(purchased, purchased.columns, "left_anti")
        .groupBy("customer_id", "product", "product_number")
        .agg(F.max("score").alias("score"))
    )
    recommendations = top_per_group(
        unpurchased, ["customer_id"], [desc("score"), "product"], limit, "rec_rank"
    )
    return recommendations.select("customer_id", "rec_rank", "product_number")


def _get_top_candidates(buyers: DataFrame, scores: DataFrame, limit: int) -> DataFrame:
    """Return the cluster's top n + ``limit`` products for each customer with n purchases.

    This leaves enough candidates after already purchased products are excluded.
    """
    ranked = assign_sequential_keys(
        scores, ["taste", desc("score"), "product"], "place"
    )
    rank_bounds = ranked.groupBy("taste").agg(
        F.min("place").alias("first"), F.max("place").alias("end")
    )
    # Explode in two steps to keep arrays short, even if a customer bought most of the catalogue.
    candidate_ranks = materialize(
        skew_join(
            buyers,
            materialize(rank_bounds),
            "taste",
            "taste",
            "inner",
            nulls_match=True,
        )
        .withColumn("last", expr(f"least(first + owned + {limit} - 1, end)"))
        .withColumn("first", expr(f"explode(sequence(first, last, {_RANKS_PER_ROW}))"))
        .selectExpr(
            "customer_id",
            f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, last))) AS place",
        )
    )
    candidates = skew_join(candidate_ranks, ranked, "place", "place", "inner")
    return candidates.select("customer_id", "product", "product_number", "score")


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 7, 1),
    limit: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend the current products that each customer in a dataset is most likely to buy next."""
    sales = silver_sales(spark, data_dir)
    products = silver_products(spark, data_dir)
    return build_recommendations(sales, products, cutoff, limit)
