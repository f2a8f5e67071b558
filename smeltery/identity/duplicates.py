"""Two deterministic matching rules for detecting duplicate customer records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, trim, upper, when

from smeltery.functions.amounts import default_if_null
from smeltery.functions.text import UNKNOWN, normalize_key
from smeltery.operators.columns import union_all
from smeltery.operators.components import connected_components, build_star_edges
from smeltery.operators.similarity import find_similar_pairs
from smeltery.plans.gold import Star
from smeltery.schemas import CONTACTS, STAGED_CONTACTS
from smeltery.sources.dataset import read_table

# Two names match if their edit distance is at most this value.
MAX_NAME_EDIT_DISTANCE = 2


def normalize_email(email_col: str) -> Column:
    """Trim and uppercase an email for comparison. Placeholders without an ``@`` become null."""
    return when(col(email_col).contains("@"), upper(trim(email_col)))


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's loaded and staged contacts. Loaded rows have no timestamp or batch."""
    return union_all(
        read_table(spark, data_dir, name) for name in (CONTACTS, STAGED_CONTACTS)
    )


def find_similar_customers(
    customers: DataFrame, max_edits: int = MAX_NAME_EDIT_DISTANCE
) -> DataFrame:
    """Find customer dimension id pairs with the same birth date and country, and similar names."""
    eligible_customers = customers.filter(
        f"country <> '{UNKNOWN}' AND first_name <> '' AND last_name <> ''"
    )
    normalized_customers = eligible_customers.selectExpr(
        "customer_id",
        "birthdate",
        "upper(country) AS country",
        "upper(first_name || ' ' || last_name) AS name",
    )
    pairs = find_similar_pairs(
        normalized_customers, "customer_id", ["birthdate", "country"], "name", max_edits
    )
    return pairs.toDF("customer_id_a", "customer_id_b", "distance")


def cluster_by_email(contacts: DataFrame) -> DataFrame:
    """Cluster customer numbers that are transitively linked by shared email addresses.

    ``cluster_id`` is the lowest customer number in the cluster.
    """
    accounts = contacts.filter("customerid IS NOT NULL").select(
        normalize_key("customerid").alias("node"),
        normalize_email("email").alias("mailbox"),
    )
    edges = build_star_edges(accounts.filter("mailbox IS NOT NULL"), "node", "mailbox")
    return (
        accounts.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select(
            col("node").alias("customerid"),
            coalesce("lowest", "node").alias("cluster_id"),
            default_if_null("size", 1).alias("cluster_size"),
        )
    )


def similar_customers(
    spark: SparkSession, data_dir: str, max_edits: int = MAX_NAME_EDIT_DISTANCE
) -> DataFrame:
    """Return the pairs of customer ids in a dataset that are likely duplicates."""
    return find_similar_customers(Star.of_dataset(spark, data_dir).customers, max_edits)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a dataset's customer numbers by shared current or historical email addresses."""
    return cluster_by_email(read_contacts(spark, data_dir))
