"""Build one master record per person from CRM, ERP and contact data.

1. Consolidate the sources into *accounts*: one per CRM customer, and one per customer number that
   appears only in other sources.
2. Generate candidate pairs from accounts that have similar names and share a *blocking key* (email,
   customer number or birth date), or that share two blocking keys regardless of name.
3. Fit a record linkage model on those pairs to learn each field's match weight. It learns, for
   example, that sharing the shop's own email address does not make many accounts one person.
4. Cluster the matching accounts and resolve each attribute by majority vote.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    lower,
    mode,
    nullif,
    struct,
    to_json,
    upper,
    when,
    xxhash64,
)

from smeltery.functions.text import UNKNOWN, alphanumeric_key, blank_to_null
from smeltery.identity.duplicates import (
    MAX_NAME_EDIT_DISTANCE,
    normalize_email,
    read_contacts,
)
from smeltery.operators.columns import filter_computed, add_label_columns, union_all
from smeltery.operators.components import connected_components, build_star_edges
from smeltery.operators.joins import skew_join, tiled_join, anti_join
from smeltery.operators.linkage import estimate_chance_agreement, with_match_probability
from smeltery.operators.similarity import find_similar_pairs
from smeltery.plans.cleansing import ERP_ID_PREFIX, read_silver, standardize_customers
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from smeltery.session import map_concurrently, run_in_parallel
from smeltery.sources.dataset import read_table
from smeltery.sources.scratch import materialize, materialize_with_count

# Sentinel value that the ERP uses for an unknown birth date.
PLACEHOLDER_BIRTHDATE = date(1900, 1, 1)

# Assumed ratio of fuzzy to exact name matches between unrelated people.
MAX_FUZZY_TO_EXACT_NAME_RATIO = 5

CUSTOMER_NUMBER = "customer_number"
EXACT_FIELDS = [CUSTOMER_NUMBER, "birthdate", "country", "gender"]
CONFLICT_FIELDS = ["birthdate", "country"]
MATCH_PROBABILITY = 0.9

MAJORITY_VOTE_FIELDS = ["name", "marital_status", "gender", "birthdate", "country"]


class MasterRecords(NamedTuple):
    """``records`` has one row per person; ``links`` maps each account to its ``master_id``."""

    records: DataFrame
    links: DataFrame


def build_master_records(
    raw_customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    contacts: DataFrame,
) -> MasterRecords:
    """Resolve bronze customers, the two silver ERP tables and contacts into master records."""
    contacts = contacts.withColumn(
        CUSTOMER_NUMBER, _normalize_customer_number("customerid")
    )
    accounts, account_count = materialize_with_count(
        _build_accounts(raw_customers, demographics, locations, contacts)
    )
    clusters = connected_components(_matches(accounts, account_count, contacts))
    members = materialize(
        accounts.join(clusters, col("account") == col("node"), "left").withColumn(
            "master_id", coalesce("lowest", "account")
        )
    )
    links = members.select("account", "customer_id", CUSTOMER_NUMBER, "master_id")
    merged = _merge_accounts(members.filter("lowest IS NOT NULL"))
    # Unmatched accounts have nothing to merge, so they skip the majority vote.
    singletons = members.filter("lowest IS NULL").withColumn("account_count", lit(1))
    return MasterRecords(merged.union(singletons.select(merged.columns)), links)


def _merge_accounts(members: DataFrame) -> DataFrame:
    """Merge each cluster's attributes by majority vote to suppress typos; break ties by recency."""
    string_cols = [col(name).cast("string") for name in MAJORITY_VOTE_FIELDS]
    sort_key = struct("votes", "created", "value")
    majority_values = (
        members.unpivot(["master_id", "created"], string_cols, "detail", "value")
        .filter("value IS NOT NULL")
        .groupBy("master_id", "detail", "value")
        .agg(count("*").alias("votes"), F.max("created").alias("created"))
        .groupBy("master_id")
        .agg(
            *(
                F.max(when(col("detail") == name, sort_key))["value"].alias(name)
                for name in MAJORITY_VOTE_FIELDS
            )
        )
        .withColumn("birthdate", col("birthdate").cast("date"))
    )
    identifiers = members.groupBy("master_id").agg(
        count("*").alias("account_count"),
        F.min("customer_id").alias("customer_id"),
        F.min(CUSTOMER_NUMBER).alias(CUSTOMER_NUMBER),
        _latest_non_null("email", "contacted"),
    )
    return identifiers.join(majority_values, "master_id", "left")


def _normalize_customer_number(name: str) -> Column:
    """Strip source-specific prefixes, separators and padding from a customer number."""
    return alphanumeric_key(name, ERP_ID_PREFIX)


def _clean_text(name: str) -> Column:
    """Trim spaces, tabs, CRs and no-break spaces, and replace empty or unknown values with null."""
    trimmed = btrim(name, lit(" \t\r\N{NO-BREAK SPACE}"))
    return nullif(blank_to_null(trimmed), lit(UNKNOWN))


def _latest_non_null(name: str, time_col: str) -> Column:
    """Aggregate to the latest non-null value, breaking ties deterministically by highest value."""
    return F.max(when(isnotnull(name), struct(time_col, name)))[name].alias(name)


def _build_accounts(
    raw_customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    contacts: DataFrame,
) -> DataFrame:
    """Enrich CRM accounts with ERP and contact data, and add customer numbers not in the CRM."""
    crm_accounts, attributes = map_concurrently(
        raw_customers.sparkSession,
        materialize,
        [
            _build_crm_accounts(raw_customers),
            _aggregate_customer_attributes(demographics, locations, contacts),
        ],
    )
    enriched = skew_join(crm_accounts, attributes, CUSTOMER_NUMBER, CUSTOMER_NUMBER)
    crm_name = concat("first_name", lit(" "), "last_name")
    return (
        union_all([enriched, anti_join(attributes, crm_accounts, CUSTOMER_NUMBER)])
        .withColumn("account", coalesce("account", CUSTOMER_NUMBER))
        .withColumns(
            {"name": coalesce(crm_name, "name"), "gender": coalesce("gender", "gen")}
        )
        .drop("gen")
    )


def _aggregate_customer_attributes(
    demographics: DataFrame, locations: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Aggregate ERP and contact attributes to one row per customer number.

    Where ERP rows conflict, use the most frequent value and list the field in ``disputed``.
    """
    conflicts = (when(F.min(name) < F.max(name), name) for name in CONFLICT_FIELDS)
    erp_number = _normalize_customer_number("cid").alias(CUSTOMER_NUMBER)
    birthdate = nullif(col("bdate"), lit(PLACEHOLDER_BIRTHDATE)).alias("birthdate")
    email = lower(normalize_email("email")).alias("email")
    sources = [
        demographics.select(erp_number, birthdate, _clean_text("gen").alias("gen")),
        locations.select(erp_number, _clean_text("cntry").alias("country")),
        contacts.select(
            CUSTOMER_NUMBER, _clean_text("name").alias("name"), email, "updatedate"
        ),
    ]
    return (
        union_all(sources)
        .transform(filter_computed, isnotnull(CUSTOMER_NUMBER))
        .groupBy(CUSTOMER_NUMBER)
        .agg(
            *(
                mode(name, deterministic=True).alias(name)
                for name in ("gen", *CONFLICT_FIELDS)
            ),
            array_compact(array(*conflicts)).alias("disputed"),
            *(_latest_non_null(name, "updatedate") for name in ("name", "email")),
            F.max("updatedate").alias("contacted"),
        )
    )


def _build_crm_accounts(raw_customers: DataFrame) -> DataFrame:
    """Build one account per id (or customer number if null) with the latest non-null attributes."""
    attributes = {
        CUSTOMER_NUMBER: _normalize_customer_number("cst_key"),
        "first_name": _clean_text("cst_firstname"),
        "last_name": _clean_text("cst_lastname"),
        "marital_status": _clean_text("cst_marital_status"),
        "gender": _clean_text("cst_gndr"),
    }
    # Normalized customer numbers never contain "#", so the two kinds of account key cannot collide.
    account_key = expr("coalesce('#' || cst_id, customer_number)").alias("account")
    return (
        standardize_customers(raw_customers)
        .withColumns(attributes)
        .groupBy(account_key, col("cst_id").alias("customer_id"))
        .agg(
            *(_latest_non_null(name, "cst_create_date") for name in attributes),
            F.max("cst_create_date").alias("created"),
        )
        .filter("account IS NOT NULL")
    )


def _matches(accounts: DataFrame, account_count: int, contacts: DataFrame) -> DataFrame:
    """Return edges ``a``, ``b`` for the account pairs that meet the match probability threshold."""
    fields = ["name", *EXACT_FIELDS]
    normalized_cols = [upper(col(name).cast("string")).alias(name) for name in fields]
    normalized_accounts = accounts.select("account", "disputed", *normalized_cols)
    emails = materialize(
        contacts.select(CUSTOMER_NUMBER, normalize_email("email").alias("value"))
        .dropna()
        .distinct()
    )
    field_values = normalized_accounts.unpivot([], fields, "field", "value").union(
        add_label_columns(emails.select("value"), field="mailbox")
    )
    pairs, chance_agreement = run_in_parallel(
        accounts.sparkSession,
        lambda: _compare(
            _generate_candidate_pairs(normalized_accounts, emails), normalized_accounts
        ),
        lambda: estimate_chance_agreement(field_values),
    )
    if "name" in chance_agreement:
        chance_agreement["name"] = min(
            chance_agreement["name"] * MAX_FUZZY_TO_EXACT_NAME_RATIO, 0.5
        )
    scored = with_match_probability(pairs, chance_agreement, account_count)
    return scored.filter(col("probability") >= MATCH_PROBABILITY)


def _generate_candidate_pairs(accounts: DataFrame, emails: DataFrame) -> DataFrame:
    """Generate candidate pairs, with a ``mailbox`` flag for those that share an email address.

    Accounts with the same blocking key and identical attributes would all get the same scores, so
    they are linked to the lowest account, which represents them in all other comparisons. Every
    other pair with similar names in a block is included.
    """
    blocking_keys = _shared(materialize(_build_blocking_keys(accounts, emails)))
    profile_cols = ["clue", "name", *EXACT_FIELDS[1:]]
    profiles = blocking_keys.select(
        "account", to_json(array(*profile_cols)).alias("profile")
    )
    exact_pairs = build_star_edges(profiles, "account", "profile")
    representatives = blocking_keys.groupBy(profile_cols).agg(
        F.min("account").alias("account")
    )
    # Include the blocking key in the representative's id so that each pair retains its shared key.
    representatives = representatives.withColumn("speaker", struct("account", "clue"))
    fuzzy_pairs = find_similar_pairs(
        representatives, "speaker", ["clue"], "name", MAX_NAME_EDIT_DISTANCE
    )

    keys_with_birthdate = blocking_keys.filter(
        "birthdate IS NOT NULL AND NOT startswith(clue, 'birthdate:')"
    )
    composite_key_pairs = build_star_edges(
        keys_with_birthdate.withColumn("clue", concat("clue", "birthdate")),
        "account",
        "clue",
    )
    candidates = [
        exact_pairs.selectExpr("a", "b", "get_json_object(profile, '$[0]') AS clue"),
        fuzzy_pairs.selectExpr("a.account AS a", "b.account AS b", "b.clue"),
        composite_key_pairs,
    ]
    shares_email = expr("bool_or(startswith(clue, 'mailbox:'))").alias("mailbox")
    return materialize(union_all(candidates).groupBy("a", "b").agg(shares_email))


def _build_blocking_keys(accounts: DataFrame, emails: DataFrame) -> DataFrame:
    """Emit each account's blocking keys: customer number, birth date and that number's emails."""
    attribute_keys = expr(
        f"explode(array('number:' || {CUSTOMER_NUMBER}, 'birthdate:' || birthdate))"
    )
    email_keys = emails.selectExpr(CUSTOMER_NUMBER, "'mailbox:' || value AS clue")
    blocking_keys = [
        accounts.withColumn("clue", attribute_keys),
        tiled_join(accounts, email_keys, CUSTOMER_NUMBER),
    ]
    return (
        union_all(blocking_keys)
        .filter("clue IS NOT NULL")
        .drop(CUSTOMER_NUMBER, "disputed")
    )


def _shared(blocking_keys: DataFrame) -> DataFrame:
    """Drop customer number and email keys that are unique to one account, as most of them are."""
    is_birthdate = col("clue").startswith("birthdate:")
    key_hash = xxhash64("clue")
    identifier_keys = blocking_keys.filter(~is_birthdate)
    duplicate_hashes = (
        identifier_keys.groupBy(key_hash.alias("hash"))
        .count()
        .filter("count > 1")
        .select("hash")
    )
    shared_keys = skew_join(
        identifier_keys, materialize(duplicate_hashes), key_hash, "hash", "left_semi"
    )
    return materialize(shared_keys).unionByName(blocking_keys.filter(is_birthdate))


def _compare(candidates: DataFrame, accounts: DataFrame) -> DataFrame:
    pairs = candidates
    for side in "ab":
        attributes = accounts.select("account", struct("*").alias(f"of_{side}"))
        pairs = skew_join(
            pairs, attributes, side, "account", "inner", keys_like=candidates
        )
    # A mismatch on a field with conflicting source values is inconclusive, so it yields null.
    disputed_fields = "concat_ws(',', of_a.disputed, of_b.disputed)"
    exact_match_exprs = [
        f"of_a.{name} = of_b.{name} OR if(contains({disputed_fields}, '{name}'), NULL, false) AS {name}"
        for name in EXACT_FIELDS
    ]
    name_match_expr = (
        f"levenshtein(of_a.name, of_b.name, {MAX_NAME_EDIT_DISTANCE}) >= 0 AS name"
    )
    return materialize(
        pairs.selectExpr("a", "b", "mailbox", name_match_expr, *exact_match_exprs)
    )


def golden_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master record per person in a dataset, with the number of merged accounts."""
    silver = read_silver(spark, data_dir)
    raw_customers = read_table(spark, data_dir, CUSTOMERS)
    erp_tables = silver[DEMOGRAPHICS], silver[LOCATIONS]
    return build_master_records(
        raw_customers, *erp_tables, read_contacts(spark, data_dir)
    ).records
