"""Tests for customer identity resolution: fuzzy matching, clustering and golden records."""

import random
import string
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from smeltery.identity.duplicates import (
    customer_identity_clusters,
    find_similar_customers,
    similar_customers,
)
from smeltery.identity.golden import golden_customer_records
from smeltery.operators import joins
from smeltery.schemas import CONTACTS, CUSTOMERS, STAGED_CONTACTS
from tests.brute_force import find_connected_components, edit_distance, normalize_key
from tests.support import (
    to_multiset,
    read_dataset_rows,
    make_df,
    query_dataset,
    collect_rows,
    write_dataset,
)


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_similar_customers_match_brute_force_comparison(spark, data_dir):
    candidate_pairs_sql = """
        WITH people AS (
          SELECT customer_id, birthdate, upper(country) AS country,
            upper(first_name || ' ' || last_name) AS name
          FROM dim_customers WHERE country <> 'N/A' AND first_name <> '' AND last_name <> '')
        SELECT a.customer_id AS a, b.customer_id AS b, a.name AS one, b.name AS other
        FROM people a JOIN people b USING (birthdate, country)
        WHERE a.customer_id < b.customer_id"""
    expected = {}
    for a, b, *names in collect_rows(
        query_dataset(data_dir, candidate_pairs_sql, "dim_customers")
    ):
        if (distance := edit_distance(*names)) <= 2:
            expected[a, b] = min(distance, expected.get((a, b), distance))
    actual_df = similar_customers(spark, data_dir)
    assert to_multiset(actual_df) == to_multiset(
        (*pair, distance) for pair, distance in expected.items()
    )


def test_similar_customers_handle_skewed_blocking_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 32)
    rng = random.Random(5)
    variants = [f"ANN LEE{''.join(rng.choices('ABCDEFGH', k=4))}" for _ in range(400)]
    names = ["ANN LEEABCD"] * 1000 + variants * 3
    customers = make_df(
        spark, enumerate(names), "customer_id long, name string"
    ).selectExpr(
        "customer_id",
        "DATE '1900-01-01' AS birthdate",
        "'Chile' AS country",
        "left(name, 3) AS first_name",
        "substr(name, 5) AS last_name",
    )
    name_counts, expected = Counter(names), Counter()
    expected[0] = sum(count * (count - 1) // 2 for count in name_counts.values())
    for name_a, name_b in combinations(name_counts, 2):
        expected[edit_distance(name_a[7:], name_b[7:])] += (
            name_counts[name_a] * name_counts[name_b]
        )
    actual_df = find_similar_customers(customers).groupBy("distance").count()
    assert dict(collect_rows(actual_df)) == {
        distance: expected[distance] for distance in range(3)
    }


def test_tiled_join_spreads_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 32)
    left, right = (
        spark.range(600).selectExpr("id DIV 590 AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = joins.tiled_join(left, right, "key").withColumn(
        "task", spark_partition_id()
    )
    task_counts = collect_rows(
        joined_df.groupBy("task").agg(F.count("*"), count_distinct("a", "b"))
    )
    assert (
        sum(row[1] for row in task_counts)
        == sum(row[2] for row in task_counts)
        == 590**2 + 10**2
    )
    assert max(row[1] for row in task_counts) < 590**2 / 4


def test_identity_clusters_match_connected_components(spark, data_dir):
    contacts = read_dataset_rows(data_dir, CONTACTS) + read_dataset_rows(
        data_dir, STAGED_CONTACTS
    )
    accounts = [
        (normalize_key(row[0]), row[2]) for row in contacts if row[0] is not None
    ]
    keys_by_email = defaultdict(set)
    for key, email in accounts:
        if email and "@" in email:
            keys_by_email[email.strip(" ").upper()].add(key)
    edges = [pair for keys in keys_by_email.values() for pair in combinations(keys, 2)]
    components = find_connected_components(edges + [(key, key) for key, _ in accounts])
    expected = [
        (key, min(component), len(component)) for key, component in components.items()
    ]
    assert to_multiset(customer_identity_clusters(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("households", [0, 20])
def test_golden_records_merge_typos_but_not_people_sharing_email(
    spark, tmp_path, households
):
    # Synthetic customers. Every fifth has three accounts, the last with a typo and no birthdate.
    # Some of those customers share an email address with a relative who has a lower ID.
    rng = random.Random(3)
    tables = defaultdict(list)
    expected = []
    for person_id in range(300):
        first, last = (
            "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(2)
        )
        true_birthdate = date(1950, 1, 1) + timedelta(rng.randrange(15_000))
        country = rng.choice(["Chile", "Japan", "Norway"])
        gender = rng.choice("FM")
        email = "desk@shop.example" if person_id % 5 == 1 else f"{first}@mail.example"
        if 100 < person_id <= 100 + 5 * households and person_id % 5 == 0:
            email = expected[-1][-1]
        account_count = 3 if person_id % 5 == 0 else 1
        for account in range(account_count):
            cst_id = 1000 * account + person_id
            is_dirty = account == 2
            surname = last[:-1] if is_dirty else last
            create_date = date(2020 + account, 1, 1)
            tables[CUSTOMERS].append(
                (cst_id, f"KU{cst_id}", first, surname, "S", gender, create_date)
            )
            birthdate = None if is_dirty else true_birthdate
            tables["erp_cust_az12"].append((f"NASNASKU{cst_id}", birthdate, gender))
            tables["erp_loc_a101"].append((f" ku–{cst_id}", country))
            tables[CONTACTS].append((f"KU{cst_id}", f"{first} {surname}", email))
        expected.append(
            (
                person_id,
                account_count,
                f"{first} {last}",
                true_birthdate,
                country,
                email,
            )
        )

    golden_df = golden_customer_records(spark, write_dataset(tmp_path, **tables))
    actual_df = golden_df.select(
        "customer_id", "account_count", "name", "birthdate", "country", "email"
    )
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_golden_records_cover_every_customer(spark, data_dir):
    golden_records = golden_customer_records(spark, data_dir).collect()
    customer_ids = {row[0] for row in read_dataset_rows(data_dir, CUSTOMERS)} - {None}
    assert len({record.master_id for record in golden_records}) == len(golden_records)
    assert sum(record.account_count for record in golden_records) >= len(customer_ids)
