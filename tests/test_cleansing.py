"""Tests for the cleansing rules, using hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from smeltery.functions.amounts import repair_price, repair_sales
from smeltery.functions.dates import age_on, int_to_date, null_if_future
from smeltery.functions.text import (
    decode,
    key_part,
    coalesce_known,
    remove_chars,
    strip_prefix,
)
from smeltery.operators.columns import conform_to_schema, add_load_timestamp
from smeltery.plans import cleansing
from smeltery.schemas import BIGINT, BRONZE, CUSTOMERS, PRODUCTS, TEXT, columns
from tests.support import to_multiset, make_df, collect_rows, override_spark_conf

TODAY = date(2026, 1, 1)

# Rule name -> (rule, {input: expected output}).
TEXT_RULES = {
    "marital status": (
        lambda name: decode(name, cleansing.MARITAL_STATUSES),
        {" s ": "Single", "M": "Married", "X": "N/A", None: "N/A"},
    ),
    "CRM gender": (
        lambda name: decode(name, cleansing.CRM_GENDERS),
        {"f": "Female", "Male": "N/A", "\tM": "N/A"},
    ),
    "product line": (
        lambda name: decode(name, cleansing.PRODUCT_LINES),
        {"m": "MOUNTAIN", "R ": "Road", "S": "Other Sales", "t": "Touring", "Z": "N/A"},
    ),
    "ERP gender": (
        lambda name: decode(name, cleansing.ERP_GENDERS),
        {" male": "Male", "FEMALE": "Female", "": "N/A", "F\r": "N/A"},
    ),
    "country": (
        lambda name: decode(name, cleansing.COUNTRIES, passthrough=True),
        {
            "de": "Germany",
            " USA ": "United States",
            " ": "N/A",
            None: "N/A",
            " chile": "chile",
        },
    ),
    "category id": (
        lambda name: key_part(name, 1, 5, replace=("-", "_")),
        {"AB-CD-PR-1": "AB_CD", "AB-C": "AB_C", None: None},
    ),
    "product number": (
        lambda name: key_part(name, 7),
        {"AB-CD-PR-1 ": "PR-1 ", "AB-C": ""},
    ),
    "id prefix": (
        lambda name: strip_prefix(name, "NAS"),
        {
            "nasCU1": "CU1",
            "CU1": "CU1",
            "NASNAS1": "NAS1",
            " NAS1": " NAS1",
            None: None,
        },
    ),
    "separators": (
        lambda name: remove_chars(name, "-"),
        {"CU-0-1": "CU01", "CU–1": "CU–1"},
    ),
}

# (raw sales, quantity, raw price, expected sales, expected price)
SALES_REPAIR_CASES = [
    (20, 2, 10, 20, 10),
    (None, 2, 10, 20, 10),
    (-20, 2, 10, 20, 10),
    (25, 2, 10, 20, 10),
    (25, 2, None, 25, 12),
    (30, 2, -10, 20, 15),
    (50, 2, 0, 0, 25),
    (None, 2, -10, 20, None),
    (20, 0, None, 20, None),
    (20, 0, 10, 0, 10),
    (-7, 2, None, None, -3),
    (20, None, 10, 20, 10),
    (None, 2, None, None, None),
    (1, 50_000, 92_000, 4_600_000_000, 92_000),
    (-(2**31), -1, -(2**31), -(2**31), 2**31),
]


def apply(spark, rule, values, data_type: str) -> dict:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(collect_rows(df.select("value", rule("value").alias("result"))))


@pytest.mark.parametrize("name", TEXT_RULES)
def test_text_rule(spark, name):
    rule, cases = TEXT_RULES[name]
    assert apply(spark, rule, cases, "string") == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_are_repaired_from_raw_values(spark, ansi):
    df = make_df(
        spark,
        [case[:3] for case in SALES_REPAIR_CASES],
        "sales int, quantity int, price int",
    )
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        repaired = df.select("*", repair_sales(*df.columns), repair_price(*df.columns))
        assert to_multiset(repaired) == to_multiset(SALES_REPAIR_CASES)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_int_to_date_parses_only_valid_yyyymmdd_values(spark, zone):
    def parse_date(number):
        try:
            return date.fromisoformat(str(number)) if len(str(number)) == 8 else None
        except ValueError:
            return None

    years = [999, 1000, 1582, 1900, 2000, 2011, 2024, 9999, 10_000]
    numbers = [year * 10_000 + month_day for year in years for month_day in range(1400)]
    numbers += [None, 0, -1234567, -20240101, 2**31 - 1, -(2**31)]
    with override_spark_conf(spark, {"spark.sql.session.timeZone": zone}):
        assert apply(spark, int_to_date, numbers, "int") == {
            n: parse_date(n) for n in numbers
        }


def test_only_future_dates_are_set_to_null(spark):
    cases = {TODAY: TODAY, date(1910, 1, 1): date(1910, 1, 1), date(2026, 1, 2): None}
    assert (
        apply(spark, lambda name: null_if_future(name, TODAY), cases, "date") == cases
    )


def test_age_counts_completed_years(spark):
    cases = {date(2000, 2, 28): 25, date(2000, 2, 29): 24, None: None}
    assert (
        apply(spark, lambda name: age_on(name, date(2025, 2, 28)), cases, "date")
        == cases
    )


def test_coalesce_known_prefers_primary_source_unless_unknown(spark):
    cases = [
        ("Male", "Female", "Male"),
        ("N/A", "Female", "Female"),
        ("N/A", None, "N/A"),
    ]
    genders = make_df(spark, [case[:2] for case in cases], "crm string, erp string")
    assert to_multiset(
        genders.select("*", coalesce_known("crm", "erp"))
    ) == to_multiset(cases)


def test_deduplication_keeps_latest_record_and_breaks_ties_on_raw_values(spark):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    records = [
        (1, "K", "Old", None, None, None, january),
        (1, "K", "Abe", None, None, None, february),
        (1, "K", " Zed", None, None, None, february),
        (1, None, "Undated", None, None, None, None),
        (None, "B", "Second", None, None, None, None),
        (None, "A", "First", None, None, None, None),
    ]
    customers = cleansing.cleanse_customers(make_df(spark, records, BRONZE[CUSTOMERS]))
    assert to_multiset(customers.select("cst_id", "cst_firstname")) == to_multiset(
        [(1, "Zed"), (None, "First")]
    )


def test_product_version_ends_day_before_next_version_of_same_raw_key(spark):
    versions = [
        (1, "AA-01-X", datetime(2020, 1, 1), date(2019, 12, 31)),
        (2, "aa-01-x ", datetime(2020, 1, 1), date(2020, 2, 29)),
        (3, "AA-01-X", datetime(2020, 3, 1, 8), None),
        (4, "BB-01-X", datetime(2020, 2, 1), None),
    ]
    raw = [
        (prd_id, key, None, None, None, start, start)
        for prd_id, key, start, _ in versions
    ]
    products = cleansing.cleanse_products(make_df(spark, raw, BRONZE[PRODUCTS]))
    assert dict(collect_rows(products.select("prd_id", "prd_end_dt"))) == {
        v[0]: v[3] for v in versions
    }


def test_conform_to_schema_matches_by_name_and_enforces_max_length(spark):
    df = make_df(spark, [("abcd", "7", True)], "name string, id string, extra boolean")
    schema = columns(id=BIGINT, name=TEXT)
    assert collect_rows(conform_to_schema(df, schema, {"name": 4})) == [(7, "abcd")]
    with pytest.raises(PySparkException, match="name holds more than 3"):
        conform_to_schema(df, schema, {"name": 3}).collect()


def test_load_timestamp_defaults_to_now(spark):
    [(_, timestamp)] = collect_rows(add_load_timestamp(spark.range(1)))
    assert abs(timestamp - datetime.now()).days < 1
