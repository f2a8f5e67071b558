"""Tests that building golden records shuffles only the rows that can affect the result."""

from datetime import date

from smeltery.identity import golden
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS
from tests.scaling.support import capture_write_plans
from tests.support import to_multiset, write_dataset


def test_distinct_customers_with_same_birthdate_skip_signatures_and_merge(
    spark, tmp_path, monkeypatch
):
    # Synthetic customers with very different names.
    people = list(enumerate("abcdefghijklmnopqrstuvwxyz0123456789"))
    tables = {
        CUSTOMERS: [
            (n, f"KU{n}", char * 4, char * 5, "S", "F", None) for n, char in people
        ],
        DEMOGRAPHICS: [(f"KU{n}", date(1980, 5, 6), "F") for n, _ in people],
    }
    merge_inputs, merge = [], golden._merge_accounts
    monkeypatch.setattr(
        golden, "_merge_accounts", lambda df: merge_inputs.append(df) or merge(df)
    )
    with capture_write_plans() as plans:
        golden_df = golden.golden_customer_records(
            spark, write_dataset(tmp_path, **tables)
        )
    assert to_multiset(
        golden_df.select("customer_id", "account_count", "name", "birthdate")
    ) == to_multiset(
        (n, 1, f"{char * 4} {char * 5}", date(1980, 5, 6)) for n, char in people
    )
    assert not any("signature#" in plan for plan in plans)
    assert merge_inputs[0].isEmpty()
