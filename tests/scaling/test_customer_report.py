"""Tests that lifetime totals are aggregated after the shuffle, with hot customer keys salted."""

import re

from smeltery.reports.customers import customer_report
from tests.scaling.support import capture_write_plans
from tests.support import assert_matches, query_expected


def test_sales_lines_are_not_aggregated_before_shuffle(spark, awkward, at_scale):
    with capture_write_plans() as plans:
        report = customer_report(spark, awkward)
    assert_matches(report, query_expected(awkward, "customer_report"))
    [totals_plan] = [plan for plan in plans if "sls_ord_num" in plan]
    _, before_shuffle = re.split(
        r"Exchange hashpartitioning\(sls_cust_id\S+ slice", totals_plan
    )
    assert "Aggregate" not in before_shuffle and "Expand" not in totals_plan
