"""Tests that each report with a reference SQL query matches it and has a scalable physical plan."""

import re
from importlib import resources

import pytest

from spokecast.plans.catalog import REPORTS
from tests.support import assert_same_rows, get_physical_plan

SQL_STATEMENTS = {
    path.name.removesuffix(".sql"): path.read_text()
    for path in (resources.files("spokecast.plans") / "sql").iterdir()
}


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_report_matches_reference_sql(spark, odd, name):
    report_df = REPORTS[name](spark, odd.path)
    assert_same_rows(report_df, odd.sql(SQL_STATEMENTS[name]))
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(report_df)
    )
