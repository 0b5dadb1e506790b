"""Check every plan that has an exact result against an independent reference SQL query."""

import pytest

from tests.comparison import assert_matches_sql
from tillstream.plans import get_all_plans, sql

STATEMENTS = sql.load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_edge_case_data(spark, awkward_shop, name):
    assert_matches_sql(
        get_all_plans()[name](spark, awkward_shop), STATEMENTS[name], awkward_shop
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_shop_tables(spark, small_shop, name):
    assert_matches_sql(
        get_all_plans()[name](spark, small_shop), STATEMENTS[name], small_shop
    )
