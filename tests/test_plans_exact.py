"""Check that every plan with a reference SQL query returns the same result as that query."""

from __future__ import annotations

from importlib import import_module

import pytest

from classiflora.plans import (
    evaluation,
    kernel,
    neighbours,
    preparation,
    profiles,
    publishing,
)
from tests.support import assert_matches_sql

PLANS = {
    name.lower(): (getattr(module, name.lower()), sql)
    for module in (preparation, profiles, neighbours, evaluation, kernel, publishing)
    for name, sql in vars(import_module(f"{module.__name__}_sql")).items()
    if name.isupper() and hasattr(module, name.lower())
}
CLASSIFIER_PLANS = [
    name
    for name in PLANS
    if any(hasattr(module, name) for module in (neighbours, evaluation, kernel))
]


@pytest.mark.parametrize("name", PLANS)
def test_matches_sql_without_cross_joins(spark, odd_tables, capsys, name):
    plan, sql = PLANS[name]
    result_df = plan(spark, odd_tables)
    assert_matches_sql(result_df, sql, odd_tables)
    result_df.explain()
    physical_plan = capsys.readouterr().out
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in physical_plan
    ]


@pytest.mark.parametrize("name", CLASSIFIER_PLANS)
def test_large_data_plans_match_sql(spark, odd_tables, large_data_plans, name):
    plan, sql = PLANS[name]
    assert_matches_sql(plan(spark, odd_tables), sql, odd_tables)
