"""Check that every query with reference SQL matches the DuckDB result and has a scalable physical plan."""

import importlib
import inspect
import pkgutil

import pytest

import rillway.jobs
from tests.comparing import assert_matches_sql

UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython ")


def queries_with_sql():
    for package in pkgutil.iter_modules(rillway.jobs.__path__):
        if package.ispkg:
            module = importlib.import_module(f"rillway.jobs.{package.name}.queries")
            for name, query in inspect.getmembers(module, inspect.isfunction):
                if sql := getattr(module, f"{name.upper()}_SQL", None):
                    yield pytest.param(query, sql, id=f"{package.name}.{name}")


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, tiny_dir, query, sql, capsys):
    result = query(spark, tiny_dir)
    assert_matches_sql(result, sql, tiny_dir)
    result.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_STEPS if operator in plan]
