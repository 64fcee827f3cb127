"""Physical plan checks: no Cartesian product, and Python only where a statistic needs it."""

import inspect
import os

import pytest

from linewise.plans import enrichment, jobs, monitoring, statistics, structure

# jobs that evaluate Python (Shapiro-Wilk on capped samples, the Student t tail of one row per group)
PYTHON_ALLOWED = {"normality_test", "rank_correlation_test"}


def _jobs():
    out = []
    for module in (jobs, monitoring, statistics, structure, enrichment):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                out.append((name, fn))
    return sorted(out)


@pytest.mark.parametrize("name,fn", _jobs(), ids=[n for n, _ in _jobs()])
def test_plan_shape(spark, data_root, name, fn):
    df = fn(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
